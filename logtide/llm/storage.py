"""Intermediate tables kept in the folder that all executors share."""

from pyspark.sql import DataFrame

from logtide.plans.common import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under ``spark.checkpoint.dir`` and reads it back.

    Later steps start from the written files, so a lost executor costs at most
    the step that was running.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
