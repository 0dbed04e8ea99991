"""Small derived tables, computed once."""

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Computes a small derived table once and cuts its lineage.

    With a checkpoint folder (``spark.checkpoint.dir``, shared by the cluster)
    the table is written there, so a lost executor does not recompute it;
    otherwise it is cached.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()
