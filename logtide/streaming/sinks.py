"""Micro-batch sinks that stay correct when Spark replays a batch after a restart.

Spark re-runs the last uncommitted micro-batch with the same batch id and the
same data. Each sink here writes a batch into partitions named by its id with
dynamic partition overwrite, so a replay replaces its own earlier attempt.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "_batch_id"


def write_idempotent(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Appends one micro-batch; a replay of the same batch id replaces it."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(path))


def _read_log(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """The written rows; an empty table (no batch wrote a row) when nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
        return spark.createDataFrame([], full)


def read_appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows written by ``write_idempotent``, without the batch column."""
    return _read_log(spark, path, schema).drop(BATCH_COLUMN)


class ChangelogTable:
    """A table keyed by ``keys``, kept as a log of per-batch upserts.

    Each micro-batch appends its changed rows; the current table is the row of
    the latest batch for each key, with rows flagged ``deleted`` dropped. Only
    changed keys are written, so a batch costs what it changes. If a batch has several
    rows of a key, that with the largest ``last`` column holds.
    """

    def __init__(self, path: str, keys: list, deleted: str | None = None,
                 schema: StructType | None = None, last: str | None = None):
        self.path, self.keys, self.deleted, self.schema = path, list(keys), deleted, schema
        self.order = [F.desc(c) for c in (BATCH_COLUMN, last) if c]

    def write(self, changes: DataFrame, batch_id: int) -> None:
        write_idempotent(changes, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        log = _read_log(spark, self.path, self.schema)
        latest = Window.partitionBy(*self.keys).orderBy(*self.order)
        current = log.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
        if self.deleted:
            current = current.where(~F.col(self.deleted)).drop(self.deleted)
        return current.drop("_rank", BATCH_COLUMN)


def run_until_caught_up(writer, checkpoint: str):
    """Starts ``writer`` (a DataStreamWriter) over everything available now and waits for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
