"""Compaction of tables that a stream wrote in one folder per date and micro-batch."""

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.streaming.sinks import BATCH_COLUMN


class CompactedTable:
    """The rows of a streamed table at ``landing``, kept in few large files under ``path``.

    A compaction rewrites the dates that new micro-batches touched into a folder of its own
    and then notes, in one small file, the last batch it holds. Readers take each date from
    the newest noted folder, and later batches from ``landing``. So a compaction that stops
    midway changes nothing, and batches that land meanwhile are neither lost nor read twice.

    Nothing is deleted: folders that a newer one replaces, and batches up to ``compacted_through``,
    can be removed by whatever policy the storage has.
    """

    def __init__(self, spark: SparkSession, landing: str, path: str, date: str = "event_date"):
        self.spark, self.landing, self.path, self.date = spark, landing, path, date

    def _runs(self) -> list:
        """One (last batch, folder) pair for each finished compaction."""
        try:
            return sorted(tuple(r) for r in self.spark.read.schema("through long, run string")
                          .json(f"{self.path}/finished").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def compacted_through(self) -> int:
        """The last batch that is compacted, or -1."""
        return max((through for through, _ in self._runs()), default=-1)

    def compacted(self) -> DataFrame | None:
        """The compacted rows, or None before the first compaction."""
        runs = self._runs()
        if not runs:
            return None
        parts = [self.spark.read.parquet(f"{self.path}/{run}").withColumn("_through", F.lit(through))
                 for through, run in runs]
        rows = reduce(DataFrame.unionByName, parts)
        # One row per date.
        newest = rows.groupBy(F.col(self.date).alias("_date")).agg(F.max("_through").alias("_newest"))
        same = rows[self.date].eqNullSafe(F.col("_date")) & (F.col("_through") == F.col("_newest"))
        return rows.join(F.broadcast(newest), same, "left_semi").drop("_through")

    def _landed_after(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(self.landing).where(F.col(BATCH_COLUMN) > batch)

    def read(self) -> DataFrame:
        """Every row, compacted or not."""
        done, new = self.compacted(), self._landed_after(self.compacted_through()).drop(BATCH_COLUMN)
        return new if done is None else done.unionByName(new)

    def compact(self, through: int | None = None) -> None:
        """Takes in all batches up to ``through``, by default the last one there.

        While the stream runs, pass a batch that it has finished (``lastProgress["batchId"]``),
        since it may write its latest one again.
        """
        new = self._landed_after(self.compacted_through())
        if through is None:
            through = new.agg(F.max(BATCH_COLUMN)).first()[0]
        new = new.where(F.col(BATCH_COLUMN) <= F.lit(through))
        if new.isEmpty():
            return
        rows, done = new.drop(BATCH_COLUMN), self.compacted()
        if done is not None:
            touched = new.select(F.col(self.date).alias("_date")).distinct()
            rows = rows.unionByName(done.join(F.broadcast(touched), done[self.date].eqNullSafe(F.col("_date")), "left_semi"))
        run = f"through-{through}-{uuid.uuid4().hex[:12]}"
        # Rebalancing gathers a date's rows in few files, and splits a date that is too large for one task.
        rows.hint("rebalance", F.col(self.date)).write.partitionBy(self.date).parquet(f"{self.path}/{run}")
        self.spark.createDataFrame([(through, run)], "through long, run string").coalesce(1).write.mode("append").json(
            f"{self.path}/finished")
