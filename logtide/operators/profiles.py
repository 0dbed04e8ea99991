"""A client profile table merged one batch of arrivals at a time.

Tables under ``table_dir``, each with one partition per batch:

* ``changes``: what the batch adds to the profile of each host it holds;
* ``seen``: digests of the values that the batch counted.

A merge writes only its own batch, and a host's profile is the sum of its changes. Merging
a batch again replaces what it wrote before, also when later batches are in the table
already. A value that another batch has counted is not counted again.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _counted_elsewhere(spark: SparkSession, path: str, batch_date) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col("batch") != F.lit(batch_date)).select("digest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_date) -> None:
    """Merges ``batch`` (``digest`` of the value, ``host``, ``datetime``) as the batch of ``batch_date``."""
    rows = batch.select("digest", "host", "datetime").distinct()
    counted = _counted_elsewhere(spark, f"{table_dir}/seen", batch_date)
    new = F.lit(True)
    if counted is not None:
        rows = rows.join(counted.withColumn("_counted", F.lit(True)), "digest", "left")
        new = F.col("_counted").isNull()
    rows = rows.withColumn("_new", new).cache()
    # A host whose values were all counted before still has this batch as a sighting.
    changes = rows.groupBy("host").agg(
        F.min(F.when(F.col("_new"), F.col("datetime"))).alias("first_seen"),
        F.max(F.when(F.col("_new"), F.col("datetime"))).alias("last_seen"), F.count_if("_new").alias("requests"))
    for name, table in (("changes", changes), ("seen", rows.where("_new").select("digest"))):
        (table.withColumn("batch", F.lit(batch_date).cast("date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{table_dir}/{name}"))
    rows.unpersist()


def read_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per host: first_seen, last_seen, requests, last_batch."""
    return spark.read.parquet(f"{table_dir}/changes").groupBy("host").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("requests").alias("requests"), F.max("batch").alias("last_batch"))
