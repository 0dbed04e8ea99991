"""Streaming reads of Parquet tables and generated rows."""

import os

from pyspark.sql import DataFrame, SparkSession


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path.replace("file://", "") and os.path.isfile(local)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream; new files are picked up on each trigger.

    A table stored as a single file is streamed from its folder with a file
    name filter, since the file source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def rate_stream(spark: SparkSession, rows_per_batch: int, start_ms: int = 0,
                advance_ms_per_batch: int = 1000, partitions: int | None = None) -> DataFrame:
    """Sequential ``value`` ids, ``rows_per_batch`` per micro-batch (the rate-micro-batch source)."""
    reader = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
              .option("startTimestamp", start_ms).option("advanceMillisPerBatch", advance_ms_per_batch))
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()
