"""Streaming jobs over log folders, run against folders staged from the log-file table.

The log-file table lists each file's lines; these steps write them out as real
files (gzip for .gz names) under a scratch folder so the folder-reading streams
have files to read. The file paths in the results are mapped back to the
table's paths.
"""

import gzip
import os
import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.common import geo_index, scratch_dir, table, use_utc
from logtide.schemas import ENRICHED_COLUMNS
from logtide.sources.tail import tail_log_files
from logtide.sources.topics import publish_records
from logtide.streaming.enrich import FileEnrichment
from logtide.streaming.files import ingest_log_files
from logtide.streaming.sinks import read_appended, run_until_caught_up, write_idempotent

TABLE_ROOT = "file:///srv/weblogs"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _ordered_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = table(spark, sf_dir, "log_file_lines")
    return lines.withColumn("_order", F.monotonically_increasing_id())


def stage_log_folders(spark: SparkSession, sf_dir: str, only_name: str | None = None) -> str:
    """Writes every file of the log-file table under a fresh folder; returns that folder."""
    root = _local(scratch_dir(spark, "weblogs"))
    os.makedirs(root, exist_ok=True)

    def write_file(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order")
        rel = pdf["file_path"].iloc[0][len(TABLE_ROOT) + 1:]
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        data = "".join(v + "\n" for v in pdf["value"]).encode("utf-8")
        opener = gzip.open if target.endswith(".gz") else open
        with opener(target, "wb") as f:
            f.write(data)
        return pd.DataFrame({"file_path": [rel], "lines": [len(pdf)]})

    lines = _ordered_lines(spark, sf_dir)
    if only_name:
        lines = lines.where(F.substring_index("file_path", "/", -1) == only_name)
    lines.groupBy("file_path").applyInPandas(write_file, "file_path string, lines bigint").count()
    return root


def _table_paths(df: DataFrame, root: str) -> DataFrame:
    local = F.regexp_replace(F.col("file_path"), r"^file:(//)?", "")
    return df.withColumn("file_path", F.concat(F.lit(TABLE_ROOT), F.substring(local, len(root) + 1, 1 << 30)))


def ingest_log_files_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    root = stage_log_folders(spark, sf_dir)
    work = scratch_dir(spark, "ingest")
    stream = ingest_log_files(spark, f"{root}/*", "*.log").select("file_path", "value")
    run_until_caught_up(stream.writeStream.format("parquet").option("path", f"{work}/lines"),
                        f"{work}/checkpoint")
    return _table_paths(spark.read.parquet(f"{work}/lines"), root)


def ship_log_files_to_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shipped records land in a table standing in for the raw topic."""
    use_utc(spark)
    root = stage_log_folders(spark, sf_dir)
    work = scratch_dir(spark, "ship")
    records = publish_records(ingest_log_files(spark, f"{root}/*", "*.log"))
    run_until_caught_up(records.writeStream.format("parquet").option("path", f"{work}/topic"),
                        f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topic")


def enrich_log_files_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    root = stage_log_folders(spark, sf_dir)
    work = scratch_dir(spark, "enrich-files-stream")
    index = geo_index(spark, sf_dir)
    handler = FileEnrichment(lambda: index, f"{work}/located", f"{work}/quarantine")
    stream = ingest_log_files(spark, f"{root}/*", "*.log").select("file_path", "value")
    run_until_caught_up(stream.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return read_appended(spark, f"{work}/located").select(*ENRICHED_COLUMNS, "event_date")


def _stage_growing(spark: SparkSession, sf_dir: str, root: str, side: str) -> DataFrame:
    """Writes the first part of every access.log under ``root`` and keeps the other two
    parts beside it under ``side``; returns the staged file paths (a small table)."""
    def _split_parts(pdf: pd.DataFrame) -> tuple:
        """A file's bytes cut in three: a third of its lines plus half a line, the rest of
        that line plus another third, and the remainder."""
        data = [(v + "\n").encode("utf-8") for v in pdf.sort_values("_order")["value"]]
        third = max(1, len(data) // 3)
        first = b"".join(data[:third])
        cut = len(data[third]) // 2 if third < len(data) else 0
        first += data[third][:cut] if third < len(data) else b""
        second = (data[third][cut:] if third < len(data) else b"") + b"".join(data[third + 1:2 * third + 1])
        return first, second, b"".join(data[2 * third + 1:])

    def write_parts(pdf: pd.DataFrame) -> pd.DataFrame:
        rel = pdf["file_path"].iloc[0][len(TABLE_ROOT) + 1:]
        first, second, third = _split_parts(pdf)
        for folder, name, data in [(root, rel, first), (side, rel + ".2", second), (side, rel + ".3", third)]:
            target = os.path.join(folder, name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as f:
                f.write(data)
        return pd.DataFrame({"rel": [rel]})

    lines = (_ordered_lines(spark, sf_dir)
             .where(F.col("file_path").rlike(r"^file:///srv/weblogs/[^/]+/access\.log$")))
    staged = lines.groupBy("file_path").applyInPandas(write_parts, "rel string").cache()
    staged.count()
    return staged


def _grow(staged: DataFrame, root: str, side: str, step: int) -> None:
    """Step 2 appends the second part; step 3 rotates (renames the file to .1) and
    starts a new file with the third part. Runs as tasks."""
    def apply(batches):
        for pdf in batches:
            for rel in pdf["rel"]:
                target = os.path.join(root, rel)
                with open(os.path.join(side, f"{rel}.{step}"), "rb") as f:
                    data = f.read()
                if step == 2:
                    with open(target, "ab") as f:
                        f.write(data)
                else:
                    os.rename(target, target + ".1")
                    with open(target, "wb") as f:
                        f.write(data)
            yield pdf
    staged.mapInPandas(apply, staged.schema).count()


def tail_growing_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """access.log files grown in three steps (a partial line, the rest, then a rotation)
    while the tailing stream runs; returns every line it emitted."""
    use_utc(spark)
    work = scratch_dir(spark, "tail")
    root = _local(scratch_dir(spark, "growing"))
    side = _local(scratch_dir(spark, "growing-parts"))
    staged = _stage_growing(spark, sf_dir, root, side)
    stream = tail_log_files(spark, f"{root}/*/access.log")
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: write_idempotent(df, f"{work}/lines", batch_id))
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(processingTime="1 second").start())
    try:
        query.processAllAvailable()
        for step in (2, 3):
            _grow(staged, root, side, step)
            time.sleep(1.5)
            query.processAllAvailable()
    finally:
        query.stop()
    out = read_appended(spark, f"{work}/lines", stream.schema)
    out = out.withColumn("file_path", F.regexp_replace("file_path", r"\.1$", ""))
    return _table_paths(out, root)
