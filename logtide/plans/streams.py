"""Streaming jobs run over topic-shaped tables until they have caught up.

Each job streams its input table with the file source, runs the continuous
query with an available-now trigger into sinks under a fresh folder of the
shared checkpoint folder, and returns the sink's final contents. Pointed at
Kafka topics instead (``logtide.sources.topics.read_topic``), the same queries
run continuously.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import synth
from logtide.operators.landed import parse_enriched_json
from logtide.plans.common import geo_index, scratch_dir, table_path, use_utc
from logtide.plans.lines import LOG_ROOT
from logtide.plans.synthetic import DEFAULT_START
from logtide.schemas import ENRICHED_COLUMNS, TOPIC_ID_COLUMNS
from logtide.sinks.compaction import CompactedTable
from logtide.sources.files import file_name, select_log_files
from logtide.sources.topics import publish_records
from logtide.streaming import enrich as stream_enrich
from logtide.streaming import stateful, windows
from logtide.streaming.sinks import ChangelogTable, read_appended, run_until_caught_up, write_idempotent
from logtide.streaming.sources import table_stream


def _landed_stream(spark, tables_dir):
    """Every decodable located record of the output topic, in arrival order, repeats included."""
    records = table_stream(spark, table_path(tables_dir, "located_records"))
    return parse_enriched_json(records).where("landed")


def _run_changelog(spark, stream: DataFrame, keys, name) -> DataFrame:
    work = scratch_dir(spark, name)
    sink = ChangelogTable(f"{work}/table", keys, schema=stream.schema)
    run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(sink.write),
                        f"{work}/checkpoint")
    return sink.read(spark)


def enrich_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input topics enriched continuously; returns the output topic's JSON values."""
    use_utc(spark)
    work = scratch_dir(spark, "enrich-topic")
    index = geo_index(spark, tables_dir)
    handler = stream_enrich.TopicEnrichment(
        lambda: index, quarantine_path=f"{work}/quarantine", values_path=f"{work}/values")
    records = table_stream(spark, table_path(tables_dir, "http_log_records"))
    run_until_caught_up(records.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return read_appended(spark, f"{work}/values").select("value")


def enrich_topic_to_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input topics enriched into a date-partitioned table with exactly-once writes."""
    use_utc(spark)
    work = scratch_dir(spark, "enrich-topic-table")
    index = geo_index(spark, tables_dir)
    handler = stream_enrich.TopicEnrichment(
        lambda: index, quarantine_path=f"{work}/quarantine", table_path=f"{work}/located")
    records = table_stream(spark, table_path(tables_dir, "http_log_records"))
    run_until_caught_up(records.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return read_appended(spark, f"{work}/located").select(*ENRICHED_COLUMNS, "event_date")


def refresh_geo_ranges_in_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment that takes up a replaced location table with the next micro-batch."""
    use_utc(spark)
    work = scratch_dir(spark, "enrich-refresh")
    handler = stream_enrich.TopicEnrichment(
        stream_enrich.RefreshingIndex(spark, table_path(tables_dir, "geo_networks")),
        quarantine_path=f"{work}/quarantine", values_path=f"{work}/values")
    records = table_stream(spark, table_path(tables_dir, "http_log_records"))
    run_until_caught_up(records.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return read_appended(spark, f"{work}/values").select(*TOPIC_ID_COLUMNS, "value")


def _log_file_stream(spark, tables_dir, root):
    """Lines of the .log files directly in the server folders, as they arrive in the log-file table."""
    lines = table_stream(spark, table_path(tables_dir, "log_file_lines"))
    return select_log_files(lines, root).select("file_path", "value")


def _copied(spark, stream, name):
    """What a stream appends to a table until it has caught up."""
    work = scratch_dir(spark, name)
    run_until_caught_up(stream.writeStream.format("parquet").option("path", f"{work}/table"), f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/table")


def ingest_log_files_once(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """Every line of the log files, taken once across restarts."""
    use_utc(spark)
    return _copied(spark, _log_file_stream(spark, tables_dir, root), "ingest")


def ship_log_files_to_topic(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT,
                            key: str | None = None) -> DataFrame:
    """The log files' lines as records of a table standing in for the raw topic."""
    use_utc(spark)
    return _copied(spark, publish_records(_log_file_stream(spark, tables_dir, root), "value", key), "ship")


def tail_growing_log_files(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """Lines appended to the servers' access.log files, each once."""
    use_utc(spark)
    lines = _log_file_stream(spark, tables_dir, root)
    return _copied(spark, lines.where(file_name(F.col("file_path")) == "access.log"), "tail")


def enrich_log_files_stream(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """The log files enriched as they arrive, into a table partitioned by event date."""
    use_utc(spark)
    work = scratch_dir(spark, "enrich-files-stream")
    index = geo_index(spark, tables_dir)
    handler = stream_enrich.FileEnrichment(lambda: index, f"{work}/located", f"{work}/quarantine")
    lines = _log_file_stream(spark, tables_dir, root)
    run_until_caught_up(lines.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return read_appended(spark, f"{work}/located").select(*ENRICHED_COLUMNS, "event_date")


def _land(spark, tables_dir):
    """Lands the output topic; returns the folder of the table."""
    use_utc(spark)
    work = scratch_dir(spark, "landing")
    handler = stream_enrich.Landing(f"{work}/located", f"{work}/quarantine")
    records = table_stream(spark, table_path(tables_dir, "located_records"))
    run_until_caught_up(records.writeStream.foreachBatch(handler), f"{work}/checkpoint")
    return f"{work}/located"


def land_located_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topic landed into a table partitioned by event date; bad records quarantined."""
    return read_appended(spark, _land(spark, tables_dir)).select(*ENRICHED_COLUMNS, "event_date")


def located_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed table with one set of files per event date in place of one per micro-batch."""
    located = CompactedTable(spark, _land(spark, tables_dir), scratch_dir(spark, "compacted"))
    located.compact()
    return located.read().select(*ENRICHED_COLUMNS, "event_date")


def write_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located values appended unkeyed to an output table standing in for the topic."""
    use_utc(spark)
    work = scratch_dir(spark, "write-topic")
    records = table_stream(spark, table_path(tables_dir, "located_records"))
    out = records.where(F.col("value").isNotNull()).select(
        F.lit(None).cast("binary").alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    run_until_caught_up(out.writeStream.format("parquet").option("path", f"{work}/topic"),
                        f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topic")


def windowed_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    stream = windows.windowed_counts(_landed_stream(spark, tables_dir))
    return _run_changelog(spark, stream, ["window_start"], "windowed-counts")


def sliding_error_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    stream = windows.sliding_error_rate(_landed_stream(spark, tables_dir))
    return _run_changelog(spark, stream, ["window_start"], "sliding-errors")


def hot_client_alert_stream(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    use_utc(spark)
    stream = windows.hot_clients(_landed_stream(spark, tables_dir), limit=limit)
    return _run_changelog(spark, stream, ["window_start", "host"], "hot-clients")


def stream_hourly_rollup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    stream = windows.hourly_rollup(_landed_stream(spark, tables_dir))
    return _run_changelog(spark, stream, ["hour", "countryCode"], "hourly-rollup")


def session_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client sessions kept by the stream: closed ones, and those still open at its end."""
    use_utc(spark)
    work = scratch_dir(spark, "sessions")
    changes = stateful.session_changes(_landed_stream(spark, tables_dir))
    sink = ChangelogTable(f"{work}/table", ["host", "session_start"], "merged", changes.schema, last="closed")
    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(sink.write), f"{work}/checkpoint")
    return sink.read(spark).drop("closed")


def stream_dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    work = scratch_dir(spark, "dedupe")
    records = table_stream(spark, table_path(tables_dir, "located_records"))
    kept = stateful.dedupe_redelivered(records)
    run_until_caught_up(
        kept.writeStream.outputMode("append").foreachBatch(
            lambda df, batch_id: write_idempotent(df, f"{work}/kept", batch_id)),
        f"{work}/checkpoint")
    return read_appended(spark, f"{work}/kept", kept.schema)


class _SyntheticBatches:
    """Numbers each micro-batch's records after those of earlier batches and writes
    their synthetic rows. The running count is kept in a small progress table
    written with the batch, so a replayed batch gets the same ids."""

    def __init__(self, work: str, seed: int, start: datetime, step: float):
        self.work, self.seed, self.start, self.step = work, seed, start, step

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = 0
        if batch_id:
            progress = spark.read.parquet(f"{self.work}/progress")
            before = progress.where(F.col("_batch_id") < batch_id).agg(F.sum("n")).first()[0] or 0
        rows = batch.select("topic", "partition", "offset").withColumn(
            "_block", F.floor(F.col("offset") / synth.BLOCK))
        rows = synth.prefix_sum(rows, ["topic", "partition", "_block"], ["offset"], F.lit(1), "_pos")
        ids = rows.select((F.col("_pos") - 1 + F.lit(before)).alias("id"))
        out = synth.synthesize_logs(ids, self.seed, self.start, self.step)
        write_idempotent(out, f"{self.work}/rows", batch_id)
        n = spark.read.parquet(f"{self.work}/rows").where(F.col("_batch_id") == batch_id).count()
        write_idempotent(spark.createDataFrame([(n,)], "n bigint"), f"{self.work}/progress", batch_id)


def synthesize_log_stream(spark: SparkSession, tables_dir: str, seed: int = 0,
                          start: datetime = DEFAULT_START, step: float = 1.0) -> DataFrame:
    """One synthetic row per input record, numbered in topic, partition, offset order."""
    use_utc(spark)
    work = scratch_dir(spark, "synthetic-stream")
    records = table_stream(spark, table_path(tables_dir, "http_log_records"))
    run_until_caught_up(records.writeStream.foreachBatch(_SyntheticBatches(work, seed, start, step)),
                        f"{work}/checkpoint")
    return read_appended(spark, f"{work}/rows")
