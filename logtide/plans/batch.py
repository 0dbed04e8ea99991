"""Batch enrichment jobs: log folders and topic ranges into the located table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import enrich, geo, parse
from logtide.operators.clients import latest_labels
from logtide.plans.common import geo_index, scratch_dir, table, use_utc
from logtide.plans.lines import LOG_ROOT, validate_logs_quarantine
from logtide.schemas import ENRICHED_COLUMNS, TOPIC_ID_COLUMNS
from logtide.sources.files import select_archive_files, select_log_files
from logtide.streaming.sinks import read_appended

LOCATED_COLUMNS = ENRICHED_COLUMNS + ["event_date"]


def enrich_file_lines(lines: DataFrame, index: geo.GeoIndex,
                      lenient_dates: bool = False) -> tuple[DataFrame, DataFrame]:
    """(located rows with event_date, quarantine rows with file_path, line and reason)."""
    checked = parse.check_lines(lines.select("file_path", "value"), "value", lenient_dates=lenient_dates)
    bad = parse.quarantined(checked).select("file_path", F.col("value").alias("line"),
                                            F.col("error").alias("reason"))
    located = geo.keep_located(enrich.enrich_parsed(parse.accepted(checked), index))
    return enrich.with_event_date(located), bad


def run_file_enrichment(lines: DataFrame, index: geo.GeoIndex, out_dir: str, source: str) -> DataFrame:
    """Writes located rows (partitioned by event_date) and the quarantine; returns the located table.

    Both tables keep the rows of each ``source`` (the folder and kind of files read) in a
    folder of their own, so a rerun replaces what it wrote before and nothing else.
    """
    located, bad = enrich_file_lines(lines, index)
    own = f"input={hashlib.sha256(source.encode()).hexdigest()[:16]}"
    located.write.mode("overwrite").partitionBy("event_date").parquet(f"{out_dir}/located/{own}")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{own}")
    return located.sparkSession.read.parquet(f"{out_dir}/located").select(*LOCATED_COLUMNS)


def enrich_log_files_batch(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT,
                           out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    lines = table(spark, tables_dir, "log_file_lines")
    chosen = select_log_files(lines, root, ".log")
    return run_file_enrichment(chosen, geo_index(spark, tables_dir),
                               out_dir or scratch_dir(spark, "enrich-files"), f"logs {root}")


def backfill_rotated_log_files(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT,
                               out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    lines = table(spark, tables_dir, "log_file_lines")
    chosen = select_archive_files(lines, root)
    return run_file_enrichment(chosen, geo_index(spark, tables_dir),
                               out_dir or scratch_dir(spark, "backfill"), f"archives {root}")


def enrich_records(records: DataFrame, index: geo.GeoIndex) -> DataFrame:
    """Topic records with their ids and ``value``: located ones as JSON, malformed ones as their line.

    ``error`` is the reason of a malformed record and null for a located one. Both come
    from one pass; records outside every network are dropped.
    """
    checked = parse.validate_records(records)
    enriched = enrich.enrich_parsed(checked, index, extra=[*TOPIC_ID_COLUMNS, "line", "error"])
    bad = F.col("error").isNotNull()
    kept = enriched.where(bad | F.col("countryCode").isNotNull())
    out = enrich.to_json_records(kept, extra=[*TOPIC_ID_COLUMNS, "line", "error"])
    return out.select(*TOPIC_ID_COLUMNS, F.when(bad, F.col("line")).otherwise(F.col("value")).alias("value"), "error")


def reprocess_topic_offsets(spark: SparkSession, tables_dir: str,
                            offsets: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Re-runs the enrichment over offset ranges {(topic, partition): (start, end_exclusive)}.

    Located values go to ``out_dir/malformed=false`` and are returned, malformed records with
    their reason to ``out_dir/malformed=true``. By default the whole retained range. The ranges become a small table joined
    on (topic, partition), so the filter costs one broadcast lookup per record.
    """
    use_utc(spark)
    records = table(spark, tables_dir, "http_log_records")
    if offsets:
        bounds = spark.createDataFrame(
            [(t, p, s, e) for (t, p), (s, e) in offsets.items()],
            "topic string, partition int, _from bigint, _until bigint")
        records = (records.join(F.broadcast(bounds), ["topic", "partition"])
                   .where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_until")))
                   .drop("_from", "_until"))
    out_dir = out_dir or scratch_dir(spark, "reprocess")
    rows = enrich_records(records, geo_index(spark, tables_dir)).withColumn("malformed", F.col("error").isNotNull())
    rows.write.mode("overwrite").partitionBy("malformed").parquet(out_dir)
    return (spark.read.schema(rows.schema).parquet(out_dir).where("not malformed")
            .select(*TOPIC_ID_COLUMNS, "value"))


def replay_quarantine(quarantine: DataFrame, index: geo.GeoIndex) -> tuple[DataFrame, DataFrame]:
    """Re-parses ``bad_timestamp`` quarantine rows with lenient dates.

    ``quarantine`` has topic, partition, offset, value (the line) and error.
    Returns (located rows of the lines now accepted: ids then the 21 enriched
    columns; the quarantine without those lines). Lines still failing keep
    their ``bad_timestamp`` row; rows quarantined for other reasons stay as
    they are.
    """
    stuck = quarantine.where(F.col("error") == "bad_timestamp").select(*TOPIC_ID_COLUMNS, "value")
    again = parse.accepted(parse.check_lines(stuck, "value", lenient_dates=True)).cache()
    located = geo.keep_located(enrich.enrich_parsed(again, index, extra=TOPIC_ID_COLUMNS))
    remaining = quarantine.join(again.select(*TOPIC_ID_COLUMNS), TOPIC_ID_COLUMNS, "left_anti")
    return located, remaining


def replay_into_table(spark: SparkSession, index: geo.GeoIndex, quarantine_path: str, located_path: str) -> DataFrame:
    """Moves replayed records from a quarantine table to a located table, and returns the latter.

    Located rows are appended first, without those that an interrupted run appended before;
    then the records leave the quarantine. So it can run again at any time. The
    quarantine that stays is written aside first, as it is read and replaced at one path.
    """
    located, remaining = replay_quarantine(spark.read.parquet(quarantine_path), index)
    located = enrich.with_event_date(located)
    before = read_appended(spark, located_path, located.schema).select(*TOPIC_ID_COLUMNS)
    fresh = located.join(before, TOPIC_ID_COLUMNS, "left_anti")
    fresh.select(*located.columns).write.mode("append").partitionBy("event_date").parquet(located_path)
    aside = scratch_dir(spark, "quarantine-left")
    remaining.write.parquet(aside)
    spark.read.schema(remaining.schema).parquet(aside).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(located.schema).parquet(located_path)


def replay_quarantine_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantines the topics' malformed records, then replays those with odd dates into the located table."""
    use_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "replay")
    validate_logs_quarantine(spark, tables_dir, f"{out_dir}/quarantine")
    located = replay_into_table(spark, geo_index(spark, tables_dir), f"{out_dir}/quarantine", f"{out_dir}/located")
    return located.select(*TOPIC_ID_COLUMNS, *ENRICHED_COLUMNS)


def label_latest_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's current label: the normalised label at its latest labelling, null on disagreement."""
    use_utc(spark)
    return latest_labels(table(spark, tables_dir, "client_labels"))
