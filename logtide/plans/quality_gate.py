"""Publishing topic records hour by hour, as long as their feed is sound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_hour
from logtide.operators import enrich, geo, parse
from logtide.plans.common import geo_index, scratch_dir, table, use_utc
from logtide.schemas import TOPIC_ID_COLUMNS

HOURS = "hour timestamp, records bigint, rejected bigint, rejected_share double, passed boolean, published bigint"


def enrich_with_quality_gate(spark: SparkSession, tables_dir: str, max_share: float = 0.05, min_records: int = 100,
                             out_dir: str | None = None) -> DataFrame:
    """Both input topics enriched up to the first hour with too many malformed lines; one row per hour."""
    use_utc(spark)
    return publish_sound_hours(table(spark, tables_dir, "http_log_records"), geo_index(spark, tables_dir),
                               out_dir or scratch_dir(spark, "sound-hours"), max_share, min_records)


def publish_sound_hours(records: DataFrame, index: geo.GeoIndex, out_dir: str, max_share: float = 0.05,
                        min_records: int = 100) -> DataFrame:
    """Publishes the hours before the first failed one; reports those and the failed one.

    An hour (UTC, by arrival) fails if more than ``max_share`` of at least ``min_records`` records are
    malformed. Located records go to ``out_dir/values`` as JSON, malformed ones with their reason to
    ``out_dir/quarantine``, those of the failed hour too. ``out_dir/hours`` lists the published hours.

    Another run with the same ``out_dir`` goes on after the last published hour, so it stops at the same
    place again unless the limits or the records have changed. Each hour has a folder of its own in both
    tables, and a run that was cut short is replaced by the next, without loss or repeats. Records
    that arrive for a published hour later on are not looked at.
    """
    spark = records.sparkSession
    done = _written(spark, f"{out_dir}/hours", HOURS)
    last = done.agg(F.max("hour")).first()[0]
    due = records if last is None else records.where(F.col("timestamp") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))

    def checked(rows):
        lines = parse.record_lines(rows).select(*TOPIC_ID_COLUMNS, utc_hour(F.col("timestamp")).alias("hour"), "line")
        return parse.check_lines(lines, "line")

    share = F.col("rejected") / F.col("records")
    hours = checked(due).groupBy("hour").agg(F.count("*").alias("records"), F.count("error").alias("rejected")).select(
        "*", share.alias("rejected_share"), ((F.col("records") < min_records) | (share <= max_share)).alias("passed")).cache()
    failed = hours.where("not passed").agg(F.min("hour")).first()[0]
    if failed is not None:
        due = due.where(F.col("timestamp") < F.lit(failed) + F.expr("INTERVAL 1 HOUR"))
        hours = hours.where(F.col("hour") <= F.lit(failed))
    ids = [*TOPIC_ID_COLUMNS, "hour"]
    rows = checked(due)
    _replace_hours(parse.quarantined(rows).select(*ids, F.col("line").alias("value"), "error"), f"{out_dir}/quarantine")
    sound = parse.accepted(rows if failed is None else rows.where(F.col("hour") < F.lit(failed)))
    values = enrich.to_json_records(geo.keep_located(enrich.enrich_parsed(sound, index, extra=ids)), extra=ids)
    _replace_hours(values, f"{out_dir}/values")
    published = spark.read.schema(values.schema).parquet(f"{out_dir}/values").groupBy("hour").agg(F.count("*").alias("published"))
    report = hours.join(published, "hour", "left").select(
        "hour", "records", "rejected", "rejected_share", "passed",
        F.when(F.col("passed"), F.coalesce("published", F.lit(0))).otherwise(0).alias("published"))
    report.where("passed").coalesce(1).write.mode("append").parquet(f"{out_dir}/hours")
    return _written(spark, f"{out_dir}/hours", HOURS).unionByName(report.where("not passed"))


def _replace_hours(rows: DataFrame, path: str) -> None:
    """Writes ``rows`` over the hours that they hold. A busy hour is dealt to as many tasks as its size needs."""
    (rows.hint("rebalance", "hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one is written first if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
