"""Jobs over raw input: topic records and log-folder lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_hour
from logtide.operators import parse
from logtide.plans.common import scratch_dir, table, use_utc
from logtide.sources import files, topics

# Where the log folders of the servers live in the log-file table.
LOG_ROOT = "file:///srv/weblogs"


def _records(spark, tables_dir):
    use_utc(spark)
    return table(spark, tables_dir, "http_log_records")


def _lines(spark, tables_dir):
    use_utc(spark)
    return table(spark, tables_dir, "log_file_lines")


def decode_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record as a trimmed text line."""
    return parse.decode_lines(_records(spark, tables_dir))


def unwrap_json_envelope(spark: SparkSession, tables_dir: str, topic: str = "access_connect") -> DataFrame:
    """Lines of the connector topic, unwrapped from their JSON string literals."""
    return parse.unwrap_json_envelope(_records(spark, tables_dir).where(F.col("topic") == topic))


def wrap_json_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-file lines wrapped as JSON string literals."""
    return parse.wrap_json_envelope(_lines(spark, tables_dir).select("file_path", "value"))


def strip_vhost_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = parse.strip_vhost_prefix(_lines(spark, tables_dir))
    return out.select("file_path", "value", "vhost", "host")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_access_log(_lines(spark, tables_dir), "value")


def type_log_fields_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_access_log(_lines(spark, tables_dir), "value", lenient_dates=True)


def validate_logs_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None,
                             strict: bool = False) -> DataFrame:
    """Writes the malformed records with their reason to a table of their own and returns it."""
    out = out or scratch_dir(spark, "quarantine")
    checked = parse.validate_records(_records(spark, tables_dir), strict=strict)
    parse.quarantine_rows(checked).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_logs_strict(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The same, with a missing or oversized status or size as one more reason."""
    return validate_logs_quarantine(spark, tables_dir, out, strict=True)


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records per topic and reason, with their share of the topic's records."""
    checked = parse.validate_records(_records(spark, tables_dir))
    counts = checked.groupBy("topic", "error").agg(F.count("*").alias("records"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return (counts.withColumn("share", share).where(F.col("error").isNotNull())
            .select("topic", "error", "records", "share"))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _records(spark, tables_dir).groupBy("topic", "partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return out.select("topic", "partition", "records", "min_offset", "max_offset",
                      missing.alias("missing"), "null_values", "first_timestamp", "last_timestamp")


def duplicate_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating an earlier record's exact bytes, per topic."""
    out = _records(spark, tables_dir).groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.countDistinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"))
    return out.withColumn("repeated", F.col("records") - F.col("null_values") - F.col("distinct_values"))


def read_topic(spark: SparkSession, tables_dir: str, topic: str = "access_raw") -> DataFrame:
    """One topic's records, all seven columns, from a topic-shaped table."""
    return _records(spark, tables_dir).where(F.col("topic") == topic)


def publish_lines(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The topic records the shipper sends for each log-file line."""
    return topics.publish_records(_lines(spark, tables_dir), "value", key)


def read_log_files(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT,
                   suffix: str = ".log") -> DataFrame:
    """Lines of the .log files directly inside each server folder."""
    return files.select_log_files(_lines(spark, tables_dir), root, suffix).select("file_path", "value")


def write_log_files(spark: SparkSession, tables_dir: str, out: str | None = None,
                    compressed: bool = True) -> DataFrame:
    """Appends every log-file line under a path and reads the lines back."""
    out = out or scratch_dir(spark, "access-logs") + (".gz" if compressed else "")
    files.write_log_files(_lines(spark, tables_dir), out)
    return spark.read.option("lineSep", "\n").text(out)



def server_log_completeness(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT) -> DataFrame:
    """Each server's lines per hour beside what the other servers' traffic suggests, to find lost logs."""
    use_utc(spark)
    lines = files.select_archive_files(table(spark, tables_dir, "log_file_lines"), root).select("file_path", "value")
    good = parse.accepted(parse.check_lines(lines, "value"))
    counted = good.groupBy(F.element_at(F.split("file_path", "/"), -2).alias("server"), utc_hour(F.col("datetime")).alias("hour")).agg(
        F.count("*").alias("lines")).cache()
    # Every server in every hour: one row per server with the hours seen anywhere, a list as long as the time covered.
    servers = counted.groupBy("server").agg(F.sum("lines").alias("_own"))
    every = counted.agg(F.collect_set("hour").alias("_hours"), F.sum("lines").alias("_all"))
    grid = servers.join(F.broadcast(every)).select("server", "_own", "_all", F.explode("_hours").alias("hour"))
    by_hour = counted.groupBy("hour").agg(F.sum("lines").alias("_in_hour"))
    rows = grid.join(counted, ["server", "hour"], "left").join(by_hour, "hour")
    own = F.coalesce("lines", F.lit(0))
    return rows.select("server", "hour", own.alias("lines"), (F.col("_in_hour") - own).alias("other_lines"),
                       ((F.col("_in_hour") - own) * F.try_divide("_own", F.col("_all") - F.col("_own"))).alias("expected_lines"))
