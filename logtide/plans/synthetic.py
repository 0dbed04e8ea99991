"""Jobs generating reproducible synthetic traffic sized by the given tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import draws
from logtide.functions.ip import long_to_ipv4
from logtide.operators import geo, render, synth
from logtide.operators.landed import landed_by_digest
from logtide.plans.common import ensure_checkpoint_dir, scratch_dir, table, use_utc
from logtide.sinks.tables import materialize
from logtide.sources import files

DEFAULT_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
BROADCAST_LOOKUP_ROWS = 4_000_000
REQUEST_COLUMNS = ["req_method", "req_url", "req_protocol", "status", "bytes"]


def _topic_key():
    return F.concat_ws(":", "topic", "partition", "offset")


def synthesize_access_logs(spark: SparkSession, tables_dir: str, seed: int = 0,
                           start: datetime = DEFAULT_START, step: float | None = None) -> DataFrame:
    """One synthetic event per input record (the record values are not used)."""
    use_utc(spark)
    n = table(spark, tables_dir, "http_log_records").count()
    return synth.synthesize_logs(synth.synthesize_ids(spark, n), seed, start, step)


def assign_event_times(spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_START,
                       step: float | None = 5.0, seed: int = 0) -> DataFrame:
    """Each record (once per topic, partition, offset) one step after the one before it."""
    use_utc(spark)
    recs = table(spark, tables_dir, "http_log_records").select("topic", "partition", "offset").distinct()
    recs = recs.withColumn("_block", F.floor(F.col("offset") / synth.BLOCK))
    out = synth.event_times(recs, _topic_key(), ["topic", "partition", "_block"], ["offset"],
                            start, step, seed)
    return out.select("topic", "partition", "offset", "event_time")


def assign_weighted(spark: SparkSession, tables_dir: str, values=None, weights=None,
                    seed: int = 0, field: str = "method") -> DataFrame:
    use_utc(spark)
    values = values or synth.METHODS
    weights = weights if weights is not None else (synth.METHOD_WEIGHTS if values == synth.METHODS else None)
    recs = table(spark, tables_dir, "http_log_records").select("topic", "partition", "offset").distinct()
    out = synth.assign_weighted(recs, _topic_key(), field, values, weights, seed, field)
    return out.select("topic", "partition", "offset", field)


def generate_synthetic_log_files(spark: SparkSession, tables_dir: str, seed: int = 0,
                                 start: datetime = DEFAULT_START, layout: str = "elf",
                                 out: str | None = None) -> DataFrame:
    """As many synthetic lines as the log-file table holds, written as gzip text, read back."""
    use_utc(spark)
    n = table(spark, tables_dir, "log_file_lines").count()
    rows = synth.synthesize_logs(synth.synthesize_ids(spark, n), seed, start)
    lines = render.render_log_lines(rows, layout, offset="+0000").select(F.col("line").alias("value"))
    out = out or scratch_dir(spark, "synthetic-logs") + ".gz"
    files.write_log_files(lines, out)
    return spark.read.option("lineSep", "\n").text(out)


def synthesize_traffic_for_networks(spark: SparkSession, tables_dir: str, n: int | None = None,
                                    seed: int = 0, start: datetime = DEFAULT_START) -> DataFrame:
    """Synthetic events whose clients are uniform over the addresses the IPv4 networks cover.

    The covered addresses are the disjoint ranges laid end to end; a uniform
    offset into that line is mapped back to its range with a bucketed join.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    networks = table(spark, tables_dir, "geo_networks")
    if n is None:
        n = 100 * networks.count()
    ranges = geo.load_geo_ranges(networks).select("ip_start", "ip_end")
    ranges = ranges.withColumn("_size", F.col("ip_end") - F.col("ip_start") + 1)
    ranges = ranges.withColumn("_block", F.shiftright("ip_start", 24))
    ranges = synth.prefix_sum(ranges, ["_block"], ["ip_start"], F.col("_size"), "_upto")
    ranges = ranges.withColumn("_from", F.col("_upto") - F.col("_size"))
    total = ranges.agg(F.sum("_size")).first()[0] or 0
    if total == 0:
        raise ValueError("the location database covers no IPv4 address")
    bits = 20
    lookup = materialize(ranges.select(
        F.explode(F.sequence(F.shiftright("_from", bits), F.shiftright(F.col("_upto") - 1, bits))).alias("_bk"),
        "_from", "_upto", "ip_start"))
    # At most ranges + 4,096 rows (2^32 offsets in 2^20-wide buckets); checked anyway.
    if lookup.count() <= BROADCAST_LOOKUP_ROWS:
        lookup = F.broadcast(lookup)
    ids = synth.synthesize_ids(spark, n)
    ids = ids.withColumn("_u", F.floor(draws.uniform_draw(seed, "client", F.col("id")) * total).cast("bigint"))
    ids = ids.withColumn("_bk", F.shiftright("_u", bits))
    placed = ids.join(lookup, "_bk").where(
        (F.col("_u") >= F.col("_from")) & (F.col("_u") < F.col("_upto")))
    placed = placed.withColumn("_addr", long_to_ipv4(F.col("ip_start") + F.col("_u") - F.col("_from")))
    return synth.synthesize_logs(placed.select("id", "_addr"), seed, start, host=F.col("_addr"))


def synthesize_observed_traffic(spark: SparkSession, tables_dir: str, seed: int = 0, start: datetime = DEFAULT_START,
                                step: float | None = None) -> DataFrame:
    """As many synthetic events as records have landed, with requests like theirs from invented clients.

    Each event copies method, URL, protocol, status and size together from one landed record, drawn
    with replacement. Records are numbered in order of their digests, so the draw doesn't depend on
    how they are stored.
    """
    use_utc(spark)
    path = scratch_dir(spark, "observed-requests")
    landed_by_digest(table(spark, tables_dir, "located_records"), REQUEST_COLUMNS).write.parquet(path)
    seen = spark.read.parquet(path).withColumn("_block", F.substring("_digest", 1, 2))
    n = seen.count()
    numbered = synth.prefix_sum(seen, ["_block"], ["_digest"], F.lit(1), "_place").select("_place", *REQUEST_COLUMNS)
    drawn = F.floor(draws.uniform_draw(seed, "request", F.col("id")) * n).cast("bigint") + 1
    ids = synth.synthesize_ids(spark, n).withColumn("_place", drawn).join(numbered, "_place")
    return synth.synthesize_logs(ids, seed, start, step, overrides={c: F.col(f"given.{c}") for c in REQUEST_COLUMNS})
