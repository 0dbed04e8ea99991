"""Traffic reports over landed enriched records.

Every report is a grouped aggregation: Spark aggregates partially on the map
side before shuffling, so a client or URL that holds a large share of the rows
collapses to one partial row per task before the exchange. Exact distinct counts
plan as an aggregation on (group, value) first, which spreads a hot group over
many tasks. Top-k reports sort only inside each task and merge the k best.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_date, utc_hour, utc_minute


def _bytes_sum():
    return F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")


def _ranked_top(grouped: DataFrame, order, k: int) -> DataFrame:
    """The first k groups by ``order`` with a 1-based ``rank`` (only k rows are ranked)."""
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def traffic_by_country_hourly(landed: DataFrame) -> DataFrame:
    return (landed.groupBy(utc_hour(F.col("datetime")).alias("hour"), "countryCode")
            .agg(F.count("*").alias("requests"), _bytes_sum().alias("bytes"),
                 F.countDistinct("host").alias("distinct_hosts")))


def status_by_continent_daily(landed: DataFrame) -> DataFrame:
    counts = (landed.groupBy(utc_date(F.col("datetime")).alias("day"), "continentCode", "status")
              .agg(F.count("*").alias("requests")))
    day_continent = Window.partitionBy("day", "continentCode")
    errors = F.sum(F.when(F.col("status") >= 500, F.col("requests")).otherwise(0)).over(day_continent)
    total = F.sum("requests").over(day_continent)
    return counts.withColumn("error_share", errors / total)


def top_urls(landed: DataFrame, k: int = 100) -> DataFrame:
    grouped = (landed.where(F.col("req_url").isNotNull()).groupBy("req_url")
               .agg(F.count("*").alias("requests"), F.countDistinct("host").alias("distinct_hosts")))
    top = _ranked_top(grouped, [F.desc("requests"), F.asc("req_url")], k)
    return top.select("rank", "req_url", "requests", "distinct_hosts")


def top_client_hosts(landed: DataFrame, k: int = 100) -> DataFrame:
    grouped = landed.groupBy("host").agg(
        F.count("*").alias("requests"), _bytes_sum().alias("bytes"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("error_requests"),
        F.countDistinct("req_url").alias("distinct_urls"))
    top = _ranked_top(grouped, [F.desc("requests"), F.asc("host")], k)
    return top.select("rank", "host", "requests", "bytes", "error_requests", "distinct_urls")


def referrer_domain(referrer):
    """Lower-cased text after the first "://" up to "/", "?", "#", ":" or the end."""
    return F.lower(F.regexp_extract(referrer, r"://([^/?#:]*)", 1))


def referrer_domains(landed: DataFrame) -> DataFrame:
    with_domain = landed.withColumn("domain", referrer_domain(F.col("referrer")))
    return (with_domain.where(F.col("referrer").contains("://") & (F.col("domain") != ""))
            .groupBy("domain")
            .agg(F.count("*").alias("requests"), F.countDistinct("host").alias("distinct_hosts")))


def method_status_matrix(landed: DataFrame) -> DataFrame:
    return landed.groupBy("req_method", "status").agg(
        F.count("*").alias("requests"), _bytes_sum().alias("bytes"))


def user_agent_top(landed: DataFrame, k: int = 50) -> DataFrame:
    grouped = (landed.where(F.col("user_agent").isNotNull()).groupBy("user_agent")
               .agg(F.count("*").alias("requests"), F.countDistinct("host").alias("distinct_hosts")))
    top = _ranked_top(grouped, [F.desc("requests"), F.asc("user_agent")], k)
    return top.select("rank", "user_agent", "requests", "distinct_hosts")


def unique_clients_daily(landed: DataFrame) -> DataFrame:
    return landed.groupBy(utc_date(F.col("datetime")).alias("day")).agg(
        F.count("*").alias("requests"), F.countDistinct("host").alias("distinct_hosts"),
        F.countDistinct("countryCode").alias("distinct_countries"))


def new_vs_returning_clients(landed: DataFrame) -> DataFrame:
    """One shuffle by host (partially aggregated) gives each host's active days."""
    per_host = (landed.groupBy("host")
                .agg(F.collect_set(utc_date(F.col("datetime"))).alias("days")))
    active = per_host.select(
        F.explode("days").alias("day"), F.array_min("days").alias("first_day"))
    return active.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_clients"),
        F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning_clients"))


def client_first_last_seen(landed: DataFrame) -> DataFrame:
    return landed.groupBy("host").agg(
        F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen"),
        F.count("*").alias("requests"), _bytes_sum().alias("bytes"),
        F.countDistinct(utc_date(F.col("datetime"))).alias("active_days"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("error_requests"))


def late_arrival_report(landed_ids: DataFrame) -> DataFrame:
    """Delay of each delivery (topic timestamp minus log time), per UTC day of log time."""
    delay = F.unix_micros("timestamp") - F.unix_micros("datetime")
    return (landed_ids.withColumn("_delay", delay)
            .groupBy(utc_date(F.col("datetime")).alias("day"))
            .agg(F.count("*").alias("records"),
                 F.count(F.when(F.col("_delay") > 3_600_000_000, 1)).alias("late"),
                 F.floor(F.max("_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def geo_grid_heatmap(landed: DataFrame) -> DataFrame:
    known = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
             & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    return (landed.where(known)
            .groupBy(F.floor("latitude").cast("int").alias("lat_cell"),
                     F.floor("longitude").cast("int").alias("lon_cell"))
            .agg(F.count("*").alias("requests"), F.countDistinct("host").alias("distinct_hosts")))


def scanner_suspects(landed: DataFrame, min_requests: int = 20, min_share: float = 0.5) -> DataFrame:
    per_host = landed.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.countDistinct("req_url").alias("distinct_urls"))
    per_host = per_host.withColumn("error_share", F.col("client_errors") / F.col("requests"))
    return (per_host.where((F.col("requests") >= min_requests) & (F.col("error_share") >= min_share))
            .select("host", "requests", "client_errors", "error_share", "distinct_urls"))


def request_rate_spikes(landed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Minutes above mean + sigmas * deviation, empty minutes counting zero.

    Empty minutes need not exist as rows: the mean and deviation over every
    minute from the first to the last follow from the per-minute counts and the
    number of minutes in the span. The statistics are one row, broadcast.
    """
    per_minute = landed.groupBy(utc_minute(F.col("datetime")).alias("minute")).agg(
        F.count("*").alias("requests"))
    stats = per_minute.agg(
        ((F.unix_seconds(F.max("minute")) - F.unix_seconds(F.min("minute"))) / 60 + 1).alias("n"),
        F.sum("requests").cast("double").alias("s1"),
        F.sum(F.col("requests") * F.col("requests")).cast("double").alias("s2"))
    stats = stats.select(
        (F.col("s1") / F.col("n")).alias("mean"),
        F.sqrt(F.greatest(F.col("s2") / F.col("n") - F.pow(F.col("s1") / F.col("n"), 2), F.lit(0.0)))
        .alias("sd"))
    joined = per_minute.join(F.broadcast(stats), how="inner")
    z = (F.col("requests") - F.col("mean")) / F.col("sd")
    return (joined.where((F.col("sd") > 0) & (F.col("requests") > F.col("mean") + sigmas * F.col("sd")))
            .select("minute", "requests", z.alias("zscore")))


def bytes_percentiles_exact(landed: DataFrame, block_bits: int = 16) -> DataFrame:
    """Per countryCode: the smallest size v with at least q of the group at or below it.

    Sizes are counted per (country, size); a running count over sizes comes
    from a prefix sum within blocks of 2^block_bits sizes plus the totals of
    earlier blocks, so no task holds all of one country's sizes. Each quantile
    is then the least size whose running count reaches q times the total.
    """
    from logtide.operators.synth import prefix_sum

    sizes = (landed.where(F.col("bytes").isNotNull()).groupBy("countryCode", "bytes")
             .agg(F.count("*").alias("_n")))
    sizes = sizes.withColumn("_block", F.shiftright("bytes", block_bits))
    running = prefix_sum(sizes, ["countryCode", "_block"], ["bytes"], F.col("_n"), "_upto",
                         partition=["countryCode"])
    totals = sizes.groupBy(F.col("countryCode").alias("_c")).agg(F.sum("_n").alias("requests"))
    joined = running.join(totals, F.col("countryCode").eqNullSafe(F.col("_c")))

    def least(q):
        return F.min(F.when(F.col("_upto") >= F.lit(q) * F.col("requests"), F.col("bytes")))

    return joined.groupBy("countryCode").agg(
        F.first("requests").alias("requests"),
        least(0.5).alias("p50"), least(0.9).alias("p90"), least(0.99).alias("p99"))


def approx_bytes_quantiles(landed: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    out = (landed.where(F.col("bytes").isNotNull()).groupBy("countryCode")
           .agg(F.count("*").alias("requests"), q.alias("_q")))
    return out.select("countryCode", "requests", *[F.get("_q", i).cast("bigint").alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])])


def bytes_rollup_country_region_city(landed: DataFrame) -> DataFrame:
    rolled = landed.rollup("countryCode", "region", "city").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count("*").alias("requests"), _bytes_sum().alias("bytes"))
    return rolled.select("level", "countryCode", "region", "city", "requests", "bytes")


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct non-null values: a mergeable HLL sketch of 2^lg_k buckets.

    Small groups are counted exactly (the sketch keeps coupons until it fills);
    larger ones have a relative standard error of about 1.04 / sqrt(2^lg_k).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_unique_clients_by_country(landed: DataFrame, lg_k: int = 14) -> DataFrame:
    return landed.groupBy("countryCode").agg(
        F.count("*").alias("requests"), approx_distinct("host", lg_k).alias("approx_hosts"))


def approx_unique_urls_hourly(landed: DataFrame, lg_k: int = 14) -> DataFrame:
    return landed.groupBy(utc_hour(F.col("datetime")).alias("hour")).agg(
        F.count("*").alias("requests"), approx_distinct("req_url", lg_k).alias("approx_urls"))


def robot_traffic_daily(landed: DataFrame, robot_pattern: str) -> DataFrame:
    """Per UTC day: requests, those whose user agent names an automated client, and their share."""
    robot = F.coalesce(F.col("user_agent").rlike(robot_pattern), F.lit(False))
    out = landed.groupBy(utc_date(F.col("datetime")).alias("day")).agg(
        F.count("*").alias("requests"), F.count(F.when(robot, 1)).alias("robot_requests"),
        F.countDistinct(F.when(robot, F.col("host"))).alias("robot_hosts"))
    return out.withColumn("robot_share", F.col("robot_requests") / F.col("requests"))


def broken_links(landed: DataFrame, k: int = 100) -> DataFrame:
    """URLs most often answered 404, with the clients and referring domains that hit them."""
    missing = landed.where((F.col("status") == 404) & F.col("req_url").isNotNull())
    domain = referrer_domain(F.col("referrer"))
    grouped = missing.groupBy("req_url").agg(
        F.count("*").alias("not_found"), F.countDistinct("host").alias("distinct_hosts"),
        F.countDistinct(F.when(F.col("referrer").contains("://") & (domain != ""), domain))
        .alias("referring_domains"))
    top = _ranked_top(grouped, [F.desc("not_found"), F.asc("req_url")], k)
    return top.select("rank", "req_url", "not_found", "distinct_hosts", "referring_domains")
