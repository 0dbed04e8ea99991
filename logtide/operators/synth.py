"""Reproducible synthetic access traffic, generated as Spark columns.

Every field of row ``id`` is a function of (seed, field name, id) through
``logtide.functions.draws``, so output never depends on partitioning. Running
clocks are prefix sums; they are computed per block of ids with a window, and
blocks are offset by a prefix sum over one row per block, so no task sorts more
than one block.
"""

import random
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions import draws
from logtide.sinks.tables import materialize

# Field distributions of the synthetic traffic.
METHODS = ["GET", "POST", "DELETE", "PUT"]
METHOD_WEIGHTS = [0.8, 0.1, 0.05, 0.05]
STATUSES = [200, 404, 500, 301]
STATUS_WEIGHTS = [0.9, 0.04, 0.02, 0.04]
PROTOCOL = "HTTP/1.0"
SIZE_MEAN, SIZE_STDDEV = 5000.0, 50.0
GAP_MIN, GAP_MAX = 30, 300
AGENT_WEIGHTS = [0.5, 0.3, 0.1, 0.05, 0.05]

# Word pools for made-up paths and referrer addresses.
WORDS = ["about", "archive", "blog", "data", "docs", "files", "help", "home", "images", "info",
         "list", "main", "media", "news", "notes", "posts", "report", "search", "shop", "tags",
         "terms", "user", "wiki", "work"]
TEXT_EXTENSIONS = ["css", "csv", "html", "js", "json", "txt"]
DOMAINS = ["alpha", "bravo", "cedar", "delta", "ember", "fable", "grove", "harbor", "iris",
           "juniper", "kestrel", "lumen", "maple", "nimbus", "orchid", "pine", "quartz", "raven",
           "sierra", "tundra"]
TLDS = ["com", "net", "org", "info", "biz"]

BLOCK = 1 << 20


def url_paths(seed: int, count: int = 10) -> list:
    """``count`` different text-file paths of depth 0 to 2, fixed by the seed."""
    rng = random.Random(f"{seed}:urls")
    paths = []
    while len(paths) < count:
        depth = rng.randint(0, 2)
        folders = "".join(f"/{rng.choice(WORDS)}" for _ in range(depth))
        path = f"{folders}/{rng.choice(WORDS)}.{rng.choice(TEXT_EXTENSIONS)}"
        if path not in paths:
            paths.append(path)
    return paths


def user_agents(seed: int) -> list:
    """Five browser strings fixed by the seed: Chrome, Firefox, Safari, IE, Opera."""
    rng = random.Random(f"{seed}:agents")
    chrome = (f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) "
              f"Chrome/{rng.randint(60, 120)}.0.{rng.randint(1000, 6000)}.{rng.randint(10, 200)} Safari/537.36")
    firefox_v = rng.randint(50, 120)
    firefox = f"Mozilla/5.0 (X11; Linux x86_64; rv:{firefox_v}.0) Gecko/20100101 Firefox/{firefox_v}.0"
    safari = (f"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_{rng.randint(10, 15)}_{rng.randint(0, 7)}) "
              f"AppleWebKit/605.1.15 (KHTML, like Gecko) Version/{rng.randint(10, 17)}.0 Safari/605.1.15")
    ie = f"Mozilla/5.0 (compatible; MSIE {rng.randint(7, 10)}.0; Windows NT 6.{rng.randint(0, 3)}; Trident/{rng.randint(4, 7)}.0)"
    opera = f"Opera/9.{rng.randint(10, 99)} (Windows NT 6.{rng.randint(0, 3)}; en-US) Presto/2.{rng.randint(5, 12)}.{rng.randint(100, 400)} Version/{rng.randint(10, 12)}.00"
    return [chrome, firefox, safari, ie, opera]


def _pick(seed, field: str, row_id: Column, pool: list) -> Column:
    idx = draws.uniform_int(seed, field, row_id, 0, len(pool) - 1)
    return F.get(F.array(*[F.lit(p) for p in pool]), idx.cast("int"))


def random_ipv4(seed, row_id: Column) -> Column:
    first = draws.uniform_int(seed, "host.1", row_id, 1, 223)
    rest = [draws.uniform_int(seed, f"host.{i}", row_id, 0, 255) for i in (2, 3, 4)]
    return F.concat_ws(".", first, *rest)


def random_referrer(seed, row_id: Column) -> Column:
    """A made-up address; its last part comes from the row id, so no two rows share one."""
    scheme = _pick(seed, "ref.scheme", row_id, ["http", "https"])
    return F.concat(scheme, F.lit("://www."), _pick(seed, "ref.domain", row_id, DOMAINS), F.lit("."),
                    _pick(seed, "ref.tld", row_id, TLDS), F.lit("/"),
                    _pick(seed, "ref.path", row_id, WORDS), F.lit("/"), F.lower(F.hex(row_id)), F.lit("/"))


def assign_weighted(df: DataFrame, row_key: Column, out: str, values: list, weights=None,
                    seed: int = 0, field: str | None = None) -> DataFrame:
    """Adds ``out`` drawn from ``values`` with ``weights``, reproducibly per ``row_key``."""
    draw = draws.uniform_draw(seed, field or out, row_key)
    return df.withColumn(out, draws.weighted_pick(draw, values, weights))


def prefix_sum(df: DataFrame, block: list, order: list, value: Column, out: str,
               broadcast_limit: int = 2_000_000, partition: list = ()) -> DataFrame:
    """Adds ``out``: the running sum of ``value`` over rows ordered by ``block`` then ``order``.

    Sums run inside each block with a window; each block then adds the total of
    all earlier blocks, found from one row per block. With ``partition`` (a
    prefix of ``block``) the sum restarts for each partition value. The table
    of block offsets is computed once; it is broadcast when its row count is
    within ``broadcast_limit`` and joined by a shuffle otherwise. Block keys
    may be null.
    """
    df = df.withColumn("_v", value)
    inner = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_inner", F.sum("_v").over(inner))
    totals = df.groupBy(*block).agg(F.sum("_v").alias("_total"))
    rest = [c for c in block if c not in partition]
    earlier = Window.partitionBy(*partition).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in block],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    if offsets.count() <= broadcast_limit:
        offsets = F.broadcast(offsets)
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in block]
    joined = df.join(offsets, cond).drop(*[f"_o_{c}" for c in block])
    return joined.withColumn(out, F.col("_before") + F.col("_inner")).drop("_v", "_inner", "_before")


def event_times(df: DataFrame, row_key: Column, block: list, order: list, start: datetime,
                step: float | None, seed: int = 0, position: str | None = None) -> DataFrame:
    """Adds ``event_time``: one step after the previous row's, the first one step after ``start``.

    With ``step`` the time is start + (position + 1) * step; without, each gap is a
    uniform integer of 30 to 300 seconds and the clock is their running sum.
    """
    start_s = F.unix_seconds(F.lit(start).cast("timestamp"))
    if step is not None:
        pos = F.col(position) if position else None
        if pos is None:
            df = prefix_sum(df, block, order, F.lit(1), "_pos1")
            pos = F.col("_pos1") - 1
        t = F.timestamp_micros(((start_s + (pos + 1) * F.lit(step)) * 1_000_000).cast("bigint"))
        return df.withColumn("event_time", t).drop("_pos1")
    gap = draws.uniform_int(seed, "gap", row_key, GAP_MIN, GAP_MAX)
    df = prefix_sum(df, block, order, gap, "_elapsed")
    return df.withColumn("event_time", F.timestamp_seconds(start_s + F.col("_elapsed"))).drop("_elapsed")


def synthesize_logs(ids: DataFrame, seed: int, start: datetime, step: float | None = None,
                    id_col: str = "id", host: Column | None = None, overrides: dict | None = None) -> DataFrame:
    """Synthetic access events for the rows of ``ids`` (a bigint ``id`` column).

    ``host`` replaces the random IPv4 client address when given. ``overrides`` maps names of
    output columns to expressions that replace the drawn values. They may use the output columns
    and, as fields of the struct ``given``, the columns of ``ids``.
    """
    rid = F.col(id_col)
    urls, agents = url_paths(seed), user_agents(seed)
    df = ids.select(
        rid.alias("id"),
        (host if host is not None else random_ipv4(seed, rid)).alias("host"),
        F.lit("-").alias("user_id"),
        draws.weighted_pick(draws.uniform_draw(seed, "method", rid), METHODS, METHOD_WEIGHTS).alias("req_method"),
        _pick(seed, "url", rid, urls).alias("req_url"),
        F.lit(PROTOCOL).alias("req_protocol"),
        draws.weighted_pick(draws.uniform_draw(seed, "status", rid), STATUSES, STATUS_WEIGHTS)
        .cast("int").alias("status"),
        draws.normal_draw(seed, "bytes", rid, SIZE_MEAN, SIZE_STDDEV).cast("bigint").alias("bytes"),
        random_referrer(seed, rid).alias("referrer"),
        draws.weighted_pick(draws.uniform_draw(seed, "agent", rid), agents, AGENT_WEIGHTS).alias("user_agent"),
        *([F.struct("*").alias("given")] if overrides else []),
    )
    df = df.withColumn("_block", F.floor(F.col("id") / BLOCK))
    if step is not None:
        df = event_times(df, F.col("id"), ["_block"], ["id"], start, step, seed, position="id")
    else:
        df = event_times(df, F.col("id"), ["_block"], ["id"], start, None, seed)
    df = df.withColumnRenamed("event_time", "datetime")
    return (df.withColumns(overrides) if overrides else df).select(
        "id", "host", "user_id", "datetime", "req_method", "req_url", "req_protocol", "status", "bytes",
        "referrer", "user_agent")


def synthesize_ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    return spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
