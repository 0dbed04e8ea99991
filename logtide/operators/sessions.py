"""Client visits: runs of requests with no gap above a threshold.

Requests are first summed up per client and time bucket. A bucket is no wider than
the gap, so all its requests belong to one visit, and a crawler with a tenth of
the traffic is aggregated like everyone else. Only the buckets, whose number is
bounded by the time covered, are put in order per client and joined into visits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_date


def join_spans(spans: DataFrame, gap_seconds: int = 1800, key: str = "host") -> DataFrame:
    """``spans`` with ``session_start``: the first time of the visit that each belongs to.

    ``spans`` has ``first`` and ``last`` times, and no two spans of a key overlap. A visit goes
    on while the next span starts at most ``gap_seconds`` after the last one ended.
    """
    in_order = Window.partitionBy(key).orderBy("first")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(F.coalesce(idle > gap_seconds * 1_000_000, F.lit(True)), F.col("first"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("_opens", opens)
            .withColumn("session_start", F.last("_opens", ignorenulls=True).over(so_far)).drop("_opens"))


def _bucketed(events, gap_seconds, bucket_seconds, key, ts):
    """Events with their bucket, and the buckets with their visit."""
    width = min(bucket_seconds or gap_seconds, gap_seconds) * 1_000_000
    events = events.where(F.col(key).isNotNull()).withColumn("_bucket", F.floor(F.unix_micros(ts) / width))
    spans = events.groupBy(key, "_bucket").agg(
        F.min(ts).alias("first"), F.max(ts).alias("last"), F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    return events, join_spans(spans, gap_seconds, key)


def _summed(spans, key):
    return spans.groupBy(key, "session_start").agg(
        F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def visits(events: DataFrame, gap_seconds: int = 1800, key: str = "host", ts: str = "datetime") -> DataFrame:
    """One row per session without its URLs: key, session_start, session_end, requests, bytes."""
    return _summed(_bucketed(events, gap_seconds, None, key, ts)[1], key)


def sessionize(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int | None = None,
               key: str = "host", ts: str = "datetime") -> DataFrame:
    """One row per session: key, session_start, session_end, requests, distinct_urls, bytes.

    A session starts at a key's first request and at every request more than
    ``gap_seconds`` after the previous one; a gap of exactly ``gap_seconds``
    continues the session and equal times never split one. Requests without a key
    are left out. Buckets are as wide as the gap unless ``bucket_seconds`` is less.
    """
    events, spans = _bucketed(events, gap_seconds, bucket_seconds, key, ts)
    urls = (events.where(F.col("req_url").isNotNull()).select(key, "_bucket", "req_url").distinct()
            .join(spans.select(key, "_bucket", "session_start"), [key, "_bucket"])
            .groupBy(key, "session_start").agg(F.countDistinct("req_url").alias("distinct_urls")))
    return _summed(spans, key).join(urls, [key, "session_start"], "left").select(
        key, "session_start", "session_end", "requests",
        F.coalesce("distinct_urls", F.lit(0)).alias("distinct_urls"), "bytes")


def session_stats(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, mean requests and duration, one-request visits."""
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return sessions.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("sessions"),
        F.avg("requests").alias("avg_requests"),
        F.avg(duration).alias("avg_duration_seconds"),
        F.count(F.when(F.col("requests") == 1, 1)).alias("single_request_sessions"))
