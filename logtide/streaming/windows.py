"""Windowed counts over the enriched stream, by log time with a watermark.

The aggregations are Spark's own: state per window lives in the state store
and is dropped once the watermark passes the window's end. They run in update
mode into a changelog table, so each window's last reported value is kept even
for windows still open when a bounded replay ends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_hour


def windowed_counts(landed: DataFrame, width: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    return (landed.withWatermark("datetime", delay)
            .groupBy(F.window("datetime", width))
            .agg(F.count("*").alias("requests"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "requests"))


def sliding_error_rate(landed: DataFrame, width: str = "5 minutes", slide: str = "1 minute",
                       delay: str = "10 minutes") -> DataFrame:
    return (landed.withWatermark("datetime", delay)
            .groupBy(F.window("datetime", width, slide))
            .agg(F.count("*").alias("requests"),
                 F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"))
            .select(F.col("window.start").alias("window_start"), "requests", "server_errors",
                    (F.col("server_errors") / F.col("requests")).alias("error_share")))


def hot_clients(landed: DataFrame, width: str = "10 minutes", limit: int = 100,
                delay: str = "10 minutes") -> DataFrame:
    """Per window and host, counts above ``limit`` (rows only once the budget is exceeded)."""
    counts = (landed.withWatermark("datetime", delay)
              .groupBy(F.window("datetime", width), "host")
              .agg(F.count("*").alias("requests")))
    return (counts.where(F.col("requests") > limit)
            .select(F.col("window.start").alias("window_start"), "host", "requests"))


def hourly_rollup(landed: DataFrame) -> DataFrame:
    """Running totals per UTC hour and country; no watermark, so late records still count."""
    return (landed.groupBy(utc_hour(F.col("datetime")).alias("hour"), "countryCode")
            .agg(F.count("*").alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")))
