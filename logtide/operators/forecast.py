"""Hourly request forecasts per country from the observed traffic.

A seasonal profile: the forecast for an hour is the mean request count at the
same hour of day over the observed days (hours without traffic count as zero),
scaled by the ratio of the last day's volume to the mean daily volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_hour


def hourly_counts(landed: DataFrame) -> DataFrame:
    """countryCode, hour, requests."""
    return landed.groupBy("countryCode", utc_hour(F.col("datetime")).alias("hour")).agg(F.count("*").alias("requests"))


def hourly_forecast(landed: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """countryCode, hour, forecast_requests for the ``horizon_hours`` after the last observed hour."""
    return forecast_counts(hourly_counts(landed), horizon_hours)


def forecast_counts(hourly: DataFrame, horizon_hours: int = 24, last: datetime | None = None) -> DataFrame:
    """``hourly_forecast`` from hourly counts; ``last`` is the last observed hour, if it may lack traffic."""
    span = hourly.agg(F.min("hour").alias("first"), (F.max("hour") if last is None else F.lit(last)).alias("last"))
    hourly = hourly.join(F.broadcast(span), how="inner")
    days = (F.unix_seconds("last") - F.unix_seconds("first")) / 86400.0
    hourly = hourly.withColumn("_days", F.greatest(days, F.lit(1.0)))
    hourly = hourly.withColumn("_hod", F.hour("hour"))
    hourly = hourly.withColumn("_recent", F.col("hour") > F.col("last") - F.expr("INTERVAL 24 HOURS"))
    profile = hourly.groupBy("countryCode", "_hod").agg(
        (F.sum("requests") / F.first("_days")).alias("_mean"))
    level = hourly.groupBy("countryCode").agg(
        F.sum(F.when(F.col("_recent"), F.col("requests")).otherwise(0)).alias("_last_day"),
        (F.sum("requests") / F.first("_days")).alias("_daily"),
        F.first("last").alias("last"))
    level = level.withColumn("_scale", F.when(F.col("_daily") > 0, F.col("_last_day") / F.col("_daily"))
                             .otherwise(1.0))
    future = level.select(
        "countryCode", "_scale",
        F.explode(F.sequence(F.col("last") + F.expr("INTERVAL 1 HOUR"),
                             F.col("last") + F.expr(f"INTERVAL {horizon_hours} HOURS"),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    future = future.withColumn("_hod", F.hour("hour"))
    profile = profile.select(F.col("countryCode").alias("_code"), F.col("_hod").alias("_at"), "_mean")
    same = F.col("countryCode").eqNullSafe(F.col("_code")) & (F.col("_hod") == F.col("_at"))
    return future.join(profile, same, "left").select(
        "countryCode", "hour",
                      (F.coalesce(F.col("_mean"), F.lit(0.0)) * F.col("_scale")).alias("forecast_requests"))


def forecast_errors(landed: DataFrame, held_out_hours: int = 24) -> DataFrame:
    """How far a forecast made ``held_out_hours`` ago is off, beside repeating the day before it.

    One row per countryCode with any traffic: requests in the held-out hours (the last ones, up to
    that of the latest request), and the sums over these hours of the distance between requests and
    forecast (forecast_error) and between requests and those 24 hours earlier (repeat_error).
    """
    hourly = hourly_counts(landed).cache()
    last = hourly.agg(F.max("hour")).first()[0]
    split = None if last is None else last - timedelta(hours=held_out_hours)
    cut, day = F.lit(split).cast("timestamp"), F.expr("INTERVAL 24 HOURS")
    none = F.lit(0).cast("bigint")

    def part(rows, actual=none, repeated=none, forecast=F.lit(0.0)):
        return rows.select("countryCode", "hour", actual.alias("actual"), repeated.alias("repeated"), forecast.alias("forecast"))

    earlier = hourly.where(F.col("hour") <= cut)
    parts = (part(hourly, actual=F.when(F.col("hour") > cut, F.col("requests")).otherwise(0))
             .unionByName(part(hourly.withColumn("hour", F.col("hour") + day), repeated=F.col("requests")))
             .unionByName(part(forecast_counts(earlier, held_out_hours, split), forecast=F.col("forecast_requests"))))
    by_hour = parts.groupBy("countryCode", "hour").agg(*(F.sum(c).alias(c) for c in ("actual", "repeated", "forecast")))
    held_out = (F.col("hour") > cut) & (F.col("hour") <= F.lit(last).cast("timestamp"))
    total = lambda value: F.sum(F.when(held_out, value).otherwise(0))
    return by_hour.groupBy("countryCode").agg(
        total(F.col("actual")).alias("requests"), total(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
        total(F.abs(F.col("actual") - F.col("repeated"))).alias("repeat_error"))
