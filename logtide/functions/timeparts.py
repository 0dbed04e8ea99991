"""UTC calendar parts of instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC period of ``seconds`` (a divisor of a day) holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)
