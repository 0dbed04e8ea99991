"""Lenient log dates: out-of-range days and times roll over, full month names parse."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, abbreviated and in full, to month numbers.
MONTHS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11,
    "december": 12,
}

LENIENT_WHEN = (
    r"^(\d{1,2})/([A-Za-z]+)/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})\s([+\-])(\d{2})(\d{2})\z"
)



def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in MONTHS.items() for x in pair])


def lenient_instant(when: Column) -> Column:
    """Group 4 of a log line as an instant, rolling over out-of-range fields.

    The instant is the first day of the month at the given offset, plus day - 1
    days, plus the hours, minutes and seconds. Null when the month word is not an
    English month or a field is not numeric.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(when, LENIENT_WHEN, i)

    shaped = when.rlike(LENIENT_WHEN)
    month = F.try_element_at(_month_map(), F.lower(g(2)))
    year = g(3).try_cast("int")
    off_h, off_m = g(8).try_cast("int"), g(9).try_cast("int")
    offset = F.when(g(7) == "-", -1).otherwise(1) * (off_h * 3600 + off_m * 60)
    seconds = (
        F.unix_date(F.make_date(year, month, F.lit(1))).cast("bigint") * 86400
        + (g(1).try_cast("bigint") - 1) * 86400
        + g(4).try_cast("bigint") * 3600
        + g(5).try_cast("bigint") * 60
        + g(6).try_cast("bigint")
        - offset
    )
    valid = shaped & month.isNotNull() & (year >= 1) & (off_h <= 18) & (off_m <= 59)
    return F.when(valid, F.timestamp_seconds(seconds))
