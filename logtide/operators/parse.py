"""From raw records to typed access-log fields, with malformed lines set aside.

Errors, checked in this order, each record taking the first that applies:

* ``empty``: the line is null or blank once U+0000 to U+0020 are trimmed;
* ``no_match``: the trimmed line fails the access-log grammar;
* ``bad_timestamp``: the date is not a real date and time (strict parsing), or
  fails the lenient rules when those are asked for;
* ``bad_number`` (strict only): status or size is "-", or size exceeds 2^31 - 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.dates import lenient_instant
from logtide.functions.envelope import unwrap_json_string, wrap_json_string
from logtide.functions.ip import ipv4_to_long
from logtide.functions.logline import (
    dash_to_null_int, dash_to_null_long, pack_groups, strict_instant, unpack_groups)
from logtide.functions.text import decode_utf8, first_token, trim_controls
from logtide.schemas import LOG_COLUMNS, TOPIC_ID_COLUMNS

# Topics whose records carry each line as a JSON string literal.
ENVELOPE_TOPICS = ("access_connect",)

INT_MAX = 2147483647


def decode_lines(records: DataFrame) -> DataFrame:
    """Topic records to trimmed text lines: topic, partition, offset, line."""
    return records.select(*TOPIC_ID_COLUMNS, trim_controls(decode_utf8(F.col("value"))).alias("line"))


def unwrap_json_envelope(records: DataFrame) -> DataFrame:
    """Records carrying a JSON string literal to the line it denotes (null if not one)."""
    return records.select(*TOPIC_ID_COLUMNS, unwrap_json_string(decode_utf8(F.col("value"))).alias("line"))


def wrap_json_envelope(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``wrapped``: each line as one JSON string literal."""
    return lines.withColumn("wrapped", wrap_json_string(F.col(value)))


def record_lines(records: DataFrame, envelope_topics=ENVELOPE_TOPICS) -> DataFrame:
    """Adds ``line``: the decoded value, unwrapped first on envelope topics. Untrimmed."""
    text = decode_utf8(F.col("value"))
    if envelope_topics:
        text = F.when(F.col("topic").isin(*envelope_topics), unwrap_json_string(text)).otherwise(text)
    return records.withColumn("line", text)


def check_lines(df: DataFrame, line: str = "line", strict: bool = False,
                lenient_dates: bool = False) -> DataFrame:
    """Adds the ten log columns and ``error`` (null for an accepted line).

    The grammar's regex runs once per line: its packed result is projected into
    its own column before the fields are split out of it. Every column of
    ``df`` is carried through, so select only what later steps need first.
    """
    trimmed = trim_controls(F.col(line))
    staged = df.withColumn("_trimmed", trimmed).withColumn("_packed", pack_groups(F.col("_trimmed")))
    # Passing the row through a generator makes ``_packed`` an opaque column:
    # filters on the parsed fields cannot be pushed below it, which would copy
    # the regex into every predicate.
    staged = staged.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in staged.columns]))))
    staged = staged.withColumn("_g", unpack_groups(F.col("_packed")))
    g = F.col("_g")
    instant = lenient_instant(g["when"]) if lenient_dates else strict_instant(g["when"])
    staged = staged.withColumn("datetime", instant)
    error = (
        F.when(F.col("_trimmed").isNull() | (F.col("_trimmed") == ""), F.lit("empty"))
        .when(~g["matched"], F.lit("no_match"))
        .when(F.col("datetime").isNull(), F.lit("bad_timestamp"))
    )
    if strict:
        oversized = (F.length(g["size"]) > 10) | (g["size"].try_cast("bigint") > INT_MAX)
        error = error.when(
            (g["status"] == "-") | (g["size"] == "-") | oversized, F.lit("bad_number"))
    fields = {
        "host": g["host"],
        "user_id": g["user"],
        "datetime": F.col("datetime"),
        "req_method": g["method"],
        "req_url": g["url"],
        "req_protocol": g["protocol"],
        "status": dash_to_null_int(g["status"]),
        "bytes": dash_to_null_long(g["size"]),
        "referrer": g["referrer"],
        "user_agent": g["agent"],
    }
    keep = [c for c in df.columns if c not in fields and c != "error"]
    out = staged.select(*keep, *[v.alias(k) for k, v in fields.items()], error.alias("error"))
    # A second barrier: filters on ``error`` then run on computed columns
    # instead of repeating the date parsing inside the filter.
    return out.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in out.columns]))))


def parse_access_log(lines: DataFrame, line: str = "value", lenient_dates: bool = False) -> DataFrame:
    """Accepted lines as the ten typed log fields; rejected lines are dropped."""
    checked = check_lines(lines.select(line), line, lenient_dates=lenient_dates)
    return checked.where(F.col("error").isNull()).select(*LOG_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    """Rows of ``check_lines`` output that carry an error."""
    return checked.where(F.col("error").isNotNull())


def accepted(checked: DataFrame) -> DataFrame:
    """Rows of ``check_lines`` output without an error."""
    return checked.where(F.col("error").isNull())


def fail_on_error(checked: DataFrame) -> DataFrame:
    """Stops the job at the first malformed line.

    The check sits in the filter condition so that the optimizer cannot prune it.
    """
    boom = F.raise_error(F.concat(F.lit("malformed log line ("), F.col("error"), F.lit(")")))
    return checked.where(F.when(F.col("error").isNull(), F.lit(True)).otherwise(boom.isNull()))


def validate_records(records: DataFrame, strict: bool = False,
                     envelope_topics=ENVELOPE_TOPICS) -> DataFrame:
    """Topic coordinates with ``line`` (decoded, unwrapped), the log columns and ``error``."""
    lines = record_lines(records, envelope_topics).select(*TOPIC_ID_COLUMNS, "line")
    return check_lines(lines, "line", strict=strict)


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """The quarantine layout: topic, partition, offset, value (the untrimmed line), error."""
    return quarantined(checked).select(*TOPIC_ID_COLUMNS, F.col("line").alias("value"), "error")


def strip_vhost_prefix(lines: DataFrame, value: str = "value") -> DataFrame:
    """Splits a ``NAME:a.b.c.d`` client token into vhost and host; blank lines dropped."""
    trimmed = trim_controls(F.col(value))
    token = first_token(trimmed)
    name = F.regexp_extract(token, r"^([^:]+):([^:]+)$", 1)
    addr = F.regexp_extract(token, r"^([^:]+):([^:]+)$", 2)
    prefixed = (name != "") & ipv4_to_long(addr).isNotNull() & addr.rlike(r"^[0-9.]+$")
    return (lines.where(trimmed != "")
            .withColumn("vhost", F.when(prefixed, name))
            .withColumn("host", F.when(prefixed, addr).otherwise(token)))


def client_token(value: Column) -> Column:
    """The client field of a raw line: first non-blank run of the trimmed line."""
    return first_token(trim_controls(value))


def validate_logs(df: DataFrame, line: str = "line", on_error: str = "quarantine",
                  strict: bool = False, lenient_dates: bool = False):
    """Checks lines and acts on malformed ones.

    ``on_error="quarantine"`` returns (accepted rows, quarantined rows with
    ``error``); ``"drop"`` returns the accepted rows; ``"fail"`` returns the
    accepted rows of a plan that stops at the first malformed line.
    """
    checked = check_lines(df, line, strict=strict, lenient_dates=lenient_dates)
    if on_error == "quarantine":
        return accepted(checked), quarantined(checked)
    if on_error == "drop":
        return accepted(checked)
    if on_error == "fail":
        return fail_on_error(checked)
    raise ValueError(f"on_error must be quarantine, drop or fail, not {on_error!r}")
