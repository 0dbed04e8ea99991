"""The enrichment chain: check, parse, locate, fill defaults, keep hits, serialise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_date
from logtide.operators.geo import GeoIndex, fill_geo_defaults, keep_located, locate
from logtide.operators.parse import accepted, check_lines
from logtide.schemas import ENRICHED_COLUMNS

# The enriched record's JSON: default Spark layout, times in UTC with milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def select_enriched(located: DataFrame, extra=()) -> DataFrame:
    """The 21 enriched columns in wire order, after any ``extra`` leading columns."""
    return located.select(*extra, *ENRICHED_COLUMNS)


def enrich_parsed(parsed: DataFrame, index: GeoIndex, extra=()) -> DataFrame:
    """Parsed log rows located and filled: the enriched record, misses included."""
    located = locate(parsed, F.col("host"), index)
    return select_enriched(fill_geo_defaults(located), extra)


def enrich_lines(lines: DataFrame, index: GeoIndex, line: str = "value", extra=(),
                 only_hits: bool = True, lenient_dates: bool = False) -> DataFrame:
    """Accepted lines of ``lines`` as enriched records; hits only by default."""
    parsed = accepted(check_lines(lines.select(line, *extra), line, lenient_dates=lenient_dates))
    enriched = enrich_parsed(parsed, index, extra)
    return keep_located(enriched) if only_hits else enriched


def to_json_records(enriched: DataFrame, extra=()) -> DataFrame:
    """One JSON object per record in ``value``: 21 fields in order, nulls left out."""
    body = F.to_json(F.struct(*[F.col(c) for c in ENRICHED_COLUMNS]), JSON_OPTIONS)
    return enriched.select(*extra, body.alias("value"))


def with_event_date(enriched: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of ``datetime``, for date-partitioned tables."""
    return enriched.withColumn("event_date", utc_date(F.col("datetime")))

