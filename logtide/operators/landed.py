"""Enriched JSON records of the output topic, back as typed rows.

A record lands when its value decodes as a UTF-8 JSON object whose ``datetime``
reads like ``2026-03-05T08:30:00.000Z``. Fields that are absent or of the wrong
JSON type are null; strings are kept as written, ``"None"`` included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.schemas import ENRICHED_COLUMNS, ENRICHED, TOPIC_ID_COLUMNS

UTC_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

TEXT_COLUMNS = [f.name for f in ENRICHED.fields if isinstance(f.dataType, T.StringType)]
# The JSON layout: the enriched record as a member of another object. Text after the record's end then spoils
# the whole, or ``whole`` is missing. Text fields are read as variants, which know the type
# that the JSON gave them; read as text, a number or an object would become text.
JSON_SCHEMA = T.StructType([
    T.StructField("record", T.StructType([
        T.StructField(f.name, T.VariantType() if f.name in [*TEXT_COLUMNS, "datetime"] else f.dataType)
        for f in ENRICHED.fields])),
    T.StructField("whole", T.BooleanType()),
])
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text_of(field: str) -> Column:
    value = F.col(f"_json.record.{field}")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_enriched_json(records: DataFrame, value: str = "value") -> DataFrame:
    """Adds the 21 enriched columns and ``landed`` (true when the record decodes)."""
    text = F.col(value).cast("string")
    whole = F.when(F.is_valid_utf8(text), F.concat(F.lit('{"record":'), text, F.lit(',"whole":true}')))
    keep = [c for c in records.columns if c not in ENRICHED_COLUMNS]
    row = F.struct(*(F.col(f"`{c}`") for c in keep), F.from_json(whole, JSON_SCHEMA, JSON_OPTIONS).alias("_json"))
    # Passing the row through a generator keeps filters on the fields above the parser,
    # which would run once more for each.
    parsed = records.select(F.inline(F.array(row)))
    when = F.when(F.col("_json.whole"), _text_of("datetime"))
    fields = {c: _text_of(c) if c in TEXT_COLUMNS else F.col(f"_json.record.{c}") for c in ENRICHED_COLUMNS}
    fields["datetime"] = F.when(when.rlike(UTC_MILLIS_PATTERN), F.try_to_timestamp(when, F.lit(UTC_MILLIS_FORMAT)))
    out = parsed.select(*keep, *(column.alias(c) for c, column in fields.items()))
    return out.withColumn("landed", F.col("datetime").isNotNull())


def landed_by_digest(records: DataFrame, columns=ENRICHED_COLUMNS) -> DataFrame:
    """``_digest`` and the given columns of every landed record; byte-identical values count once.

    Redeliveries of an at-least-once sink repeat a value. Rows are told apart by the
    SHA-256 digest of the value, so the shuffle carries the digest and the columns
    a query goes on to use, not the JSON text.
    """
    values = records.where(F.col("value").isNotNull()).select(
        "value", F.unhex(F.sha2(F.col("value"), 256)).alias("_digest"))
    landed = parse_enriched_json(values).where("landed")
    return landed.select("_digest", *columns).distinct()


def landed_records(records: DataFrame, columns=ENRICHED_COLUMNS) -> DataFrame:
    """The given columns of every landed record; byte-identical values count once."""
    return landed_by_digest(records, columns).select(*columns)


def landed_with_ids(records: DataFrame) -> DataFrame:
    """Every landed record with its topic, partition, offset and timestamp; repeats kept."""
    parsed = parse_enriched_json(records.select(*TOPIC_ID_COLUMNS, "timestamp", "value"))
    return parsed.where("landed")
