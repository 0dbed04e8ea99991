"""Jobs over the landed history: search documents, shared copies, refreshed locations, suspicious travel."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timeparts import utc_date
from logtide.operators import geo, parse
from logtide.operators.enrich import JSON_OPTIONS, with_event_date
from logtide.operators.landed import parse_enriched_json
from logtide.operators.running import running_sum
from logtide.plans.common import ensure_checkpoint_dir, geo_index, landed, scratch_dir, table, use_utc
from logtide.plans.lines import LOG_ROOT
from logtide.schemas import ENRICHED_COLUMNS, GEO_COLUMNS, LOG_COLUMNS
from logtide.sources.files import select_archive_files

SHARED_COLUMNS = ["client_key", "user_key", "datetime", "req_method", "req_url", "req_protocol", "status", "bytes",
                  "referrer", "user_agent", "countryCode", "countryName", "region", "event_date"]
EARTH_RADIUS_KM = 6371.0


def _deliveries(spark, tables_dir):
    """Every landed record, repeats kept, with its event date."""
    use_utc(spark)
    records = table(spark, tables_dir, "located_records").select("value")
    return with_event_date(parse_enriched_json(records).where("landed").select(*ENRICHED_COLUMNS))


def _unknown_place() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNull() | lon.isNull() | ((lat == 0.0) & (lon == 0.0))


def search_index_documents(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Landed records as search documents: ``doc_id``, ``event_date``, ``document``.

    They are written as bulk-load files, an action line with the id before each document.
    The id is the digest of the record, so loading a redelivered record changes nothing.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "search-documents")
    records = table(spark, tables_dir, "located_records").select("value", F.sha2("value", 256).alias("doc_id"))
    rows = parse_enriched_json(records).where("landed").select("doc_id", *ENRICHED_COLUMNS).distinct()
    point = F.when(~_unknown_place(), F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    body = F.to_json(F.struct(*ENRICHED_COLUMNS, point.alias("location")), JSON_OPTIONS)
    action = F.concat(F.lit('{"index":{"_id":"'), "doc_id", F.lit('"}}\n'))
    (rows.select(F.concat(action, body).alias("value"), utc_date(F.col("datetime")).alias("event_date"))
     .write.partitionBy("event_date").text(out))
    # A document has no line breaks, so every second line opens an entry.
    entries = spark.read.schema("value string, event_date date").option("lineSep", '\n{"index":').text(out)
    part = lambda i: F.regexp_extract("value", '"_id":"([0-9a-f]+)"}}\n([^\n]*)', i)
    return entries.select(part(1).alias("doc_id"), "event_date", part(2).alias("document"))


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` under ``secret``, in lower-case hexadecimal."""
    key = secret.encode()
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymise_located_table(spark: SparkSession, tables_dir: str, secret: str = "example",
                               out: str | None = None) -> DataFrame:
    """A copy of the landed history for analysts: clients and users under stable pseudonyms.

    URLs and referrers lose their query, and places are no finer than the region.
    """
    out = out or scratch_dir(spark, "shared-history")
    plain = lambda c: F.regexp_extract(c, "^[^?#]*", 0).alias(c)
    user = F.when(F.col("user_id") == "-", "-").otherwise(pseudonym(F.col("user_id"), secret))
    new = {"client_key": pseudonym(F.col("host"), secret).alias("client_key"), "user_key": user.alias("user_key"),
           "req_url": plain("req_url"), "referrer": plain("referrer")}
    rows = _deliveries(spark, tables_dir).select(*(new.get(c, F.col(c)) for c in SHARED_COLUMNS))
    rows.write.partitionBy("event_date").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*SHARED_COLUMNS)


def relocate_located_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The landed history with the locations of the present location database.

    Rows whose client is in no network any more keep their old location and go to
    ``found=false``; both parts are partitioned by event date and written in one pass.
    """
    out = out or scratch_dir(spark, "relocated")
    old = _deliveries(spark, tables_dir).select(*LOG_COLUMNS, "event_date", F.struct(*GEO_COLUMNS).alias("_old"))
    new = geo.fill_geo_defaults(geo.locate(old, F.col("host"), geo_index(spark, tables_dir)))
    rows = new.select(*LOG_COLUMNS, *(F.when(F.col("hit"), F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c)
                                      for c in GEO_COLUMNS), F.col("hit").alias("found"), "event_date")
    rows.write.partitionBy("found", "event_date").parquet(out)
    return (spark.read.schema(rows.schema).parquet(out).where("found")
            .select(*ENRICHED_COLUMNS, "event_date"))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    h = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(b["longitude"] - a["longitude"]))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_travel(spark: SparkSession, tables_dir: str, min_km: float = 100, max_kmh: float = 900) -> DataFrame:
    """Users seen at two places in a row that are too far apart for the time between."""
    return impossible_moves(landed(spark, tables_dir, "user_id", "datetime", "host", "latitude", "longitude"),
                            min_km, max_kmh)


def impossible_moves(rows: DataFrame, min_km: float = 100, max_kmh: float = 900) -> DataFrame:
    """Neighbouring sightings of a user more than ``min_km`` apart and faster than ``max_kmh``.

    Sightings are put in order within a user's day; only the last one of each day is
    carried over to the next, so a busy user is spread over tasks.
    """
    known = ~F.col("user_id").isin("", "-") & ~_unknown_place()
    seen = (rows.where(known).select("user_id", F.struct("datetime", "host", "latitude", "longitude").alias("to"))
            .distinct().withColumn("_day", utc_date(F.col("to.datetime"))))
    days = seen.groupBy("user_id", "_day").agg(F.max("to").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day"))
    days = days.select("user_id", "_day", before.alias("_before"))
    seen = seen.withColumn("_near", F.lag("to").over(Window.partitionBy("user_id", "_day").orderBy("to")))
    pairs = seen.join(days, ["user_id", "_day"]).withColumn("from", F.coalesce("_near", "_before"))
    hours = (F.unix_micros("to.datetime") - F.unix_micros("from.datetime")) / 3.6e9
    pairs = pairs.withColumn("distance_km", distance_km(F.col("from"), F.col("to")))
    return pairs.where((F.col("distance_km") > min_km) & (F.col("distance_km") > max_kmh * hours)).select(
        "user_id", F.col("from.datetime").alias("from_time"), F.col("from.host").alias("from_host"),
        F.col("to.datetime").alias("to_time"), F.col("to.host").alias("to_host"), "distance_km")


def merge_server_logs(spark: SparkSession, tables_dir: str, root: str = LOG_ROOT, out: str | None = None) -> DataFrame:
    """The access logs of all servers as one log in order of time: position, datetime, file_path, line.

    ``out/log`` holds the lines as text files, in order when read by name, and
    ``out/rejected`` the lines that are no access-log lines.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    out = out or scratch_dir(spark, "merged-log")
    lines = select_archive_files(table(spark, tables_dir, "log_file_lines"), root).select("file_path", "value")
    checked = parse.check_lines(lines, "value").select("file_path", "value", "datetime", "error")
    parsed = scratch_dir(spark, "parsed-lines")
    checked.write.parquet(parsed)
    checked = spark.read.schema(checked.schema).parquet(parsed)
    parse.quarantined(checked).select("file_path", "value", "error").write.parquet(f"{out}/rejected")
    good = parse.accepted(checked).select("datetime", "file_path", parse.trim_controls(F.col("value")).alias("line"))
    placed = running_sum(good, ["datetime", "file_path", "line"], F.lit(1), "_place")
    rows = placed.select((F.col("_place") - 1).alias("position"), "datetime", "file_path", "line")
    rows.write.parquet(f"{out}/positions")
    placed.select("line").write.option("lineSep", "\n").text(f"{out}/log")
    return spark.read.schema(rows.schema).parquet(f"{out}/positions")
