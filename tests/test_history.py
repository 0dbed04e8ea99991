"""Jobs over the landed history, against plain Python on the same rows."""

import hashlib
import hmac
import json
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtide.plans import history, streams
from logtide.schemas import ENRICHED_COLUMNS, LOG_COLUMNS


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    return streams.land_located_records(spark, sf001).cache()


def test_search_documents(spark, sf001, deliveries):
    values = {hashlib.sha256(bytes(r.value)).hexdigest(): bytes(r.value).decode("utf-8", "replace") for r in
              spark.read.parquet(f"{sf001}/located_records.parquet").where("value is not null").collect()}
    got = history.search_index_documents(spark, sf001).collect()
    assert len({r.doc_id for r in got}) == len(got) > 0
    for r in got:
        want, document = json.loads(values[r.doc_id]), json.loads(r.document)
        place = document.pop("location", None)
        assert document == want and r.event_date.isoformat() == want["datetime"][:10]
        known = (want["latitude"], want["longitude"]) != (0.0, 0.0)
        assert place == ({"lat": want["latitude"], "lon": want["longitude"]} if known else None)


def test_pseudonyms_are_keyed_digests(spark, sf001, deliveries):
    digest = lambda text: text and hmac.new(b"made-up key", text.encode(), hashlib.sha256).hexdigest()
    cut = lambda text: text and text.split("?")[0].split("#")[0]
    want = Counter((digest(r.host), r.user_id if r.user_id == "-" else digest(r.user_id), r.datetime, cut(r.req_url),
                    cut(r.referrer), r.region, r.event_date) for r in deliveries.collect())
    got = history.pseudonymise_located_table(spark, sf001, "made-up key")
    assert got.columns == history.SHARED_COLUMNS
    assert Counter((r.client_key, r.user_key, r.datetime, r.req_url, r.referrer, r.region, r.event_date)
                   for r in got.collect()) == want


def test_relocation_keeps_every_row(spark, sf001, deliveries, tmp_path):
    out = str(tmp_path / "r")
    got = history.relocate_located_table(spark, sf001, out)
    assert got.columns == [*ENRICHED_COLUMNS, "event_date"] and got.where("countryCode is null").count() == 0
    every = spark.read.parquet(out).select(*LOG_COLUMNS)
    assert every.count() == deliveries.count() and every.exceptAll(deliveries.select(*LOG_COLUMNS)).count() == 0


def test_impossible_moves(spark):
    t = datetime(2026, 3, 2, 23, 50)
    berlin, paris, near = (52.5, 13.4), (48.9, 2.35), (52.6, 13.5)
    # Made-up sightings: user, minutes after t, host, place.
    rows = [("a", 0, "x", berlin), ("a", 30, "y", paris), ("a", 30, "y", paris), ("a", 300, "x", berlin), ("b", 0, "x", berlin),
            ("b", 1, "z", near), ("-", 0, "x", berlin), ("-", 1, "x", paris), ("c", 0, "p", berlin), ("c", 0, "q", paris),
            (None, 0, "x", berlin), ("d", 0, "x", (0.0, 0.0)), ("d", 1, "x", paris), ("d", 2, "x", (None, 1.0))]
    frame = spark.createDataFrame([(u, t + timedelta(minutes=m), h, *p) for u, m, h, p in rows],
                                  "user_id string, datetime timestamp, host string, latitude double, longitude double")
    got = {(r.user_id, r.from_host, r.to_host): r.distance_km for r in history.impossible_moves(frame).collect()}
    a, b, c, d = map(math.radians, (*berlin, *paris))
    want = 6371 * math.acos(math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))
    assert got == {("a", "x", "y"): pytest.approx(want), ("c", "p", "q"): pytest.approx(want)}


def test_merged_log_is_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "m")
    got = history.merge_server_logs(spark, sf001, out=out).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(got)))
    order = [(r.datetime, r.file_path.encode(), r.line.encode()) for r in got]
    assert order == sorted(order) and len(got) > 0
    text = b"".join(p.read_bytes() for p in sorted((tmp_path / "m" / "log").glob("part-*")))
    assert text.decode().split("\n")[:-1] == [r.line for r in got]
    names = r"/srv/weblogs/[^/]+/(access\.log(\.\d+)?|access-\d{8}\.log\.gz)$"
    taken = spark.read.parquet(f"{sf001}/log_file_lines.parquet").where(F.col("file_path").rlike(names)).count()
    assert taken == len(got) + spark.read.parquet(f"{out}/rejected").count()


def test_long_secrets_are_hashed_first(spark):
    secret = "made-up key " * 20
    got = spark.range(1).select(history.pseudonym(F.lit("10.0.0.1"), secret)).first()[0]
    assert got == hmac.new(secret.encode(), b"10.0.0.1", hashlib.sha256).hexdigest()
