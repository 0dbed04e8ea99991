import hashlib
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtide.functions import draws
from logtide.operators import parse, render, sessions
from logtide.operators.enrich import to_json_records
from logtide.schemas import ENRICHED


def _brute_sessions(events, gap):
    by_host = {}
    for host, t, url, b in events:
        by_host.setdefault(host, []).append((t, url, b))
    out = set()
    for host, evs in by_host.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.add(_summary(host, cur))
                cur = [e]
            else:
                cur.append(e)
        out.add(_summary(host, cur))
    return out


def _summary(host, evs):
    return (host, evs[0][0], evs[-1][0], len(evs), len({u for _, u, _ in evs if u is not None}),
            sum(b for _, _, b in evs if b is not None))


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(11)
    t0 = datetime(2026, 3, 2, 0, 50)
    events = []
    for h in range(15):
        t = t0 + timedelta(minutes=rng.randint(0, 120))
        for _ in range(rng.randint(1, 40)):
            t += timedelta(seconds=rng.choice([0, 1, 60, 1799, 1800, 1801, 3600, 7300, 40]))
            events.append((f"h{h}", t, rng.choice(["/a", "/b", None, "/c"]), rng.choice([10, None, 5])))
    # Exactly the gap continues a session, equal times never split one, and a
    # session crossing an hour bucket boundary stays whole.
    events += [("edge", t0, "/x", 1), ("edge", t0 + timedelta(minutes=30), "/x", 1),
               ("edge", t0 + timedelta(minutes=30), "/y", 1), ("edge", t0 + timedelta(minutes=60, seconds=1), "/z", 1)]
    df = spark.createDataFrame(events, "host string, datetime timestamp, req_url string, bytes bigint")
    got = {tuple(r) for r in sessions.sessionize(df, 1800, bucket_seconds=600).collect()}
    assert got == _brute_sessions(events, timedelta(seconds=1800))


def test_render_then_parse_round_trip(spark):
    rows = [("203.0.113.9", "-", datetime(2026, 3, 5, 8, 30), "GET", "/a?q=1", "HTTP/1.1", 200, 5012, "https://x/", "UA 1"),
            ("198.51.100.7", "bob", datetime(2026, 3, 6, 23, 59, 59), "POST", None, None, None, None, "-", ""),
            ("2001:db8::1", "-", datetime(2026, 1, 1), "DELETE", "/b", None, 304, None, "", "Mozilla/5.0 (X)")]
    df = spark.createDataFrame(rows, "host string, user_id string, datetime timestamp, req_method string, "
                                     "req_url string, req_protocol string, status int, bytes bigint, "
                                     "referrer string, user_agent string")
    for layout in ["elf", "clf"]:
        lines = render.render_log_lines(df, layout).withColumnRenamed("line", "value")
        back = parse.parse_access_log(lines).collect()
        expected = {tuple(r) if layout == "elf" else tuple(r)[:8] + ("", "") for r in df.collect()}
        assert {tuple(r) for r in back} == expected
    vhost = render.render_log_lines(df, "clf-vhost").first().line
    assert vhost.startswith("web:203.0.113.9 - - [05/Mar/2026:08:30:00 +0000]")


def test_custom_pattern(spark):
    df = spark.createDataFrame([("1.2.3.4", datetime(2026, 3, 5, 8, 30), "GET", None, 200)],
                               "host string, datetime timestamp, req_method string, req_url string, status int")
    for c in ["req_protocol", "bytes", "referrer", "user_agent", "user_id"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    line = render.render_custom_pattern(df, "{%h} %v [%d %Z] %m %U %s %% 100%").first().line
    assert line == "{1.2.3.4} web [05/Mar/2026:08:30:00 +0000] GET - 200 %% 100%"
    with pytest.raises(KeyError):
        render.render_custom_pattern(df, "%h %q")


def test_json_record_layout(spark):
    row = ("203.0.113.9", "-", datetime(2024, 3, 5, 8, 30), "GET", "/docs/a.txt", "HTTP/1.0", 200, 5012,
           "https://example.org/", "Mozilla/5.0 (X11)", "AX", "NATION_0", "None", "None", 0.0, 0.0, "None",
           "AFRICA", "None", "AF", "None")
    value = to_json_records(spark.createDataFrame([row], ENRICHED)).first().value
    assert value == (
        '{"host":"203.0.113.9","user_id":"-","datetime":"2024-03-05T08:30:00.000Z","req_method":"GET",'
        '"req_url":"/docs/a.txt","req_protocol":"HTTP/1.0","status":200,"bytes":5012,'
        '"referrer":"https://example.org/","user_agent":"Mozilla/5.0 (X11)","countryCode":"AX",'
        '"countryName":"NATION_0","region":"None","city":"None","latitude":0.0,"longitude":0.0,'
        '"postalCode":"None","continent":"AFRICA","regionCode":"None","continentCode":"AF","timezone":"None"}')


def test_keyed_draws(spark):
    df = spark.range(0, 2000, numPartitions=7)
    draw = draws.uniform_draw(0, "method", F.col("id"))
    got = {r.id: r.d for r in df.select("id", draw.alias("d")).collect()}
    again = {r.id: r.d for r in spark.range(0, 2000, numPartitions=2).select("id", draw.alias("d")).collect()}
    assert got == again
    for i in (0, 1, 1999):
        digest = hashlib.md5(f"0:method:{i}".encode()).hexdigest()
        assert got[i] == int(digest[:8], 16) / 2**32
    with pytest.raises(ValueError):
        draws.weighted_pick(draw, ["a", "b"], [1.0])
