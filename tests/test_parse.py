from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logtide.operators import parse

BASE = ('203.0.113.9 - - [05/Mar/2024:10:00:00 +0130] "GET /docs/a.txt HTTP/1.0" 200 5012 '
        '"https://example.org/" "Mozilla/5.0 (X11)"')
T0 = datetime(2024, 3, 5, 8, 30)


def check(spark, lines, **kw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    return {r.i: r for r in parse.check_lines(df, "line", **kw).collect()}


def test_base_line(spark):
    r = check(spark, [BASE])[0]
    assert r.error is None
    assert (r.host, r.user_id, r.req_method, r.req_url, r.req_protocol) == (
        "203.0.113.9", "-", "GET", "/docs/a.txt", "HTTP/1.0")
    assert (r.status, r.bytes, r.referrer, r.user_agent) == (200, 5012, "https://example.org/", "Mozilla/5.0 (X11)")
    assert r.datetime == T0


CASES = [
    # (line, expected fields or error)
    ("\t" + BASE + "\r\n", {"host": "203.0.113.9", "user_id": "-"}),
    (BASE.replace("- -", "id7 alice", 1), {"user_id": "alice"}),
    (BASE.split(' "https')[0], {"referrer": "", "user_agent": ""}),
    (BASE.split(' "https')[0] + ' "-" "-"', {"referrer": "-", "user_agent": "-"}),
    (BASE.split(' "https')[0] + ' "ref"', {"referrer": "ref", "user_agent": ""}),
    (BASE.split(' "https')[0] + " extra", {"referrer": "extra", "user_agent": ""}),
    (BASE.replace('"GET /docs/a.txt HTTP/1.0"', '"GET /a"'), {"req_url": "/a", "req_protocol": None}),
    (BASE.replace('"GET /docs/a.txt HTTP/1.0"', '"GET  /a"'), {"req_url": None, "req_protocol": "/a"}),
    (BASE.replace('"GET /docs/a.txt HTTP/1.0"', '"-"'), {"req_method": "-", "req_url": None, "req_protocol": None}),
    ("example1:" + BASE, {"host": "example1:203.0.113.9"}),
    (BASE.replace("05/Mar/2024", "5/mar/2024"), {"datetime": T0}),
    (BASE.replace('"GET /docs/a.txt HTTP/1.0"', '""'), "no_match"),
    (BASE.replace('"GET /docs/a.txt HTTP/1.0"', '"GET /a b HTTP/1.0"'), "no_match"),
    (BASE + ' "third"', "no_match"),
    (BASE.replace('(X11)"', '(X11) \\"q\\""'), "no_match"),
    (BASE.replace(" 200 ", " 20 "), "no_match"),
    (BASE.replace(" 200 ", " 2000 "), "no_match"),
    (BASE.replace("[05/Mar/2024:10:00:00 +0130]", "[2024-03-05T10:00:00 +0000]"), "no_match"),
    ("", "empty"),
    (" \t\r\n", "empty"),
    (None, "empty"),
    (BASE.replace("Mar", "Foo"), "bad_timestamp"),
    (BASE.replace("05/Mar", "32/Jan"), "bad_timestamp"),
    (BASE.replace("05/Mar", "05/March"), "bad_timestamp"),
    (BASE.replace(" 200 5012", " - -"), {"status": None, "bytes": None}),
    (BASE.replace(" 5012 ", " 3000000000 "), {"bytes": 3000000000}),
]


def test_edge_cases(spark):
    got = check(spark, [c[0] for c in CASES])
    for i, (line, want) in enumerate(CASES):
        r = got[i]
        if isinstance(want, str):
            assert r.error == want, line
        else:
            assert r.error is None, (line, r.error)
            for k, v in want.items():
                assert r[k] == v, (line, k, r[k])


def test_strict_numbers(spark):
    lines = [BASE.replace(" 200 5012", " - 10"), BASE.replace(" 5012 ", " 3000000000 "),
             BASE.replace("[05/Mar", "[32/Mar").replace(" 200 5012", " - 10"), BASE]
    got = check(spark, lines, strict=True)
    assert [got[i].error for i in range(4)] == ["bad_number", "bad_number", "bad_timestamp", None]


@pytest.mark.parametrize("text,expected", [
    ("32/Jan/2026:00:00:00 +0000", datetime(2026, 2, 1)),
    ("00/Mar/2026:00:00:00 +0000", datetime(2026, 2, 28)),
    ("05/March/2024:10:00:00 +0130", T0),
    ("05/mar/2024:25:00:00 +0000", datetime(2024, 3, 6, 1)),
    ("05/Foo/2024:10:00:00 +0000", None),
])
def test_lenient_dates(spark, text, expected):
    line = BASE.replace("05/Mar/2024:10:00:00 +0130", text)
    r = check(spark, [line], lenient_dates=True)[0]
    if expected is None:
        assert r.error == "bad_timestamp"
    else:
        assert r.error is None and r.datetime == expected


def test_decode_and_envelope(spark):
    # Made-up records: one raw line with a CR LF, one invalid UTF-8 byte, and envelope lines.
    rows = [("access_raw", 0, 1, bytearray(b"\t a line\r\n")),
            ("access_raw", 0, 2, bytearray(b"bad \xff byte\n")),
            ("access_raw", 0, 3, None)]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    lines = [r.line for r in parse.decode_lines(recs).orderBy("offset").collect()]
    assert lines == ["a line", "bad � byte", None]

    texts = ['say "hi" \\ é中\r', "plain", "tab\there", "\U0001F600 emoji"]
    wrapped = parse.wrap_json_envelope(spark.createDataFrame([(t,) for t in texts], "value string"))
    as_records = wrapped.select(F.lit("access_connect").alias("topic"), F.lit(0).alias("partition"),
                                F.monotonically_increasing_id().alias("offset"), "value",
                                F.encode("wrapped", "UTF-8").alias("bytes"))
    back = parse.unwrap_json_envelope(as_records.drop("value").withColumnRenamed("bytes", "value"))
    assert sorted(r.line for r in back.collect()) == sorted(texts)

    bad = ['"open', '"a" x', 'x"a"', '"bad \\q escape"', None, '  "ok"  ']
    recs = spark.createDataFrame([("access_connect", 0, i, None if b is None else bytearray(b.encode()))
                                  for i, b in enumerate(bad)],
                                 "topic string, partition int, offset bigint, value binary")
    got = [r.line for r in parse.unwrap_json_envelope(recs).orderBy("offset").collect()]
    assert got == [None, None, None, None, None, "ok"]


def test_strip_vhost(spark):
    rows = ["example1:203.0.113.9 - - x", "203.0.113.9 - - x", "2001:db8::1 - x", "web:999.1.1.1 x",
            "a:b:1.2.3.4 x", "host.example - x", "   ", "Srv:10.0.0.1\tx"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, value string")
    got = {r.i: (r.vhost, r.host) for r in parse.strip_vhost_prefix(df).collect()}
    assert got == {0: ("example1", "203.0.113.9"), 1: (None, "203.0.113.9"), 2: (None, "2001:db8::1"),
                   3: (None, "web:999.1.1.1"), 4: (None, "a:b:1.2.3.4"), 5: (None, "host.example"),
                   7: ("Srv", "10.0.0.1")}


def test_single_regex_pass(spark):
    """The grammar's regex is evaluated in one projection, not once per field."""
    df = spark.createDataFrame([(BASE,)], "value string")
    plan = parse.parse_access_log(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") <= 2


def test_error_modes(spark):
    df = spark.createDataFrame([(BASE,), ("garbage",)], "line string")
    good, bad = parse.validate_logs(df)
    assert good.count() == 1 and [r.error for r in bad.collect()] == ["no_match"]
    assert parse.validate_logs(df, on_error="drop").count() == 1
    with pytest.raises(Exception, match="malformed log line"):
        parse.validate_logs(df, on_error="fail").collect()
    assert parse.validate_logs(df.limit(1), on_error="fail").count() == 1
