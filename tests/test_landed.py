"""Landing of JSON records: which values land, with which types, and how the plan does it."""

import json

from pyspark.sql import functions as F

from logtide.operators.landed import landed_records, parse_enriched_json
from logtide.operators.reports import top_urls

WHEN = '"datetime":"2026-03-05T08:30:00.000Z"'


def test_only_whole_json_objects_land(spark):
    # Made-up values, most of them deliberately corrupted.
    values = ['{"host":"a",%s}', ' {"host":"a",%s}\n', '{"host":"a",%s} x', '{"host":"a",%s}}', '{"host":"a",%s', '[{%s}]',
              '{\'host\':"a",%s}', '{"host":12,"city":{"a":1},"status":"200","bytes":1.5,%s}', '{"region":null,"url":"\\"host\\":1",%s}']
    rows = [(i, bytearray((v % WHEN).encode())) for i, v in enumerate(values)]
    rows += [(9, bytearray(b'{"host":"\xff",' + WHEN.encode() + b"}")), (10, None), (11, bytearray(b"null"))]
    got = {r.i: r for r in parse_enriched_json(spark.createDataFrame(rows, "i int, value binary")).collect()}
    assert {i for i, r in got.items() if r.landed} == {0, 1, 7, 8}
    assert (got[7].host, got[7].city, got[7].status, got[7].bytes) == (None, None, None, None)
    assert got[0].host == "a" and got[8].region is None


def test_types_are_those_of_the_field_itself(spark):
    # Made-up values with fields of other types, at the top and inside others.
    values = ['{"host":"1.2.3.4",%s,"extra":{"host":5,"city":[1]}}', '{"host":5,"extra":{"host":"1.2.3.4"},%s}',
              '{"host":true,"city":"\\"host\\":5","region":"5",%s}', '{"host":["a"],"city":1.5,"region":null,%s}']
    rows = [(i, bytearray((v % WHEN).encode())) for i, v in enumerate(values)] + [(4, bytearray(b'{"host":"a","datetime":5}'))]
    got = {r.i: (r.landed, r.host, r.city, r.region) for r in
           parse_enriched_json(spark.createDataFrame(rows, "i int, value binary")).collect()}
    assert got == {0: (True, "1.2.3.4", None, None), 1: (True, None, None, None), 2: (True, None, '"host":5', "5"),
                   3: (True, None, None, None), 4: (False, "a", None, None)}


def test_reports_parse_once_without_sorting(spark, sf001, capsys):
    records = spark.read.parquet(f"{sf001}/located_records.parquet")
    landed_records(records, ["host", "countryCode"]).groupBy("countryCode").agg(F.countDistinct("host")).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json") == 1 and "Sort" not in plan


def test_repeated_values_count_once(spark):
    value = json.dumps({"host": "h", "req_url": "/a", "datetime": "2026-03-05T08:30:00.000Z"})
    other = value.replace("/a", "/b")
    records = spark.createDataFrame([(bytearray(v.encode()),) for v in (value, value, other, other + " ")], "value binary")
    assert {(r.req_url, r.requests) for r in top_urls(landed_records(records)).collect()} == {("/a", 1), ("/b", 2)}
