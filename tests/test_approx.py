"""Approximate reports against exact answers, within their stated errors."""

import collections

from pyspark.sql import functions as F

from logtide.plans import reports
from logtide.plans.common import landed


def test_approximate_reports_within_bounds(spark, sf001):
    exact = landed(spark, sf001).cache()
    est = {r.countryCode: r.approx_hosts for r in reports.approx_unique_clients_by_country(spark, sf001).collect()}
    real = {r.countryCode: r.n for r in exact.groupBy("countryCode").agg(F.countDistinct("host").alias("n")).collect()}
    assert est.keys() == real.keys()
    assert all(abs(est[k] - real[k]) <= 0.05 * real[k] for k in real)

    est = {r.hour: r.approx_urls for r in reports.approx_unique_urls_hourly(spark, sf001).collect()}
    real = {r.hour: r.n for r in exact.groupBy(F.date_trunc("hour", "datetime").alias("hour"))
            .agg(F.countDistinct("req_url").alias("n")).collect()}
    assert all(abs(est[k] - real[k]) <= 0.05 * real[k] for k in real)

    got = {r.req_url: r.est_requests for r in reports.approx_top_urls(spark, sf001).collect()}
    with_url = exact.where("req_url is not null")
    n = with_url.count()
    counts = {r.req_url: r.c for r in with_url.groupBy("req_url").agg(F.count("*").alias("c")).collect()}
    assert {u for u, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[u] >= 0.0005 * n and abs(got[u] - counts[u]) <= 0.1 * counts[u] for u in got)

    values = collections.defaultdict(list)
    for r in exact.where("bytes is not null").select("countryCode", "bytes").collect():
        values[r.countryCode].append(r.bytes)
    for r in reports.approx_bytes_quantiles(spark, sf001).collect():
        v = values[r.countryCode]
        assert r.requests == len(v)
        for q, x in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(b < x for b in v) <= (q + 0.01) * len(v)
            assert sum(b <= x for b in v) >= (q - 0.01) * len(v)


def test_exact_percentiles_across_blocks(spark):
    import math
    import random

    from logtide.operators.reports import bytes_percentiles_exact
    rng = random.Random(2)
    # Made-up sizes: a hot country, a small one, a null country and absent sizes.
    rows = [("HOT", rng.randint(0, 60)) for _ in range(3000)] + [("S", rng.randint(5, 9)) for _ in range(7)]
    rows += [(None, rng.randint(0, 30)) for _ in range(40)] + [("HOT", None), (None, None)]
    df = spark.createDataFrame(rows, "countryCode string, bytes bigint")
    got = {r.countryCode: r for r in bytes_percentiles_exact(df, block_bits=2).collect()}
    for country in ("HOT", "S", None):
        values = sorted(b for c, b in rows if c == country and b is not None)
        n = len(values)
        assert got[country].requests == n
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            want = values[max(0, math.ceil(q * n - 1e-9) - 1)]
            assert got[country][field] == want
