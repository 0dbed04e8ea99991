import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.operators import forecast, heavy, linkrank
from logtide.plans.common import landed


def test_page_rank_matches_dense_solution(spark):
    rng = random.Random(5)
    nodes = [f"/p{i}" for i in range(40)]
    edges = [(rng.choice(nodes[:30]), rng.choice(nodes), float(rng.randint(1, 9))) for _ in range(150)]
    df = spark.createDataFrame(edges, "src string, dst string, w double").groupBy("src", "dst").agg(F.sum("w").alias("w"))
    got = {r.node: r.rank for r in linkrank.page_rank(df).collect()}
    names = sorted(got)
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for r in df.collect():
        m[idx[r.dst], idx[r.src]] += r.w
    for j in range(n):
        s = m[:, j].sum()
        m[:, j] = m[:, j] / s if s else 1.0 / n
    x = np.ones(n) / n
    for _ in range(3000):
        x = 0.85 * m @ x + 0.15 / n
    assert max(abs(got[v] - x[idx[v]]) for v in names) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_page_rank_over_several_tasks_keeps_links_in_place(spark):
    edges = spark.createDataFrame([(f"/p{i}", f"/p{i * 7 % 20}", 1.0 + i % 3) for i in range(15)], "src string, dst string, w double")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    one, many = ({r.node: r.rank for r in linkrank.page_rank(edges, links_per_task=n).collect()} for n in (100, 5))
    assert one.keys() == many.keys() and all(abs(one[v] - many[v]) < 1e-12 for v in one)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_heavy_hitters_are_exact_and_complete(spark):
    rng = random.Random(9)
    values = ["hot"] * 3000 + ["warm"] * 40 + [f"rare{rng.randint(0, 10**6)}" for _ in range(20000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "u string").repartition(16)
    got = {r.u: r["count"] for r in heavy.heavy_hitters(df, "u", 0.001).collect()}
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    assert got == {v: c for v, c in exact.items() if c >= 0.001 * n}


def test_forecast_errors_match_a_plain_count(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    draw = random.Random(8)
    rows = [(draw.choice(["A", "B", None]), start + timedelta(hours=h, minutes=draw.randrange(60)))
            for h in range(24 * 6) for _ in range(10 + 8 * (h % 24 > 11))] + [("C", start)]
    frame = spark.createDataFrame(rows, "countryCode string, datetime timestamp")
    counts = Counter((c, int((t - start).total_seconds() // 3600)) for c, t in rows)
    cut, got = 24 * 5, {r.countryCode: r for r in forecast.forecast_errors(frame).collect()}
    made = {(r.countryCode, int((r.hour.astimezone(timezone.utc) - start).total_seconds() // 3600)): r.forecast_requests
            for r in forecast.hourly_forecast(frame.where(F.col("datetime") < F.lit(start + timedelta(hours=cut)))).collect()}
    assert got.keys() == {"A", "B", "C", None}
    for c, r in got.items():
        held_out = [(counts[c, h], counts[c, h - 24], made.get((c, h), 0)) for h in range(cut, cut + 24)]
        assert (r.requests, r.repeat_error) == (sum(a for a, _, _ in held_out), sum(abs(a - b) for a, b, _ in held_out))
        assert r.forecast_error == pytest.approx(sum(abs(a - f) for a, _, f in held_out))
    assert sum(r.forecast_error for r in got.values()) < 0.9 * sum(r.repeat_error for r in got.values())
    assert forecast.forecast_errors(frame.limit(0)).count() == 0
