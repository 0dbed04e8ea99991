from collections import Counter

from pyspark.sql import functions as F

from logtide.plans import lines, quality_gate, streams


def hour(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def test_publishing_stops_at_a_broken_hour_and_goes_on_from_there(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/http_log_records.parquet")
    ids = ["topic", "partition", "offset"]
    every = Counter(hour(r.timestamp) for r in records.select("timestamp").collect())
    bad = Counter(hour(r.timestamp) for r in lines.validate_logs_quarantine(spark, sf001).select(*ids)
                  .join(records.select(*ids, "timestamp"), ids).collect())
    shares = sorted((bad[h] / n for h, n in every.items() if n >= 50), reverse=True)
    limit = shares[len(shares) // 20]
    failed = min(h for h, n in every.items() if n >= 50 and bad[h] / n > limit)
    out = str(tmp_path / "out")

    def run(max_share):
        return {r.hour: r for r in quality_gate.enrich_with_quality_gate(spark, sf001, max_share, 50, out).collect()}

    def values():
        return Counter(r.value for r in spark.read.parquet(f"{out}/values").select("value").collect())

    first = run(limit)
    assert first.keys() == {h for h in every if h <= failed} and [h for h, r in first.items() if not r.passed] == [failed]
    assert all((r.records, r.rejected) == (every[h], bad[h]) for h, r in first.items())
    assert first[failed].published == 0 and sum(r.published for r in first.values()) == values().total() > 0
    assert run(limit) == first
    rest = run(1.0)
    assert rest.keys() == every.keys() and all(r.passed for r in rest.values())
    assert values() == Counter(r.value for r in streams.enrich_topic_stream(spark, sf001).collect())
    assert spark.read.parquet(f"{out}/quarantine").count() == bad.total()


def test_a_busy_hour_is_written_by_as_many_tasks_as_it_needs(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 40_000, 1, 20).select(
        F.lit("2026-03-02 10:00:00").cast("timestamp").alias("hour"), F.col("id").alias("offset"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    spark.conf.set(size, "100k")
    try:
        quality_gate._replace_hours(rows, str(tmp_path / "values"))
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "values").glob("hour=*/*.parquet"))) > 8
    assert spark.read.parquet(str(tmp_path / "values")).count() == 40_000
