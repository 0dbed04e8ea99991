import gzip
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from logtide.operators import synth
from logtide.operators.landed import landed_records
from logtide.plans import synthetic
from logtide.sources import files

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_synthetic_distributions(spark):
    n = 1_000_000
    rows = synth.synthesize_logs(spark.range(0, n, numPartitions=8), seed=1, start=START, step=1.0)
    stats = rows.agg(F.avg("bytes").alias("m"), F.stddev_pop("bytes").alias("s")).first()
    assert abs(stats.m - 5000) < 0.5 and abs(stats.s - 50) < 1.0
    shares = {r.req_method: r["count"] / n for r in rows.groupBy("req_method").count().collect()}
    for value, weight in zip(synth.METHODS, synth.METHOD_WEIGHTS):
        assert abs(shares[value] - weight) < 0.005
    status = {r.status: r["count"] / n for r in rows.groupBy("status").count().collect()}
    for value, weight in zip(synth.STATUSES, synth.STATUS_WEIGHTS):
        assert abs(status[value] - weight) < 0.005
    assert rows.select("req_url").distinct().count() == 10
    assert rows.select("user_agent").distinct().count() == 5
    first = rows.where("id = 0").first()
    assert first.datetime == datetime(2026, 3, 2, 0, 0, 1)


def test_random_clock_is_a_running_sum(spark):
    rows = synth.synthesize_logs(spark.range(0, 5000, numPartitions=5), seed=2, start=START)
    times = [r.datetime for r in rows.orderBy("id").collect()]
    gaps = [(b - a).total_seconds() for a, b in zip([datetime(2026, 3, 2)] + times, times)]
    assert all(30 <= g <= 300 for g in gaps)
    again = [r.datetime for r in synth.synthesize_logs(spark.range(0, 5000, numPartitions=3), seed=2,
                                                       start=START).orderBy("id").collect()]
    assert again == times


def test_write_and_read_log_folders(spark, tmp_path):
    root = tmp_path / "weblogs"
    for server in ["a", "b"]:
        (root / server / "old").mkdir(parents=True)
        (root / server / "access.log").write_bytes(b"line 1\r\nline 2\n")
        (root / server / "error.log").write_bytes(b"oops\n")
        (root / server / "access.log.1").write_bytes(b"rotated\n")
        (root / server / "README.txt").write_bytes(b"readme\n")
        (root / server / "old" / "access.log").write_bytes(b"old\n")
        with gzip.open(root / server / "access-20260301.log.gz", "wb") as f:
            f.write(b"zipped 1\nzipped 2\n")
    got = files.read_log_files(spark, f"{root}/*", "*.log").collect()
    assert sorted(r.value for r in got) == ["line 1\r", "line 1\r", "line 2", "line 2", "oops", "oops"]
    assert all(os.path.basename(r.file_path) in ("access.log", "error.log") for r in got)
    zipped = files.read_log_files(spark, f"{root}/*", "access-*.log.gz").collect()
    assert sorted(r.value for r in zipped) == ["zipped 1", "zipped 1", "zipped 2", "zipped 2"]

    lines = spark.createDataFrame([("a\r",), ("b",), ("é",), ("b",)], "value string")
    out = str(tmp_path / "new" / "deeper" / "logs.GZ")
    files.write_log_files(lines, out)
    files.write_log_files(lines, out)
    back = spark.read.option("lineSep", "\n").text(out).collect()
    assert sorted(r.value for r in back) == sorted(["a\r", "b", "é", "b"] * 2)
    assert any(name.endswith(".gz") for name in os.listdir(out))

    table = spark.createDataFrame(
        [(f"file:///srv/weblogs/{p}", "x") for p in ["a/access.log", "a/old/access.log", "a/access.log.1",
                                                      "a/error.log", "a/access-20260301.log.gz", "b/README.txt",
                                                      "b/access.LOG"]], "file_path string, value string")
    chosen = sorted(r.file_path[20:] for r in files.select_log_files(table, "file:///srv/weblogs").collect())
    assert chosen == ["a/access.log", "a/error.log"]
    archive = sorted(r.file_path[20:] for r in files.select_archive_files(table, "file:///srv/weblogs").collect())
    assert archive == ["a/access-20260301.log.gz", "a/access.log", "a/access.log.1"]


def test_rate_paced_stream_matches_batch(spark, tmp_path):
    from logtide.streaming.sinks import read_appended, write_idempotent
    from logtide.streaming.synthetic import synthesize_log_stream
    stream = synthesize_log_stream(spark, rows_per_batch=15, seed=3, start=START, step=1.0)
    out = str(tmp_path / "rows")
    query = (stream.writeStream.foreachBatch(lambda df, i: write_idempotent(df, out, i))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="100 milliseconds").start())
    try:
        import time
        deadline = time.time() + 60
        while time.time() < deadline:
            done = query.lastProgress
            if done and int(done["batchId"]) >= 3:
                break
            time.sleep(0.2)
    finally:
        query.stop()
    got = read_appended(spark, out)
    n = got.count()
    assert n >= 45 and n % 15 == 0
    want = synth.synthesize_logs(spark.range(0, n), seed=3, start=START, step=1.0)
    assert got.exceptAll(want).count() == 0


def test_strftime_patterns():
    from logtide.operators.render import spark_date_pattern
    assert spark_date_pattern("%d/%b/%Y:%H:%M:%S") == "dd/MMM/yyyy:HH:mm:ss"
    assert spark_date_pattern("%Y-%m-%dT%H:%M:%S at %%") == "yyyy-MM-dd'T'HH:mm:ss' at %'"
    import pytest
    with pytest.raises(ValueError):
        spark_date_pattern("%Q")


def test_observed_requests_come_together(spark, sf001, tmp_path):
    landed = landed_records(spark.read.parquet(f"{sf001}/located_records.parquet"))
    n, columns = landed.count(), synthetic.REQUEST_COLUMNS
    rows = synthetic.synthesize_observed_traffic(spark, sf001, seed=3).cache()
    assert rows.count() == n and rows.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()[:] == (0, n - 1, n)
    assert rows.select(*columns).distinct().exceptAll(landed.select(*columns).distinct()).isEmpty()
    share = lambda df: {(r.req_method, r.status): r["count"] / n for r in df.groupBy("req_method", "status").count().collect()}
    want, got = share(landed), share(rows)
    assert all(abs(got.get(k, 0) - p) <= 5 * (p / n) ** 0.5 + 5 / n for k, p in want.items())
    # The other fields are those of the plain generator, and the order of the records doesn't matter.
    plain = synth.synthesize_logs(spark.range(n), 3, synthetic.DEFAULT_START).drop(*columns)
    assert rows.drop(*columns).exceptAll(plain).isEmpty()
    spark.read.parquet(f"{sf001}/located_records.parquet").orderBy("value").write.parquet(str(tmp_path / "located_records.parquet"))
    assert rows.exceptAll(synthetic.synthesize_observed_traffic(spark, str(tmp_path), seed=3)).isEmpty()
