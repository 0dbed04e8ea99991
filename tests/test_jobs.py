"""Jobs whose results have no DuckDB statement, checked by laws and brute force."""

import hashlib
import json

from pyspark.sql import functions as F

from logtide.operators import profiles
from logtide.operators.landed import landed_with_ids, parse_enriched_json
from logtide.plans import batch, lines, render, reports, synthetic


def test_assign_weighted_matches_md5(spark, sf001):
    got = synthetic.assign_weighted(spark, sf001).limit(300).collect()
    cum = [0.8, 0.9, 0.95, 1.0]
    for r in got:
        draw = int(hashlib.md5(f"0:method:{r.topic}:{r.partition}:{r.offset}".encode()).hexdigest()[:8], 16) / 2**32
        want = next(v for v, c in zip(["GET", "POST", "DELETE", "PUT"], cum) if c >= draw)
        assert r.method == want


def test_event_times_fixed_step(spark, sf001):
    rows = synthetic.assign_event_times(spark, sf001).orderBy("topic", "partition", "offset").collect()
    start = rows[0].event_time
    assert all((r.event_time - start).total_seconds() == 5 * i for i, r in enumerate(rows))


def test_traffic_for_networks_hits_every_row(spark, sf001):
    rows = synthetic.synthesize_traffic_for_networks(spark, sf001, n=20000)
    from logtide.plans.common import geo_index
    from logtide.operators import geo
    located = geo.locate(rows.select("host"), F.col("host"), geo_index(spark, sf001))
    assert located.where(F.col("network").isNull()).count() == 0
    assert rows.count() == 20000


def test_to_json_round_trip(spark, sf001):
    out = render.to_json_records(spark, sf001).collect()
    src = {(r.topic, r.partition, r.offset): bytes(r.value).decode("utf-8", "replace")
           for r in spark.read.parquet(f"{sf001}/located_records.parquet").collect() if r.value is not None}
    for r in out[:500]:
        assert list(json.loads(r.value).items()) == list(json.loads(src[(r.topic, r.partition, r.offset)]).items())


def test_profiles_merge_is_idempotent_and_exact(spark, sf001, tmp_path):
    recs = parse_enriched_json(spark.read.parquet(f"{sf001}/located_records.parquet")).where("landed")
    recs = recs.withColumn("_day", F.to_date("timestamp")).cache()
    days = [r[0] for r in recs.select("_day").distinct().orderBy("_day").collect()]
    table_dir = str(tmp_path / "profiles")
    recs = recs.withColumn("digest", F.unhex(F.sha2("value", 256)))
    merge = lambda day, rows: profiles.merge_batch(spark, table_dir, rows.where(F.col("_day") == day), day)
    # The first day comes in part at first, and again in full after the others.
    merge(days[0], recs.where("offset % 2 = 0"))
    for day in [*days[1:], days[-1], days[0]]:
        merge(day, recs)
    got = {tuple(r) for r in profiles.read_profiles(spark, table_dir).collect()}
    distinct = recs.dropDuplicates(["value"])
    want = distinct.groupBy("host").agg(F.min("datetime"), F.max("datetime"), F.count("*")).join(
        recs.groupBy("host").agg(F.max("_day")), "host")
    assert got == {tuple(r) for r in want.collect()}


def test_labels_and_samples(spark, sf001):
    labels = {r.host: r for r in batch.label_latest_per_host(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/client_labels.parquet").collect()
    for host in {r.host for r in raw}:
        mine = [r for r in raw if r.host == host]
        latest = max(r.labelled_at for r in mine)
        current = {r.label.strip().lower() for r in mine if r.labelled_at == latest}
        assert labels[host].label == (current.pop() if len(current) == 1 else None)
        assert labels[host].labellings == len({(r.label.strip().lower(), r.labelled_at, r.source) for r in mine})
    sample = reports.sample_records_by_status(spark, sf001)
    every = landed_with_ids(spark.read.parquet(f"{sf001}/located_records.parquet"))
    not_ok = F.col("status").isNull() | (F.col("status") != 200)
    assert sample.where(not_ok).count() == every.where(not_ok).count()
    ok_total = every.where(F.col("status") == 200).count()
    ok_kept = sample.where(F.col("status") == 200).count()
    assert abs(ok_kept - 0.01 * ok_total) <= 4 * (0.01 * 0.99 * ok_total) ** 0.5
    again = reports.sample_records_by_status(spark, sf001)
    assert sample.exceptAll(again).count() == 0


def test_replay_shrinks_the_quarantine_and_can_run_again(spark, sf001, tmp_path):
    out = str(tmp_path / "replay")
    located = batch.replay_quarantine_lenient(spark, sf001, out).cache()
    before = lines.validate_logs_quarantine(spark, sf001)
    after = spark.read.parquet(f"{out}/quarantine").cache()
    ids = ["topic", "partition", "offset"]
    assert located.count() > 0 and after.join(located.select(ids), ids).count() == 0
    assert after.where("error <> 'bad_timestamp'").count() == before.where("error <> 'bad_timestamp'").count()
    left = after.count()
    index = batch.geo_index(spark, sf001)
    # As if the first run had stopped between its two writes.
    before.write.mode("overwrite").parquet(f"{out}/quarantine")
    for _ in range(2):
        assert batch.replay_into_table(spark, index, f"{out}/quarantine", f"{out}/located").count() == located.count()
        assert spark.read.schema(before.schema).parquet(f"{out}/quarantine").count() == left


def test_reprocessing_writes_values_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "again")
    ids = ["topic", "partition", "offset"]
    values = batch.reprocess_topic_offsets(spark, sf001, {("access_raw", 0): (0, 10 ** 9)}, out)
    bad = spark.read.parquet(out).where("malformed = 'true'").select(*ids, "value", "error")
    mine = "topic = 'access_raw' and partition = 0"
    want = lines.validate_logs_quarantine(spark, sf001).where(mine)
    assert bad.count() == want.count() > 0 and bad.exceptAll(want).count() == 0
    assert values.count() > 0 and values.where(f"not ({mine})").count() == 0
    assert json.loads(values.first().value)["countryCode"]


def test_network_traffic_shares(spark, sf001):
    from logtide.operators import geo
    n = 1_000_000
    rows = synthetic.synthesize_traffic_for_networks(spark, sf001, n=n, seed=4)
    ranges = geo.load_geo_ranges(spark.read.parquet(f"{sf001}/geo_networks.parquet"))
    sizes = {r.network: r.size for r in ranges.groupBy("network").agg(
        F.sum(F.col("ip_end") - F.col("ip_start") + 1).alias("size")).collect()}
    total = sum(sizes.values())
    from logtide.plans.common import geo_index
    located = geo.find_network(rows.select("host"), F.col("host"), geo_index(spark, sf001))
    counts = {r.network: r["count"] for r in located.groupBy("network").count().collect()}
    assert None not in counts
    assert all(abs(counts.get(k, 0) / n - v / total) <= 0.005 for k, v in sizes.items())
