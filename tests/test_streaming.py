import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtide.operators import geo, parse, sessions
from logtide.operators.enrich import enrich_parsed
from logtide.schemas import GEO_STRING_COLUMNS
from logtide.sources.tail import tail_log_files
from logtide.streaming import enrich as stream_enrich
from logtide.streaming import stateful, windows
from logtide.streaming.sinks import ChangelogTable, read_appended, run_until_caught_up, write_idempotent
from logtide.streaming.sources import table_stream


def test_enrichment_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/http_log_records.parquet")
    inbox = str(tmp_path / "inbox")
    records.where("partition < 2").write.parquet(f"{inbox}/part=1")
    networks = spark.read.parquet(f"{sf001}/geo_networks.parquet")
    index = stream_enrich.static_index(networks)

    def run():
        handler = stream_enrich.TopicEnrichment(index, str(tmp_path / "quarantine"),
                                                table_path=str(tmp_path / "located"))
        stream = table_stream(spark, inbox)
        run_until_caught_up(stream.writeStream.foreachBatch(handler), str(tmp_path / "checkpoint"))
        return handler

    handler = run()
    records.where("partition >= 2").write.parquet(f"{inbox}/part=2")
    run()
    # A replayed micro-batch (same id, same rows) replaces its first attempt.
    handler(spark.read.parquet(f"{inbox}/part=2").drop("part"), 1)

    got = read_appended(spark, str(tmp_path / "located")).drop("event_date")
    checked = parse.validate_records(records)
    want = geo.keep_located(enrich_parsed(parse.accepted(checked), geo.build_geo_index(networks)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = read_appended(spark, str(tmp_path / "quarantine"))
    assert bad.count() == parse.quarantine_rows(checked).count()


def test_stream_stops_before_a_broken_batch(spark, sf001, tmp_path):
    # Made-up records: the second batch is mostly malformed.
    networks = spark.read.parquet(f"{sf001}/geo_networks.parquet")
    line = '%s - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
    host = networks.where("network like '%.%'").selectExpr("substring_index(network, '/', 1)").first()[0]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    for part, bad in enumerate((1, 15)):
        rows = [(None, bytearray((("broken " if i < bad else "") + line % host).encode()), "access_raw", 0, 20 * part + i,
                 datetime(2026, 3, 2), 0) for i in range(20)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"in/part={part}"))
        time.sleep(1.1)
    index, seen = stream_enrich.static_index(networks), []

    def run(limit):
        handler = stream_enrich.TopicEnrichment(index, str(tmp_path / "bad"), table_path=str(tmp_path / "good"), max_rejected=limit,
                                                min_records=10, report=lambda *counts: seen.append(counts))
        run_until_caught_up(table_stream(spark, str(tmp_path / "in"), 1).writeStream.foreachBatch(handler), str(tmp_path / "ck"))

    with pytest.raises(Exception, match="15 of 20 records of batch 1"):
        run(0.1)
    assert seen == [(0, 20, 1), (1, 20, 15)] and read_appended(spark, str(tmp_path / "good")).count() == 19
    run(0.9)
    assert seen[2:] == [(1, 20, 15)] and read_appended(spark, str(tmp_path / "good")).count() == 24


def test_changelog_keeps_latest_per_key(spark, tmp_path):
    table = ChangelogTable(str(tmp_path / "t"), ["k"], deleted="gone")
    table.write(spark.createDataFrame([("a", 1, False), ("b", 1, False)], "k string, v int, gone boolean"), 0)
    table.write(spark.createDataFrame([("a", 2, False), ("b", 1, True)], "k string, v int, gone boolean"), 1)
    table.write(spark.createDataFrame([("a", 2, False), ("b", 1, True)], "k string, v int, gone boolean"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 2)]


def _located_records(spark, rows, path):
    """Made-up output-topic records: (partition, offset, arrival, host, log time, status)."""
    data = []
    for part, off, arrival, host, when, status in rows:
        value = ('{"host":"%s","datetime":"%s.000Z","status":%d,"countryCode":"XX"}'
                 % (host, when.strftime("%Y-%m-%dT%H:%M:%S"), status))
        data.append((None, bytearray(value.encode()), "access_located", part, off, arrival, 0))
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    df.coalesce(1).write.parquet(path)
    time.sleep(1.1)  # later folders get later modification times: the file source's order
    return path


def test_dedupe_keeps_first_arrival(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    rows = [(1, 5, t + timedelta(seconds=10), "a", t, 200), (0, 7, t, "a", t, 200),
            (0, 8, t + timedelta(minutes=30), "a", t, 200), (2, 1, t, "b", t, 200),
            (0, 9, t + timedelta(seconds=1), "c", t, 500)]
    path = _located_records(spark, rows, str(tmp_path / "in"))
    kept = stateful.dedupe_redelivered(table_stream(spark, path))
    out = str(tmp_path / "out")
    run_until_caught_up(kept.writeStream.outputMode("append").foreachBatch(
        lambda df, i: write_idempotent(df, out, i)), str(tmp_path / "ck"))
    got = sorted((r.partition, r.offset) for r in read_appended(spark, out).collect())
    assert got == [(0, 7), (0, 9), (2, 1)]


def _run_sessions(landed, folder):
    changes = stateful.session_changes(landed)
    table = ChangelogTable(str(folder / "sessions"), ["host", "session_start"], "merged", last="closed")
    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(table.write), str(folder / "sessions-ck"))
    return table


def test_sessions_close_after_the_gap_across_restarts(spark, tmp_path):
    t, inbox = datetime(2026, 3, 2, 10), str(tmp_path / "in")
    at = lambda m: t + timedelta(minutes=m)
    from logtide.operators.landed import parse_enriched_json

    def run(part, *requests):
        _located_records(spark, [(0, i, t, host, at(m), 200) for i, (host, m) in enumerate(requests)], f"{inbox}/part={part}")
        landed = parse_enriched_json(table_stream(spark, inbox, max_files_per_trigger=1)).where("landed")
        rows = _run_sessions(landed, tmp_path).read(spark).collect()
        return {(r.host, r.session_start, r.session_end, r.requests, r.closed) for r in rows}

    assert run(1, ("a", 0), ("a", 20), ("b", 10)) == {("a", t, at(20), 2, False), ("b", at(10), at(10), 1, False)}
    # The stream has reached 10:45 with an hour for late requests: b's visit is over, a's goes on to 10:50.
    assert run(2, ("c", 105), ("d", 105)) >= {("a", t, at(20), 2, False), ("b", at(10), at(10), 1, True)}
    # A late request of a is on time, one of b is not; then a's visit is over too, without a further request.
    assert run(3, ("a", 46), ("b", 30), ("c", 180)) >= {("a", t, at(46), 3, True), ("b", at(10), at(10), 1, True)}


def test_seen_values_are_forgotten_after_the_horizon(spark, tmp_path):
    t, inbox, out = datetime(2026, 3, 2, 10), str(tmp_path / "in"), str(tmp_path / "out")

    def run(part, *arrivals):
        rows = [(0, 100 * part + i, t + timedelta(minutes=m), host, t, 200) for i, (host, m) in enumerate(arrivals)]
        _located_records(spark, rows, f"{inbox}/part={part}")
        kept = stateful.dedupe_redelivered(table_stream(spark, inbox, max_files_per_trigger=1), buckets=1)
        query = run_until_caught_up(kept.writeStream.outputMode("append").foreachBatch(
            lambda df, i: write_idempotent(df, out, i)), str(tmp_path / "ck"))
        entries = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        return sorted(r.offset for r in read_appended(spark, out).collect()), entries

    kept, entries = run(1, *((f"h{i}", 0) for i in range(20)))
    assert len(kept) == 20
    assert run(2, ("h3", 60), ("new", 59))[0] == [*kept, 201]
    # Nothing but the clock moves on; the values of 10:00 go, that of 10:59 stays.
    kept, left = run(3, ("other", 62))
    assert left < entries / 3 and run(4, ("h3", 63), ("new", 64))[0] == [*kept, 400]


def _state_entries(spark, tmp_path, operator, mode):
    """State entries after 200 made-up clients with a value each."""
    t = datetime(2026, 3, 2, 10)
    path = _located_records(spark, [(0, i, t, f"h{i}", t, 200) for i in range(200)], str(tmp_path / "in"))
    out = str(tmp_path / "out")
    query = run_until_caught_up(operator(table_stream(spark, path)).writeStream.outputMode(mode).foreachBatch(
        lambda df, i: write_idempotent(df, out, i)), str(tmp_path / "ck"))
    assert read_appended(spark, out).count() == 200
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_session_state_is_kept_for_many_clients_at_once(spark, tmp_path):
    from logtide.operators.landed import parse_enriched_json
    sessions_of = lambda records: stateful.session_changes(parse_enriched_json(records).where("landed"), buckets=1)
    assert _state_entries(spark, tmp_path, sessions_of, "update") < 20


def test_seen_values_share_state_entries(spark, tmp_path):
    assert _state_entries(spark, tmp_path, lambda records: stateful.dedupe_redelivered(records, buckets=1), "append") < 50


def test_stream_sessions_and_windows_match_batch(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    offsets = [0, 1, 29, 30, 61, 62, 200, 200, 230, 231]
    rows = [(0, i, t + timedelta(minutes=m), "h%d" % (i % 2), t + timedelta(minutes=m), 500 if i % 3 else 200)
            for i, m in enumerate(offsets)]
    path = _located_records(spark, rows, str(tmp_path / "in"))
    from logtide.operators.landed import parse_enriched_json
    landed = parse_enriched_json(table_stream(spark, path)).where("landed")

    table = _run_sessions(landed, tmp_path)
    batch = parse_enriched_json(spark.read.parquet(path)).where("landed").withColumn("req_url", F.lit("/"))
    want = {(r.host, r.session_start, r.session_end, r.requests)
            for r in sessions.sessionize(batch).collect()}
    assert {tuple(r) for r in table.read(spark).drop("closed").collect()} == want

    counts = ChangelogTable(str(tmp_path / "w"), ["window_start"])
    run_until_caught_up(windows.windowed_counts(landed).writeStream.outputMode("update")
                        .foreachBatch(counts.write), str(tmp_path / "ck2"))
    got = {(r.window_start, r.requests) for r in counts.read(spark).collect()}
    exact = {(r.m, r.n) for r in batch.groupBy(F.date_trunc("minute", "datetime").alias("m"))
             .agg(F.count("*").alias("n")).collect()}
    assert got == exact


def test_tail_emits_complete_lines_once(spark, tmp_path):
    folder = tmp_path / "srv" / "web"
    folder.mkdir(parents=True)
    log = folder / "access.log"
    log.write_bytes(b"one\ntwo\r\nthr")
    out = str(tmp_path / "out")
    stream = tail_log_files(spark, str(tmp_path / "srv" / "*" / "access.log"))
    query = (stream.writeStream.foreachBatch(lambda df, i: write_idempotent(df, out, i))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="500 milliseconds").start())
    try:
        query.processAllAvailable()
        with open(log, "ab") as f:
            f.write(b"ee\nfour\n")
        time.sleep(1)
        query.processAllAvailable()
        os.rename(log, str(log) + ".1")
        with open(str(log) + ".1", "ab") as f:
            f.write(b"five\n")
        log.write_bytes(b"six\n")
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.value for r in read_appended(spark, out, stream.schema).collect())
    assert got == sorted(["one", "two\r", "three", "four", "five", "six"])


def test_alerts_and_sliding_error_rate(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    rows = [(0, i, t + timedelta(seconds=i), "busy", t + timedelta(seconds=i), 500 if i % 4 == 0 else 200)
            for i in range(130)]
    rows += [(1, i, t + timedelta(seconds=i), "calm", t + timedelta(seconds=3 * i), 200) for i in range(30)]
    path = _located_records(spark, rows, str(tmp_path / "in"))
    from logtide.operators.landed import parse_enriched_json
    landed = parse_enriched_json(table_stream(spark, path)).where("landed")

    alerts = ChangelogTable(str(tmp_path / "a"), ["window_start", "host"])
    run_until_caught_up(windows.hot_clients(landed, limit=100).writeStream.outputMode("update")
                        .foreachBatch(alerts.write), str(tmp_path / "ck1"))
    assert [(r.host, r.requests) for r in alerts.read(spark).collect()] == [("busy", 130)]

    rates = ChangelogTable(str(tmp_path / "r"), ["window_start"])
    run_until_caught_up(windows.sliding_error_rate(landed).writeStream.outputMode("update")
                        .foreachBatch(rates.write), str(tmp_path / "ck2"))
    batch = parse_enriched_json(spark.read.parquet(path)).where("landed").collect()
    for r in rates.read(spark).collect():
        inside = [b for b in batch if r.window_start <= b.datetime < r.window_start + timedelta(minutes=5)]
        assert r.requests == len(inside)
        assert r.server_errors == sum(1 for b in inside if b.status >= 500)
        assert abs(r.error_share - r.server_errors / r.requests) < 1e-12


def test_dedupe_across_micro_batches(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    first = [(0, 1, t, "a", t, 200), (0, 2, t + timedelta(seconds=5), "b", t, 200)]
    later = [(0, 3, t + timedelta(minutes=20), "a", t, 200), (1, 1, t + timedelta(minutes=21), "c", t, 200),
             (0, 4, t + timedelta(minutes=22), "b", t, 200),
             (2, 1, t - timedelta(hours=3), "from a partition that lags", t, 200)]
    inbox = str(tmp_path / "in")
    _located_records(spark, first, f"{inbox}/part=1")
    _located_records(spark, later, f"{inbox}/part=2")
    stream = table_stream(spark, inbox, max_files_per_trigger=1)
    kept = stateful.dedupe_redelivered(stream)
    out = str(tmp_path / "out")
    query = run_until_caught_up(kept.writeStream.outputMode("append").foreachBatch(
        lambda df, i: write_idempotent(df, out, i)), str(tmp_path / "ck"))
    assert query.lastProgress is not None
    got = sorted((r.partition, r.offset) for r in read_appended(spark, out).collect())
    assert got == [(0, 1), (0, 2), (1, 1), (2, 1)]
    batches = {r._batch_id for r in spark.read.parquet(out).collect()}
    assert len(batches) >= 2


def test_sessions_merge_across_batches(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    inbox = str(tmp_path / "in")
    # Batch 1 holds two sessions 50 minutes apart; batch 2 brings a record in the
    # gap (on time under the one-hour allowance) that joins them into one.
    _located_records(spark, [(0, 1, t, "h", t, 200), (0, 2, t, "h", t + timedelta(minutes=50), 200)],
                     f"{inbox}/part=1")
    _located_records(spark, [(0, 3, t, "h", t + timedelta(minutes=25), 200)], f"{inbox}/part=2")
    from logtide.operators.landed import parse_enriched_json
    landed = parse_enriched_json(table_stream(spark, inbox, max_files_per_trigger=1)).where("landed")
    got = _run_sessions(landed, tmp_path).read(spark).drop("closed").collect()
    assert [tuple(r) for r in got] == [("h", t, t + timedelta(minutes=50), 3)]


def test_window_counts_with_late_records(spark, tmp_path):
    t = datetime(2026, 3, 2, 10)
    inbox = str(tmp_path / "in")
    _located_records(spark, [(0, i, t, "h", t + timedelta(minutes=m), 200) for i, m in enumerate([0, 5, 30])],
                     f"{inbox}/part=1")
    # Second batch: 10:05 is behind the watermark (10:30 - 10 min), 10:25 is on time.
    _located_records(spark, [(0, 10, t, "h", t + timedelta(minutes=5), 200),
                             (0, 11, t, "h", t + timedelta(minutes=25), 200)], f"{inbox}/part=2")
    from logtide.operators.landed import parse_enriched_json
    landed = parse_enriched_json(table_stream(spark, inbox, max_files_per_trigger=1)).where("landed")
    counts = ChangelogTable(str(tmp_path / "w"), ["window_start"])
    run_until_caught_up(windows.windowed_counts(landed).writeStream.outputMode("update")
                        .foreachBatch(counts.write), str(tmp_path / "ck"))
    got = {r.window_start: r.requests for r in counts.read(spark).collect()}
    assert got[t] == 1 and got[t + timedelta(minutes=30)] == 1 and got[t + timedelta(minutes=25)] == 1
    assert got[t + timedelta(minutes=5)] in (1, 2)


def test_location_index_is_kept_until_its_table_changes(spark, tmp_path):
    path = str(tmp_path / "networks")
    texts = ", ".join(f"'{{0}}' as {c}" for c in GEO_STRING_COLUMNS)

    def replace(place, *networks):
        rows = spark.createDataFrame([(n,) for n in networks], "network string")
        rows.selectExpr("network", *texts.format(place).split(", "), "1.0D as latitude", "2.0D as longitude").coalesce(1).write.mode(
            "overwrite").parquet(path)

    def country(index, host):
        return geo.locate(spark.createDataFrame([(host,)], "host string"), F.col("host"), index).first().countryCode

    replace("A", "10.0.0.0/8", "2001:db8::/32")
    refreshing = stream_enrich.RefreshingIndex(spark, path)
    first = refreshing()
    assert refreshing() is first and country(first, "10.1.1.1") == country(first, "2001:db8::7") == "A"
    replace("B", "10.0.0.0/8", "2001:db8::/32")
    moved = refreshing()
    assert moved.ranges is first.ranges and country(moved, "10.1.1.1") == country(moved, "2001:db8::7") == "B"
    replace("C", "11.0.0.0/8")
    new = refreshing()
    assert new.ranges is not first.ranges and country(new, "10.1.1.1") is None and country(new, "11.1.1.1") == "C"


def test_texts_of_accepted_lines_are_not_kept_in_memory(spark, sf001, tmp_path):
    # Made-up lines with one long address: their texts differ, their fields hardly do.
    line = '10.0.0.1 - u%d [02/Mar/2026:10:00:00 +0000] "GET /' + "a" * 5000 + ' HTTP/1.1" 200 5'
    records = spark.createDataFrame([(bytearray((line % i).encode()), "access_raw", 0, i) for i in range(400)],
                                    "value binary, topic string, partition int, offset bigint").coalesce(1)
    index = stream_enrich.static_index(spark.read.parquet(f"{sf001}/geo_networks.parquet"))()
    held = lambda: sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, kept = held(), []

    def source():
        kept.append(held() - before)
        return index

    stream_enrich.TopicEnrichment(source, str(tmp_path / "bad"), values_path=str(tmp_path / "values"))(records, 0)
    assert 0 < kept[0] < 400 * 5000 / 2
