"""Folder streams on real files, staged from the log-file table, against the batch jobs."""

import log_folders
from pyspark.sql import functions as F

from logtide.plans import batch, lines
from logtide.sources.topics import publish_records
from logtide.streaming import enrich, files
from logtide.streaming.sinks import read_appended
from logtide.streaming.sources import table_stream


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_streams_equal_batch(spark, sf001):
    expected = lines.read_log_files(spark, sf001)
    assert _same(log_folders.ingest_log_files_once(spark, sf001), expected)
    assert _same(log_folders.ship_log_files_to_topic(spark, sf001), publish_records(expected))
    assert _same(log_folders.enrich_log_files_stream(spark, sf001), batch.enrich_log_files_batch(spark, sf001))
    access = expected.where(F.col("file_path").endswith("/access.log"))
    assert _same(log_folders.tail_growing_log_files(spark, sf001), access)


def test_started_folder_jobs_take_files_once(spark, sf001, tmp_path):
    root = log_folders.stage_log_folders(spark, sf001, "access.log")
    networks = spark.read.parquet(f"{sf001}/geo_networks.parquet")
    where = lambda name: str(tmp_path / name)
    for query in (files.start_ingest(spark, f"{root}/*", where("lines"), where("c1")),
                  files.start_enrichment(spark, f"{root}/*", networks, where("located"), where("bad"), where("c2"))):
        query.processAllAvailable()
        query.stop()
    n = lines.read_log_files(spark, sf001).where(F.col("file_path").endswith("/access.log")).count()
    assert spark.read.parquet(where("lines")).count() == n
    assert 0 < read_appended(spark, where("located")).count() < n


def test_the_main_job_starts_from_names(spark, sf001, tmp_path, monkeypatch):
    records = f"{sf001}/http_log_records.parquet"
    monkeypatch.setattr(enrich, "read_topic", lambda spark, brokers, topics: table_stream(spark, records))
    query = enrich.enrich_topics(spark, "broker:9092", ["access_raw"], None, f"{sf001}/geo_networks.parquet",
                                 str(tmp_path / "c"), str(tmp_path / "bad"), values_path=str(tmp_path / "values"), strict=True)
    query.processAllAvailable()
    query.stop()
    bad = read_appended(spark, str(tmp_path / "bad"))
    assert bad.where("error = 'bad_number'").count() > 0
    assert _same(bad, lines.validate_logs_strict(spark, sf001))
