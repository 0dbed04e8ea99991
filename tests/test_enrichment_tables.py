"""Several inputs enriched into one table."""

from logtide.plans import batch


def test_each_input_replaces_only_its_own_rows(spark, sf001, tmp_path):
    out = str(tmp_path)
    logs = batch.enrich_log_files_batch(spark, sf001, out_dir=out).count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    both = batch.backfill_rotated_log_files(spark, sf001, out_dir=out).count()
    assert both > logs > 0 and spark.read.parquet(f"{out}/quarantine").count() > bad > 0
    assert batch.enrich_log_files_batch(spark, sf001, out_dir=out).count() == both
