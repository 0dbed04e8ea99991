"""An endless synthetic access-log stream paced by micro-batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import render, synth
from logtide.streaming.sources import rate_stream


def synthesize_log_stream(spark: SparkSession, rows_per_batch: int = 15, seed: int = 0,
                          start: datetime | None = None, step: float = 1.0,
                          layout: str | None = None) -> DataFrame:
    """``rows_per_batch`` synthetic events per micro-batch with consecutive ids.

    Every field of a row depends only on the seed and its id, so values do not
    depend on batch boundaries; the clock advances ``step`` seconds per row. The
    pace comes from the query's processing-time trigger. With ``layout`` the
    rows are rendered as log lines in ``line``.
    """
    ids = rate_stream(spark, rows_per_batch).select(F.col("value").alias("id"))
    rows = synth.synthesize_logs(ids, seed, start or datetime(2026, 3, 2), step)
    return render.render_log_lines(rows, layout) if layout else rows
