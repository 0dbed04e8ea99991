"""Heavy hitters: values holding at least a given share of all rows.

Every value belongs to one of a few parts, and each part is one frequent-items
sketch. Tasks fill the sketches of their own rows, so only sketches are shuffled
and a value with a large share of the rows costs no more than any other.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, error: float = 0.05, parts: int = 16) -> DataFrame:
    """Values of ``column`` (nulls ignored) with share >= support, and their ``count``.

    No such value is missed. A count is never too low, and at most ``error * support`` of
    all rows too high; with fewer distinct values than a sketch holds, counts are exact.
    """
    held = math.ceil(3 / (error * support))
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(1 / support) + 1), F.lit(held))
    sketches = (df.where(F.col(column).isNotNull()).groupBy(F.pmod(F.xxhash64(column), F.lit(parts)).alias("_part"))
                .agg(F.count("*").alias("_rows"), top.alias("_top")))
    total = F.sum("_rows").over(Window.partitionBy(F.lit(0)))
    return (sketches.select(total.alias("_total"), F.col("_top")).select("_total", F.inline("_top"))
            .where(F.col("count") >= support * F.col("_total")).select(F.col("item").alias(column), "count"))
