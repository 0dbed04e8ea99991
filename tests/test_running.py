import random

from pyspark.sql import functions as F

from logtide.operators.running import running_sum


def test_running_sum_over_hot_keys_and_nulls(spark):
    draw = random.Random(2)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), i, draw.choice([None, -2, 0, 5, 2 ** 40])) for i in range(3000)]
    frame = spark.createDataFrame(rows, "k int, i int, v long").repartition(7)
    result = running_sum(frame, ["k", "i"], F.col("v"), "total").collect()
    want, total = [], 0
    for k, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        total += v or 0
        want.append((k, i, v, total))
    assert [tuple(r) for r in result] == want
    assert running_sum(frame.limit(0), ["k", "i"], F.col("v"), "total").count() == 0
