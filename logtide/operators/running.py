"""Running sums over a whole table, in one order across all tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def running_sum(rows: DataFrame, order: list, value: Column, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows up to this one in the order of the columns ``order``.

    Rows are dealt to tasks by range, sorted there and checkpointed, so they are sorted once and no key
    of a coarser unit, such as an hour, has to fit one task. Each task then adds the total of the
    tasks before it: one number per task. The result keeps the order: its partitions follow
    each other and are sorted. Rows that are equal in ``order`` stay together, in any order. A null value
    counts as 0. Needs a checkpoint folder.
    """
    dealt = (rows.withColumn(out, F.coalesce(value.cast("bigint"), F.lit(0)))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before, total = {}, 0
    for part, own in sorted(dealt.groupBy("_part").agg(F.sum(out)).collect()):
        before[part] = total
        total += own

    def add(batches):
        so_far = None
        for batch in batches:
            if batch.num_rows:
                if so_far is None:
                    so_far = before[batch.column("_part")[0].as_py()]
                sums = so_far + np.cumsum(batch.column(out).to_numpy())
                so_far = int(sums[-1])
                columns = {c: batch.column(c) for c in batch.schema.names if c != "_part"}
                yield pa.RecordBatch.from_pydict(columns | {out: pa.array(sums, pa.int64())})

    kept = [f for f in dealt.schema.fields if f.name not in ("_part", out)]
    return dealt.select(*(f.name for f in kept), out, "_part").mapInArrow(add, StructType(kept).add(out, LongType()))
