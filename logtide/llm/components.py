"""Connected components of a graph kept as a table."""

from pyspark.sql import DataFrame, functions as F

from logtide.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id it is linked to, directly or not) of every linked id but the roots.

    ``links`` holds pairs ``a``, ``b`` of ids. Each pass ties the larger neighbours of an id
    to its smallest one, then the smaller ones too, which at least halves long
    chains; passes go on until nothing changes. Every pass starts from written files.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        large = (both.join(least, "id").where("root > id")
                 .select(F.col("root").alias("id"), F.least("id", "least").alias("root")).distinct())
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = stored(small.union(least).distinct(), "links")
