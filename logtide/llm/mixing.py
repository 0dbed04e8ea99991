"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected equally often. The running sum of these
expectations, moved by one random offset, crosses some whole numbers at each
document: it is taken that many times. Documents are lined up by size, so what a source
gives comes close to its target.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtide.llm.storage import stored
from logtide.llm.words import WORD
from logtide.plans.common import table

WEIGHTS, SHARE, MOST, CELL = (5, 2, 1), 1.5, 2.0, 1_000_000


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in order of name (null last) weigh ``weights``, over and over, and divide ``share``
    times all words. No target exceeds ``most`` times its source; what is cut off goes to the
    others by weight. In the end all others get one amount per unit of weight: the level.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                           (F.row_number().over(by_name) - 1) % len(weights)).cast("double"))
               .withColumn("ceiling", most * F.col("source_size")))
    full = F.col("ceiling") / F.col("weight")
    line = Window.orderBy(full, F.asc_nulls_last("source"))
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("full", full).withColumn("level", level).withColumn("place", F.row_number().over(line))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full"), F.struct("place", "level"))).over(every)["level"])
            .select("source", "source_size", F.least("ceiling", F.coalesce(F.col("weight") * F.col("level"), "ceiling")).alias("target")))


def sampled(documents: DataFrame, seed: int = 0, cell: int = CELL, **weighting) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``text_hash``, ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` is the number of words, 0 for a null text. The same documents and ``seed`` give
    the same mix, however the rows are ordered. Rows without a ``doc_id`` or ``source`` take
    part like others; equal rows may be taken differently often.

    Rows are counted by source and size, in cells of about ``cell`` rows at most, so
    places in line come from sums over cells and a count inside each.
    """
    sizes = stored(documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    aims = targets(sizes, **weighting).withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    rows = sizes.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    cells = rows.groupBy("name", "size").agg(F.ceil(F.count("*") / cell).alias("parts"))
    rows = rows.join(cells, ["name", "size"]).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), "parts"))
    line = Window.partitionBy("name").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, 0)
    starts = (rows.groupBy("name", "size", "part").agg(F.count("*").alias("n"))
              .select("name", "size", "part", (F.sum("n").over(line) - F.col("n")).alias("before")))
    place = F.row_number().over(Window.partitionBy("name", "size", "part").orderBy("doc_id", "text_hash"))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64("name", F.lit(seed)), 11) / 2.0 ** 53
    end = F.col("before") + place
    return (rows.join(starts, ["name", "size", "part"]).withColumn("end", end)
            .join(aims.drop("source"), "name")
            .select("doc_id", "source", "text_hash", "size", "source_size", "target",
                    (F.floor(F.col("end") * expected + offset) - F.floor((F.col("end") - 1) * expected + offset)).alias("copies")))


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed rows: ``documents`` with every row as often as it is taken.

    Rows equal in ``doc_id``, ``source`` and text are together taken as often as ``sampled`` says.
    Their counts differ by one at most, so the first few of them are taken once more than the others.
    """
    key = lambda text_hash: F.struct("doc_id", "source", text_hash.alias("text_hash")).alias("key")
    copies = (sampled(documents, seed).groupBy(key(F.col("text_hash")))
              .agg(F.min("copies").alias("least"), (F.sum("copies") - F.count("*") * F.min("copies")).alias("more"))
              .where("least + more > 0"))
    rows = documents.select(key(F.xxhash64("text")), F.struct("*").alias("row")).join(copies, "key")
    # Only equal rows need an order, and only by what else they hold.
    others = [F.col("row")[c] for c, kind in documents.dtypes if c not in ("doc_id", "source", "text") and "map<" not in kind]
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64(F.lit(0), *others)))
    times = (F.col("least") + (F.col("place") <= F.col("more")).cast("int")).cast("int")
    return rows.withColumn("place", place).select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of 150 percent of all words takes from every document."""
    return sampled(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
