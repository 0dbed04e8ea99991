"""Documents that hold passages of a test set.

Spaced seeds find them: a fixed mask picks some of the words in a short stretch and
ignores the rest, so a hash of the picked words survives changes in between. Where
a document and a test item share a hash, their words are compared side by side.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.plans.common import table

BLANK = " \t\n\x0b\f\r"
# Any run of 13 words with at most two changed still shows one of the first two masks unchanged,
# and any of 10 to 12 words one of all four.
MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 2, 6, 7, 9), (0, 1, 2, 3, 4), (0, 1, 2, 4))
WINDOW, CHANGES, LEAST, WHOLE, SEEDS = 13, 2, 10, 8, 1_000_000


def _words(text):
    return F.split(F.lower(F.trim(text, F.lit(BLANK))), "[ \\t-\\r]+")


def _seeds(words, at, masks=range(len(MASKS))):
    return F.array(*(F.xxhash64(F.lit(i), *(F.get(words, at + F.lit(o)) for o in MASKS[i])) for i in masks))


def leaks(documents: DataFrame, benchmark: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """Pairs of a document and a test item that share a passage.

    A passage is a run of 13 words, or the whole item if that is shorter, of which at most two
    were replaced. Case doesn't matter. Returns ``doc_id``, ``item_id``, ``start`` (the word of the
    document where the item's first word falls, negative if the item's start is cut off) and
    ``n_same`` (how many of the item's words are the same there), for the best place of each pair.

    Items of 8 or 9 words must be there unchanged, and shorter ones are left out: other texts hold such phrases
    by chance. Null texts have no words.
    Rows that repeat a ``doc_id`` or ``item_id`` are compared each by itself and reported as one.

    The items are broadcast in blocks of at most ``seeds`` seeds, so a document is read once per
    block and never shuffled.
    """
    items = (benchmark.where("text is not null").select("item_id", _words("text").alias("item"))
             .where(F.size("item") >= WHOLE))
    last = F.get(F.array(*(F.lit(mask[-1]) for mask in MASKS)), F.col("mask"))
    size = F.size("item")
    suits = F.when(size >= WINDOW, F.col("mask") < 2).when(size < LEAST, F.col("mask") == 2).otherwise(True)
    planted = (items.select("item_id", "item", F.posexplode_outer("item").alias("item_at", "word"))
               .select("item_id", "item", "item_at", F.posexplode(_seeds(F.col("item"), F.col("item_at"))).alias("mask", "seed"))
               .where(suits & (F.col("item_at") + last < size)))
    counts = planted.groupBy("mask").count().collect()
    planted, masks = planted.drop("mask"), sorted(row.mask for row in counts) or [0]
    blocks = 1 + sum(row["count"] for row in counts) // seeds

    texts = documents.where("text is not null").select("doc_id", _words("text").alias("words"))
    sown = (texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
            .select("doc_id", "words", "at", F.explode(_seeds(F.col("words"), F.col("at"), masks)).alias("seed")))
    found = reduce(DataFrame.union, [
        sown.join(F.broadcast(planted.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(blocks)) == block)), "seed")
        for block in range(blocks)])
    start = F.col("at") - F.col("item_at")
    # The generator keeps the comparison out of the join, which could not be compiled with it.
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("item") + F.least(start, F.lit(0)))
    here = found.select("doc_id", "item_id", "item", start.alias("start"), F.explode_outer(F.array(there)).alias("there"))
    same = F.transform("item", lambda word, i: F.when(
        word == F.get("there", i.cast("int") + F.least("start", F.lit(0))), 1).otherwise(0))
    window = F.least(F.lit(WINDOW), F.size("item"))
    close = F.exists(F.sequence(F.lit(1), F.size("item") - window + 1), lambda i: F.aggregate(
        F.slice("same", i, window), F.lit(0), lambda n, x: n + x) >= window - F.when(size < LEAST, 0).otherwise(CHANGES))
    return (here.withColumn("same", same).where(close)
            .select("doc_id", "item_id", "start", F.aggregate("same", F.lit(0), lambda n, x: n + x).alias("n_same"))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("n_same", F.negate("start").alias("start"))).alias("best"))
            .select("doc_id", "item_id", F.negate("best.start").alias("start"), "best.n_same"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no passage of a test item."""
    text = F.xxhash64(documents["text"])
    leaky = leaks(documents.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaky")).distinct()
    return documents.join(leaky, text == leaky["leaky"], "left_anti")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
