"""Quality rules, with an isolation forest for documents that no single rule catches.

Random splits of rule statistics isolate an unusual document after few steps. The
forest is grown on documents labelled good, with splits drawn a little beyond their
values too, so a short mean path means unlike them; labelled rows also set how
short is too short.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.statistics import document_statistics, ratios
from logtide.plans.common import table

TREES, SAMPLE, REACH, GOOD_LOSS = 100, 256, 0.1, 0.002
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20


def _average_path(n):
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Complete binary trees of random splits, kept as arrays: node k has children 2k+1 and 2k+2.

    Splits are drawn from the range of a node's rows, widened by the share ``reach`` of
    the way to the smallest and largest values in ``every``: what is the same in all
    ``rows`` can still tell others apart.
    """

    def __init__(self, rows, every, trees=TREES, sample=SAMPLE, reach=REACH, seed=0):
        random = np.random.default_rng(seed)
        self.low, self.high, self.reach = every.min(0), every.max(0), reach
        self.depth = int(np.ceil(np.log2(sample)))
        self.feature = np.zeros((trees, 2 ** self.depth - 1), np.int64)
        self.split = np.full(self.feature.shape, np.inf)
        self.path = np.zeros((trees, 2 ** (self.depth + 1) - 1))
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            self._grow(random, tree, 0, 0, chosen)
        self.scale = float(_average_path(min(sample, len(rows)))) or 1.0

    def _grow(self, random, tree, node, depth, rows):
        varied = []
        if depth < self.depth and len(rows) > 1:
            low, high = rows.min(0), rows.max(0)
            low, high = low + self.reach * (self.low - low), high + self.reach * (self.high - high)
            varied = np.flatnonzero(high > low)
        if not len(varied):
            # Rows pass an unsplit node to its left children, down to the last level.
            self.path[tree, (node + 1) * 2 ** (self.depth - depth) - 1] = depth + _average_path(len(rows))
            return
        feature = random.choice(varied)
        split = random.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        left = rows[:, feature] <= split
        self._grow(random, tree, 2 * node + 1, depth + 1, rows[left])
        self._grow(random, tree, 2 * node + 2, depth + 1, rows[~left])

    def scores(self, rows):
        """0 to 1 for each row; the higher, the sooner random splits isolate it."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def _extremes(counts: DataFrame) -> np.ndarray:
    """The least and the largest value of each ratio over all rows of ``counts``."""
    def ends(batches):
        for batch in batches:
            if batch.num_rows:
                rows = ratios(batch)
                yield pa.record_batch([pa.array([i]) for i in (*rows.min(0), *rows.max(0))], names)

    n = ratios(counts.limit(0).toArrow()).shape[1]
    names = [f"{end}{i}" for end in ("low", "high") for i in range(n)]
    found = counts.mapInArrow(ends, ", ".join(f"{name} double" for name in names))
    return np.array(found.agg(*map(F.min, names[:n]), *map(F.max, names[n:])).first(), float).reshape(2, n)


def judge(documents: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS) -> DataFrame:
    """Rule counts and a verdict for every document.

    ``base_failed`` marks texts of fewer than 10 words, or with over 20 percent of
    their words in repeated runs of five. ``anomaly`` is the forest's score, and
    ``kept`` is false if a rule fails or the score is above the threshold. The
    threshold is the lowest that loses at most ``good_loss`` of the labelled good
    documents which pass the rules.

    The forest grows on at most 25,600 documents labelled good, those with the smallest hashes
    of their ids; how far its splits reach comes from all documents. Without good ones it rejects
    nothing and ``anomaly`` is 0. Null texts count as empty and fail; rows that repeat a
    ``doc_id`` are judged each by its own text; a document labelled both good and
    bad counts as bad.
    """
    counts = document_statistics(documents).withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = counts.where("not base_failed").join(quality.where("quality = 1"), "doc_id", "left_semi")

    like = ratios(good.orderBy(F.xxhash64("doc_id"), *good.columns).limit(TREES * SAMPLE).toArrow())
    forest = IsolationForest(like, _extremes(counts)) if len(like) else None

    def score(batches):
        for batch in batches:
            scores = forest.scores(ratios(batch)) if forest else np.zeros(batch.num_rows)
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    def scored(rows):
        return rows.mapInArrow(score, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
                               + ", anomaly double")

    grades = (scored(good).groupBy(F.ceil(F.col("anomaly") * 10000).alias("grade")).count()
              .orderBy("grade").toPandas())
    above = grades["count"].sum() - grades["count"].cumsum()
    fits = grades.grade[above <= good_loss * grades["count"].sum()]
    limit = int(fits.iloc[0]) / 10000 if len(fits) else 1.0
    return scored(counts).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def passing(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, each judged by its own text.

    Rows are told apart by a hash of ``doc_id`` and text, so rows without or with a repeated ``doc_id``
    don't take others with them.
    """
    row = F.xxhash64(documents["doc_id"], documents["text"])
    marks = (documents.select("doc_id", row.alias("row")).join(labels.select("doc_id", "quality"), "doc_id")
             .select(F.col("row").alias("doc_id"), "quality"))
    failed = judge(documents.select(row.alias("doc_id"), "text"), marks).where("not kept")
    failed = failed.select(F.col("doc_id").alias("failed")).distinct()
    return documents.join(failed, row == failed["failed"], "left_anti")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the keep-or-reject verdict of every document."""
    return judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "anomaly")
