"""A quality score from document statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a linear
model. Its ridge solution needs only sums over rows, which each partition adds up
on its own; isotonic calibration turns the fitted values into probabilities.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.statistics import document_statistics, ratios
from logtide.plans.common import table

FEATURES, WIDTH, RIDGE, GRADES = 192, 3.0, 1.0, 1000


class KernelFeatures:
    """Cosines of random projections, whose products approximate a Gaussian kernel."""

    def __init__(self, mean, spread, size=FEATURES, width=WIDTH, seed=0):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turns = random.normal(0, 1 / width, (len(mean), size))
        self.phase = random.uniform(0, 2 * np.pi, size)

    def __call__(self, rows):
        waves = np.cos((rows - self.mean) / self.spread @ self.turns + self.phase)
        return np.column_stack([waves * np.sqrt(2 / len(self.phase)), np.ones(len(rows))])


def _summed(rows: DataFrame, moments) -> np.ndarray:
    """Adds up the vectors that ``moments`` makes of record batches: first in each task, then by position."""
    def add(batches):
        total = sum(moments(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy()


def _isotonic(counts, ones):
    """Non-decreasing shares of ones for neighbouring grades: pools those out of order."""
    blocks = []
    for n, k in zip(counts, ones):
        blocks.append([n, k, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, k, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + k, blocks[-1][2] + size]
    return np.concatenate([np.full(size, (k + 0.5) / (n + 1)) for n, k, size in blocks])


def score_quality(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of quality 1) of every document.

    ``labelled`` holds ``doc_id`` and ``quality`` of the documents to learn from; only
    their text statistics are inputs. Null texts count as empty and get a score as
    such. A document labelled twice is learnt with its lowest label. Without
    labels every score is 0.5.
    """
    counts = document_statistics(documents)
    labels = labelled.where("quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("quality"))
    learnt = counts.join(labels, "doc_id")

    def spread(batch):
        x = ratios(batch)
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    sums = _summed(learnt, spread)
    if not len(sums):
        return counts.select("doc_id", F.lit(0.5).alias("score"))
    mean, square = np.split(sums[1:] / sums[0], 2)
    features = KernelFeatures(mean, np.sqrt(np.maximum(square - mean * mean, 0)))
    size = FEATURES + 1
    upper = np.triu_indices(size)

    def normal(batch):
        x, y = features(ratios(batch)), batch.column("quality").to_numpy()
        return np.concatenate([(x.T @ x)[upper], x.T @ y])

    sums = _summed(learnt, normal)
    gram = np.zeros((size, size))
    gram[upper] = sums[:-size]
    gram = gram + gram.T - np.diag(gram.diagonal())
    weights = np.linalg.solve(gram + RIDGE * np.eye(size), sums[-size:])

    def grade(batch):
        return np.clip(features(ratios(batch)) @ weights * GRADES, 0, GRADES - 1).astype(np.int64)

    def tally(batch):
        at, y = grade(batch), batch.column("quality").to_numpy()
        return np.concatenate([np.bincount(at, minlength=GRADES), np.bincount(at, y, GRADES)])

    counted, ones = np.split(_summed(learnt, tally), 2)
    met = np.flatnonzero(counted)
    chance = np.interp(np.arange(GRADES), met, _isotonic(counted[met], ones[met]))

    def score(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance[grade(batch)])], ["doc_id", "score"])

    return counts.mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = score_quality(table(spark, tables_dir, "documents"),
                           table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality"))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
