"""What each filter of a filter chain removes, for every order of the filters.

Documents are counted by part and by the set of filters they fail. Each part's counts
make up a decision diagram with one filter a level: a node holds the number of
documents below it, those that pass its filter on one side and those that fail on the
other. Swapping two neighbouring levels leads from one order of the filters to the
next. In each order the path of passes from the root shows what every step keeps, and
the branches off it what every step removes.
"""

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.words import WORD
from logtide.plans.common import table

FILTERS = "ABCDE"
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_AUDIT = ", ".join(["part string", "filter_order string", "step int", *(f"{m} long" for m in MEASURES)])


def neighbouring_orders(n: int) -> list[int]:
    """Levels to swap with the next one, one after another, to pass through every order of ``n`` levels once."""
    if n < 2:
        return []
    swaps, down = [], True
    for inner in [*neighbouring_orders(n - 1), None]:
        swaps += range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            swaps.append(inner + down)
        down = not down
    return swaps


class Diagram:
    """A decision diagram over failure masks; equal subdiagrams are one node.

    A node is a pair of numbers of nodes of the next level, (passes, fails); a node below the last
    level is a vector of counts. ``weight`` holds the sum of counts below each node.
    """

    def __init__(self, counts: np.ndarray):
        self.nodes, self.weight, self.known = [], [], {}
        layer = [self._leaf(tuple(row)) for row in counts.tolist()]
        while len(layer) > 1:
            layer = [self._node(*pair) for pair in zip(layer[::2], layer[1::2])]
        self.root = layer[0]

    def _leaf(self, counts):
        return self._add(counts, None, np.array(counts))

    def _node(self, passes, fails):
        return self._add((passes, fails, "node"), (passes, fails), None)

    def _add(self, key, branches, weight):
        if key not in self.known:
            self.known[key] = len(self.nodes)
            self.nodes.append(branches)
            self.weight.append(self.weight[branches[0]] + self.weight[branches[1]] if branches else weight)
        return self.known[key]

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and of the level below it."""
        @lru_cache(None)
        def changed(node, above):
            one, two = self.nodes[node]
            if above:
                return self._node(changed(one, above - 1), changed(two, above - 1))
            (a, b), (c, d) = self.nodes[one], self.nodes[two]
            return self._node(self._node(a, c), self._node(b, d))

        self.root = changed(self.root, level)

    def steps(self):
        """What is kept after, and removed by, each level on the path of passes."""
        node = self.root
        while self.nodes[node]:
            node, fails = self.nodes[node]
            yield self.weight[node], self.weight[fails]


def audit_part(counts: np.ndarray, names: str) -> list[tuple]:
    """``(order, step, *MEASURES)`` for all orders of the filters, from the counts of each failure mask.

    ``counts`` has one row a mask and the columns documents, good and toxic ones; the first
    name stands for the highest bit of the mask.
    """
    diagram, order, found = Diagram(counts), list(names), {}
    for swap in [*neighbouring_orders(len(names)), None]:
        found["".join(order)] = list(diagram.steps())
        if swap is not None:
            diagram.swap(swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
    fails, alone, total = {}, {}, dict.fromkeys(names, 0)
    for order, steps in found.items():
        fails[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
        for name, (_, removed) in zip(order, steps):
            total[name] += removed[0]
    return [(order, i + 1, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], total[name])
            for order, steps in found.items() for i, (name, (kept, removed)) in enumerate(zip(order, steps))]


def audit(masks: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters (``filter_order``) and ``step``, counted within the part.

    ``masks`` has ``part``, ``mask`` (the first name's filter is the highest bit; a set bit is a failure),
    ``good`` and ``toxic``, one row per document. ``kept`` documents pass all filters up to the
    step; ``removed`` ones fail here first, ``good_lost`` and ``toxic_lost`` of them labelled so;
    ``redundant`` ones fail here but went earlier; ``unique_fails`` fail this filter only; ``shapley``
    sums what the filter removes over all orders. A null part counts as the empty string. Only
    counts are shuffled, at most one row per part, mask and task.
    """
    counts = (masks.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def orders(part: pa.Table) -> pa.Table:
        sums = np.zeros((2 ** len(names), 3), np.int64)
        sums[part.column("mask").to_numpy()] = np.column_stack([part.column(c).to_numpy() for c in ("n", "good", "toxic")])
        rows = list(zip(*audit_part(sums, names)))
        return pa.table([pa.array([part.column("part")[0].as_py()] * len(rows[0])), pa.array(rows[0]), pa.array(rows[1], pa.int32()),
                         *(pa.array([int(x) for x in column], pa.int64()) for column in rows[2:])],
                        ["part", "filter_order", "step", *MEASURES])

    return counts.groupBy("part").applyInArrow(orders, _AUDIT)


def failure_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source), ``mask``, ``good`` and ``toxic`` of every document.

    The filters fail a text with A fewer than 50 words, B less than 65 percent different words, C over 5
    percent capitals A to Z, D any of the characters ``#$%&*|``, E the text of a document with a smaller doc_id.

    A null text is empty. A row without a ``doc_id`` has no earlier document and no label, and is no earlier
    document itself. If labels repeat a ``doc_id``, a document is good or toxic if one of its labels says so.

    Copies find their first document by text digest and doc_id together, so a text that
    a large share of all documents has still spreads over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", F.col("source").alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("chars"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"), F.col("text").rlike(r"[#$%&*|]").alias("marked"),
        F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    bits = [(n < 50, 16), (100 * distinct < 65 * n, 8), (100 * F.col("capitals") > 5 * F.col("chars"), 4), (F.col("marked"), 2)]
    own = sum(F.when(fails, bit).otherwise(0) for fails, bit in bits)
    rows = rows.select("doc_id", "part", "digest", own.alias("own"))
    firsts = (rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .select("doc_id", "part", (F.col("own") + F.when(copy, 1).otherwise(0)).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each source, in all 120 orders."""
    return audit(failure_masks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")))
