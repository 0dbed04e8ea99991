"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A MinHash LSH forest finds the candidates: each tree sorts documents by a signature
of minimum hashes, and documents that share a long enough prefix in any tree may be
similar. The prefix starts at full depth and is shortened until pairs at the
similarity sought meet with the recall asked for. All shingles of the candidates
are then compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.components import components
from logtide.llm.storage import stored
from logtide.llm.words import Hasher, Words, mix, text_slices
from logtide.plans.common import table

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.9999
TREES, DEPTH, BLOCK = 32, 12, 1000


def prefix_length(similarity, recall, trees=TREES, depth=DEPTH):
    """The longest signature prefix at which a pair as similar as asked meets in some tree often enough."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _signed(batches, shingle, depth):
    """Per document: two hashes of its word sequence, and one prefix hash for each tree."""
    odd = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for piece in text_slices(batches, limit=1 << 20):
        words = Words(piece.column("text"))
        at, hashes = words.windows(shingle)
        row = words.row[at]
        opens = np.flatnonzero(np.diff(row, prepend=-1))
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        labels = np.zeros((TREES, len(opens)), np.uint64)
        for i, factor in enumerate(odd if len(opens) else ()):
            least = np.minimum.reduceat(short * factor, opens)
            labels[i // depth] = mix(labels[i // depth] ^ least) + np.uint64(i)
        offsets = np.zeros(words.rows + 1, np.int32)
        offsets[row[opens] + 1] = TREES
        copy = [x.stretch(words.first[:-1], words.first[1:]).view(np.int64)
                for x in (words.sequence, Hasher(mix(words.hashes + np.uint64(1))))]
        yield pa.record_batch([
            piece.column("doc_id"), pa.array(words.counts, pa.int64()), *map(pa.array, copy),
            pa.ListArray.from_arrays(pa.array(np.cumsum(offsets), pa.int32()), pa.array(labels.T.ravel().view(np.int64)))],
            ["doc_id", "n_words", "copy_a", "copy_b", "labels"])


def _similar(row, codes, side, n, similarity):
    """Pairs of similar rows as a square matrix, from the (row, code) entries of their shingle sets.

    If ``side`` has both values, only pairs across the sides count.
    """
    order = np.lexsort((row, codes))
    row, codes = row[order], codes[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    row, codes = row[fresh], codes[fresh]
    sizes = np.bincount(row, minlength=n)
    column = np.cumsum(np.diff(codes, prepend=codes[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    step = max(64, (1 << 22) // n)
    for start in range(0, column[-1] + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (start, start + step))
        sets = np.zeros((n, step), np.float32)
        sets[row[a:b], column[a:b] - start] = 1
        common += sets @ sets.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    near &= (sizes[:, None] > 0) & (sizes[None, :] > 0)
    np.fill_diagonal(near, False)
    return near & (side[:, None] != side[None, :]) if side.any() and not side.all() else near


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE,
                    recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if the sets of their runs of ``shingle`` words have at
    least the given Jaccard similarity, or if their words are the same. ``class_id`` is the
    smallest doc_id linked to the document, directly or through others, and
    ``n_links`` the number of documents linked to it directly. ``recall`` bounds the chance that
    a pair just at the threshold is compared; closer pairs meet more surely.

    Texts of fewer than ``shingle`` words are linked only to those with the same words; null
    texts and texts without words to none. A row without a ``doc_id`` gets a null class and no
    links. Rows that repeat a ``doc_id`` count as one document with the shingles of all.

    Copies are compared once, as their first document. Candidates that meet are compared in
    blocks of ``BLOCK`` documents, so a large group spreads over tasks, and a
    block returns a link count and one link per document, not its pairs.
    """
    depth = prefix_length(similarity, recall)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    signed = stored(texts.mapInArrow(lambda batches: _signed(batches, shingle, depth),
                    "doc_id long, n_words long, copy_a long, copy_b long, labels array<long>"), "signatures")
    firsts = stored(signed.where("n_words > 0").groupBy("copy_a", "copy_b").agg(
        F.min("doc_id").alias("first"), F.countDistinct("doc_id").alias("copies")), "copies")
    labelled = (signed.where("size(labels) > 0").join(firsts, ["copy_a", "copy_b"]).where("doc_id = first")
                .select("first", F.explode("labels").alias("label")).distinct())
    leaves = labelled.groupBy("label").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1")
    met = components(labelled.join(leaves, "label").select(F.col("first").alias("a"), F.col("least").alias("b")))
    met = met.union(met.select("root", "root").distinct())

    sizes = met.groupBy("root").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bins, parts = max(1, total // BLOCK), F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (met.join(sizes, "root").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.col("id").alias("doc_id"), "root", "own",
                      F.when(F.col("parts") == 1, F.struct(F.pmod(F.xxhash64("root"), F.lit(bins)).alias("a"), F.lit(-1).alias("b"), F.lit(-1).alias("c")))
                      .otherwise(F.struct(F.col("root").alias("a"), F.least("own", "other").alias("b"),
                                          F.greatest("own", "other").alias("c"))).alias("block")))
    weights = firsts.groupBy(F.col("first").alias("doc_id")).agg(F.sum("copies").alias("copies"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.select(["root", "doc_id", "own", "copies", "text"]).sort_by([("root", "ascending"), ("doc_id", "ascending")])
        ids, roots = (block.column(c).to_numpy() for c in ("doc_id", "root"))
        own, copies = (block.column(c).to_numpy() for c in ("own", "copies"))
        entry, codes, before = [], [], 0
        for piece in text_slices(block.combine_chunks().to_batches()):
            words = Words(piece.column("text"))
            at, hashes = words.windows(shingle)
            entry.append(words.row[at] + before)
            codes.append(hashes)
            before += piece.num_rows
        entry, codes = np.concatenate(entry), np.concatenate(codes)
        found = []
        cuts = np.append(np.flatnonzero(np.diff(roots, prepend=roots[0] - 1)), len(roots))
        for a, b in zip(cuts[:-1], cuts[1:]):
            docs, row = np.unique(ids[a:b], return_inverse=True)
            low, high = np.searchsorted(entry, (a, b))
            one = np.searchsorted(ids[a:b], docs) + a
            near = _similar(row[entry[low:high] - a], codes[low:high], own[one] != own[one].min(), len(docs), similarity)
            least = np.arange(len(docs))
            while True:
                on = np.minimum(least, np.where(near, least[None, :], len(docs)).min(1))
                on = on[on]
                if (on == least).all():
                    break
                least = on
            some = near.any(1)
            found.append((docs[some], docs[least][some], (near @ copies[one].astype(float))[some].astype(np.int64)))
        a, b, links = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a, "b": b, "links": links})

    links = stored(blocks.join(weights, "doc_id").join(texts, "doc_id").groupBy("block")
                   .applyInArrow(compare, "a long, b long, links long"), "similar")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    roots = components(links.select("a", "b").union(
        signed.where("n_words > 0").join(firsts, ["copy_a", "copy_b"]).select("doc_id", "first")))
    linked = (signed.where("n_words > 0").join(firsts, ["copy_a", "copy_b"]).join(counts, "first", "left")
              .groupBy("doc_id").agg(F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    found = linked.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return (documents.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def first_of_each_class(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class: that of its smallest doc_id.

    If any row lacks a ``doc_id`` or repeats one, rows are told apart by a hash of ``doc_id`` and text instead. Then
    equal rows count once, and which row of a class stays is open.
    """
    key = F.col("doc_id")
    if not documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        documents, key = documents.dropDuplicates(["doc_id", "text"]), F.xxhash64("doc_id", "text")
    found = near_duplicates(documents.select(key.alias("doc_id"), "text"))
    others = found.where("doc_id != class_id").select(F.col("doc_id").alias("other"))
    return documents.join(others, others["other"] == key, "left_anti")


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
