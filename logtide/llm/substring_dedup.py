"""Removal of passages that an earlier document already holds.

The suffixes of all documents (one per word) are sorted into the subtrees of one
suffix tree. A suffix is known by its path code: bits of its first word, then of
its first four words, then of its first ``window`` words. Codes are counted level
by level, and a prefix is lengthened only where more suffixes share it than a
task should hold, so each group of prefixes is a subtree that fits into memory.
In a subtree, suffixes with one whole code hang below one internal node at depth
``window``: a repeated passage. Nodes at consecutive words make up a maximal repeat.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.words import Words, mix, pack, text_slices, unpack
from logtide.plans.common import table

WINDOW = 13
_FIRST, _NEXT, _STEP = 10, 6, 10


def _path_codes(words, window):
    """First word and path code of every suffix that is at least ``window`` words long."""
    at, deep = words.windows(window)
    first = mix(words.hashes[at]) >> np.uint64(64 - _FIRST)
    near = words.sequence.stretch(at, at + min(4, window)) >> np.uint64(64 - _NEXT)
    rest = 64 - _FIRST - _NEXT
    return at, (first << np.uint64(64 - _FIRST)) | (near << np.uint64(rest)) | (deep >> np.uint64(64 - rest))


def _subtrees(documents, window, suffixes):
    """Start codes of the subtrees, each of at most about ``suffixes`` suffixes, and the suffix count.

    Every level counts only below the prefixes that were too frequent one level up.
    """
    bits, heavy, starts, total = _FIRST + _NEXT, None, [0], 0
    while True:
        shift, above, up = np.uint64(64 - bits), heavy, np.uint64(64 - bits + _STEP)

        def count(batches):
            sums = {}
            for piece in text_slices(batches):
                codes = _path_codes(Words(piece.column(0)), window)[1]
                if above is not None:
                    codes = codes[np.isin(codes >> up, above)]
                for code, n in zip(*(x.tolist() for x in np.unique(codes >> shift, return_counts=True))):
                    sums[code] = sums.get(code, 0) + n
            if sums:
                yield pa.record_batch([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())],
                                      ["code", "n"])

        counts = (documents.select("text").mapInArrow(count, "code long, n long")
                  .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toPandas())
        total = total or int(counts.n.sum())
        held, found = 0, []
        for code, n in zip(counts.code.tolist(), counts.n.tolist()):
            if held + n > suffixes or heavy is not None:
                found.append(code << int(shift))
                held = 0
            held += n
        starts += found
        heavy = counts.code[counts.n > suffixes].to_numpy().astype(np.uint64)
        if not len(heavy) or bits + _STEP > 60:
            return np.unique(np.array(starts, np.uint64)), total
        bits += _STEP


def _steps(values):
    return np.diff(values, prepend=values.dtype.type(0))


_BLOCK = "subtree long, n long, codes binary, docs binary, words binary"
_MARKS = "bucket long, n long, docs binary, words binary"


def _rows(keys, columns, schema):
    """One record batch with a packed row for each run of equal ``keys``."""
    cuts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1 if len(keys) else 0))
    ends = np.append(cuts[1:], len(keys))
    packed = [[pack(_steps(x[a:b]) if delta else x[a:b]) for a, b in zip(cuts, ends)] for x, delta in columns]
    return pa.record_batch([pa.array(keys[cuts], pa.int64()), pa.array(ends - cuts, pa.int64()),
                            *(pa.array(x, pa.binary()) for x in packed)], [c.split()[0] for c in schema.split(", ")])


_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("repeats", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                  ("kept", pa.string())])


def _without(piece, docs, inside, window):
    """The rows of ``piece`` without the runs that start at word ``inside`` of document ``docs`` (sorted)."""
    words, keys = Words(piece.column("text")), piece.column("place").to_numpy()
    low, high = np.searchsorted(docs, keys), np.searchsorted(docs, keys, side="right")
    row = np.repeat(np.arange(words.rows), high - low)
    mark = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)
    at = words.first[row] + inside[mark]
    gone = words.covered(at[at + window <= words.first[row + 1]], window)
    edge = np.zeros(len(gone) + 1, bool)
    edge[words.first] = True
    opens = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate(([False], gone[:-1]))))
    closes = np.flatnonzero(gone & (edge[1:] | ~np.concatenate((gone[1:], [False])))) + 1
    base = words.first[words.row[opens]]
    spans = pa.StructArray.from_arrays([pa.array(opens - base, pa.int32()), pa.array(closes - base, pa.int32())],
                                       ["start", "end"])
    kept, stay, removed = [], ~gone, np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
    for i in range(words.rows):
        text = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
        if removed[i]:
            text = compress(text, stay[words.first[i]:words.first[i + 1]].tolist())
        kept.append(b" ".join(text))
    return pa.record_batch([
        piece.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, words.first), pa.int32()), spans),
        pa.array(kept, pa.binary()).cast(pa.string())], schema=_CUT)


def remove_repeats(documents: DataFrame, window: int = WINDOW, suffixes: int = 2_000_000) -> DataFrame:
    """Cuts out each word inside a run of ``window`` words that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; runs are judged on the input, so what is
    cut from one document still counts for the others. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal
    repeats cut out, as word ranges, end exclusive) and ``kept`` (the words left,
    joined by one space).

    A null text has no words. Rows without a ``doc_id`` come after all others. Rows that
    repeat a ``doc_id`` don't cut each other; they should hold one text, since a
    cut applies to all of them. Other columns are ignored. ``suffixes`` bounds
    what a task holds of the tree.
    """
    place = F.coalesce("doc_id", F.lit(2 ** 63 - 1) - F.shiftrightunsigned(F.xxhash64("text"), 24))
    documents = documents.select("doc_id", place.alias("place"), "text")
    starts, total = _subtrees(documents, window, suffixes)
    buckets = 1 + total // suffixes

    def plant(batches):
        """Suffixes by subtree. Of the copies of a passage in one piece, only the earliest document's
        go on; the others are repeats already and travel as such, spread over the subtrees."""
        for piece in text_slices(batches, limit=4 << 20):
            words, keys = Words(piece.column("text")), piece.column("place").to_numpy()
            at, codes = _path_codes(words, window)
            if not len(at):
                continue
            docs, inside = keys[words.row[at]], (at - words.first[words.row[at]]).astype(np.uint32)
            order = np.argsort(codes, kind="stable")
            fresh = np.diff(codes[order], prepend=codes[order[0]] ^ np.uint64(1)) != 0
            least = np.minimum.reduceat(docs[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
            again = np.zeros(len(at), bool)
            again[order] = docs[order] > least
            new = np.flatnonzero(~again)
            tree = np.searchsorted(starts, codes[new], side="right") - 1
            by = np.argsort(tree, kind="stable")
            new, tree = new[by], tree[by]
            yield _rows(tree, [(codes[new], False), (docs[new], True), (inside[new], True)], _BLOCK)
            if again.any():
                to = int(codes[0] % np.uint64(len(starts)))
                yield pa.record_batch([pa.array([to], pa.int64()), pa.array([int(again.sum())], pa.int64()),
                                       pa.array([None], pa.binary()), pa.array([pack(_steps(docs[again]))], pa.binary()),
                                       pa.array([pack(_steps(inside[again]))], pa.binary())],
                                      [c.split()[0] for c in _BLOCK.split(", ")])

    def harvest(block: pa.Table) -> pa.Table:
        """The suffixes below a node of the subtree that an earlier document reaches too."""
        codes, docs, inside, seen = [], [], [], []
        for n, c, d, w in zip(*(block.column(x).to_pylist() for x in ("n", "codes", "docs", "words"))):
            d, w = np.cumsum(unpack(d, np.int64, n)), np.cumsum(unpack(w, np.uint32, n), dtype=np.uint32)
            if c is None:
                seen.append((d, w))
            else:
                codes.append(unpack(c, np.uint64, n))
                docs.append(d)
                inside.append(w)
        if codes:
            codes, docs, inside = map(np.concatenate, (codes, docs, inside))
            order = np.argsort(codes)
            codes, docs, inside = codes[order], docs[order], inside[order]
            nodes = np.flatnonzero(np.diff(codes, prepend=codes[0] ^ np.uint64(1)))
            least = np.repeat(np.minimum.reduceat(docs, nodes), np.diff(np.append(nodes, len(codes))))
            seen.append((docs[docs > least], inside[docs > least]))
        docs, inside = (np.concatenate(x) for x in zip(*seen))
        to = docs % buckets
        order = np.lexsort((inside, docs, to))
        return pa.Table.from_batches([_rows(to[order], [(docs[order], True), (inside[order], True)], _MARKS)])

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _CUT.empty_table()
        found = [(np.cumsum(unpack(d, np.int64, n)), np.cumsum(unpack(w, np.uint32, n), dtype=np.uint32))
                 for n, d, w in zip(*(marks.column(x).to_pylist() for x in ("n", "docs", "words")))]
        docs, inside = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        order = np.argsort(docs, kind="stable")
        docs, inside = docs[order], inside[order].astype(np.int64)
        return pa.Table.from_batches([_without(piece, docs, inside, window) for piece in
                                      text_slices(texts.combine_chunks().to_batches())])

    marks = documents.select("place", "text").mapInArrow(plant, _BLOCK).groupBy("subtree").applyInArrow(harvest, _MARKS)
    texts = documents.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    return (texts.groupBy("bucket").cogroup(marks.groupBy("bucket"))
            .applyInArrow(cut, "doc_id long, n_words long, n_removed long, "
                               "repeats array<struct<start: int, end: int>>, kept string"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one holds, as a digest."""
    return remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "repeats")
