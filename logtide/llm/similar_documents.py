"""Near-duplicate documents from sorted signatures, with the work kept in proportion to their number.

A forest of sorted orders finds the candidates. Each order sorts all different documents by eight minimum
hashes of their word shingles, so similar ones come to stand together. Neighbours that share at least
``PREFIX`` of the hashes form a region, and each document is compared with those next to it in its region,
by a short sketch. In a region of more than ``REACH`` documents that leaves those with longer common prefixes.
The documents that sketches connect make up a group, and whole shingle sets decide inside each group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm.components import components
from logtide.llm.storage import stored
from logtide.llm.words import Words, mix, text_slices
from logtide.plans.common import table

SHINGLE, PERCENT = 2, 80
#: A pair at 80 percent shares PREFIX hashes in none of ORDERS orders with a chance of 0.00007.
ORDERS, PREFIX, REACH = 24, 5, 500
#: Of the 64 half-byte hashes of a sketch, such a pair shares fewer than LIKELY with a chance of 0.00002.
LIKELY = 38
#: What one task compares at a time: the shingles of its documents, and OWN more for each document.
LOAD, OWN, PIVOTS = 1 << 20, 1024, 32
#: Rows without a doc_id take numbers from here.
_UNNAMED = 1 << 62


def _shingles(words, size):
    """Row and hash of every different shingle; a text with fewer words than one has all its words as one."""
    at, codes = words.windows(size)
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    row = np.concatenate((words.row[at], few))
    codes = np.concatenate((codes, words.sequence.stretch(words.first[few], words.first[few + 1])))
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(codes, prepend=np.uint64(0)) != 0)
    return row[new], codes[new]


def _words(piece):
    return Words(pc.ascii_lower(piece.column("text")))


def _signed(batches, size):
    """Per document: its place, the size and two hashes of its shingle set, one sort key per order, and a sketch."""
    factors = mix(np.arange(1, 8 * ORDERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for piece in text_slices(batches, limit=1 << 20):
        row, codes = _shingles(_words(piece), size)
        opens = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.zeros((len(factors), piece.num_rows), np.uint8)
        sizes, copies = np.bincount(row, minlength=piece.num_rows), np.zeros((2, piece.num_rows), np.uint64)
        if len(opens):
            short, held = (codes >> np.uint64(32)).astype(np.uint32), row[opens]
            for i, factor in enumerate(factors):
                least[i, held] = np.minimum.reduceat(short * factor, opens) * np.uint32(0x9E3779B1) >> np.uint32(24)
            for i in range(2):
                copies[i, held] = np.add.reduceat(mix(codes + np.uint64(i)), opens)
        keys = np.ascontiguousarray(least.T).reshape(-1, ORDERS, 8).view(">i8").astype(np.int64)
        sketch = np.ascontiguousarray((least[::3] & 15).T)
        sketch = sketch[:, ::2] << 4 | sketch[:, 1::2]
        yield pa.record_batch([
            piece.column("doc_id"), piece.column("place"), pa.array(sizes, pa.int64()), *map(pa.array, copies.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(piece.num_rows + 1) * ORDERS, pa.int32()), pa.array(keys.ravel())),
            pa.array([x.tobytes() for x in sketch], pa.binary())],
            ["doc_id", "place", "n_shingles", "copy_a", "copy_b", "keys", "sketch"])


def _merge(root, one, two):
    """Joins the classes of each pair; ``root`` holds the smallest member of each entry's class."""
    while True:
        a, b = root[one], root[two]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _neighbours(batches):
    """Links between documents that stand close in one sorted order and look similar, enough to connect them."""
    region, ids, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 64), np.uint8)
    for batch in batches:
        tree, key, new = (batch.column(c).to_numpy() for c in ("tree", "key", "place"))
        packed = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, 32)
        region = np.concatenate((region, (key >> 8 * (8 - PREFIX)) * ORDERS + tree))
        ids = np.concatenate((ids, new))
        sketches = np.concatenate((sketches, np.concatenate((packed >> 4, packed & 15), axis=1)))
        cuts = np.append(np.flatnonzero(np.diff(region)) + 1, len(region))
        end = np.repeat(cuts, np.diff(cuts, prepend=0))
        root, at, found = np.arange(len(region)), np.arange(len(region)), []
        for away in range(1, REACH + 1):
            at = at[at + away < end[at]]
            if not len(at):
                break
            apart = at[root[at] != root[at + away]]
            near = apart[(sketches[apart] == sketches[apart + away]).sum(1) >= LIKELY]
            if len(near):
                found.append((ids[near], ids[near + away]))
                root = _merge(root, near, near + away)
        if found:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])
        # The last region may go on in the next batch.
        keep = max(cuts[-2] if len(cuts) > 1 else 0, len(region) - REACH)
        region, ids, sketches = region[keep:], ids[keep:], sketches[keep:]


def _linked(row, codes, count, percent, side):
    """The class of each of ``count`` documents, from the entries of their sets; pairs on one side don't link."""
    sizes = np.bincount(row, minlength=count)
    column = np.unique(codes, return_inverse=True)[1]
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, step = np.zeros((count, count), np.float32), max(64, (1 << 22) // count)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, (start, start + step))
        held = np.zeros((count, step), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if side is not None:
        near &= side[:, None] != side[None, :]
    return _merge(np.arange(count), *np.nonzero(np.triu(near, 1)))


def _compared(members, texts, size, percent):
    """Links that connect the similar documents of each block; ``members`` has ``place``, ``block``, ``root``, ``side``."""
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("root", "ascending"), ("place", "ascending")]).combine_chunks()
        roots, places, sides = (block.column(c).to_numpy() for c in ("root", "place", "side"))
        rows, codes, before = [], [], 0
        for piece in text_slices(block.select(["text"]).to_batches()):
            row, code = _shingles(_words(piece), size)
            rows.append(row + before)
            codes.append(code)
            before += piece.num_rows
        rows, codes, found = np.concatenate(rows), np.concatenate(codes), []
        cuts = np.append(np.flatnonzero(np.diff(roots, prepend=roots[0] - 1)), len(roots))
        for a, b in zip(cuts[:-1], cuts[1:]):
            low, high = np.searchsorted(rows, (a, b))
            side = sides[a:b] if sides[a] >= 0 else None
            least = _linked(rows[low:high] - a, codes[low:high], b - a, percent, side)
            more = least != np.arange(b - a)
            found.append((places[a:b][more], places[a:b][least[more]]))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a, "b": b})

    return members.join(texts, "place").groupBy("block").applyInArrow(compare, "a long, b long")


def _confirmed(groups, texts, size, percent):
    """Links confirmed on whole shingle sets, enough to connect what is connected.

    ``groups`` has ``place``, ``root`` and ``load``. Small groups share tasks. A large one is cut into parts, each
    compared with itself and with a few documents that all parts get, which connects what is mostly alike. Only
    documents left outside the group's largest class are then compared with all others.
    """
    loads = groups.groupBy("root").agg(F.sum("load").alias("total"), F.count("*").alias("n"))
    whole = loads.agg(F.sum("total")).first()[0] or 0
    cut = (groups.join(loads, "root").withColumn("parts", F.ceil(F.col("total") / LOAD).cast("int"))
           .withColumn("part", F.pmod(F.xxhash64("place"), F.col("parts")).cast("int")))
    small = F.struct(F.pmod(F.xxhash64("root"), F.lit(1 + whole // LOAD)).alias("a"), F.lit(-1).alias("b"), F.lit(-1).alias("c"))
    block = lambda one, two: F.struct(F.col("root").alias("a"), F.col(one).alias("b"), F.col(two).alias("c"))
    pivot = F.pmod(F.xxhash64("place", F.lit(1)), F.col("n")) < PIVOTS
    parts = F.when((F.col("parts") > 1) & pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = (cut.withColumn("part", F.explode(parts))
             .select("place", "root", F.lit(-1).alias("side"), F.when(F.col("parts") == 1, small).otherwise(block("part", "part")).alias("block")))
    links = stored(_compared(first, texts, size, percent), "confirmed")
    large = cut.where("parts > 1")
    if large.isEmpty():
        return links
    found = components(links).select(F.col("id").alias("place"), F.col("root").alias("class"))
    large = stored(large.join(found, "place", "left").withColumn("class", F.coalesce("class", "place")), "large")
    main = (large.groupBy("root", "class").agg(F.count("*").alias("n"))
            .groupBy("root").agg(F.max_by("class", F.struct("n", "class")).alias("main")))
    loose = large.join(main, "root").withColumn("loose", F.col("class") != F.col("main"))
    bins = (loose.where("loose").groupBy("root").agg(F.ceil(F.sum("load") / LOAD).cast("int").alias("bins")))
    loose = loose.join(bins, "root").withColumn("bin", F.pmod(F.xxhash64("place"), F.col("bins")).cast("int"))
    against = loose.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
    second = (loose.where("loose").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("place", "root", F.lit(1).alias("side"), block("bin", "part").alias("block"))
              .union(against.select("place", "root", F.lit(0).alias("side"), block("bin", "part").alias("block"))))
    return links.union(stored(_compared(second, texts, size, percent), "confirmed"))


def similar_documents(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    A document's set holds its different runs of ``shingle`` words, A to Z in lower case; a text with fewer words
    has all of them as one run. Two documents are linked if their sets share at least ``percent`` percent of
    their union. ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that document.

    A text without words, or a null one, has an empty set and no links. Rows without a ``doc_id`` are compared too:
    their component is null if it holds no row with one, and equal texts among them count as one document. Rows that
    repeat a ``doc_id`` are kept or not by their own text; their links are judged on the shingles of all. The
    signatures are chosen for 80 percent; at a lower ``percent`` more pairs would be missed.
    """
    unnamed = F.lit(_UNNAMED) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    texts = documents.select("doc_id", F.coalesce("doc_id", unnamed).alias("place"), "text")
    signed = stored(texts.mapInArrow(
        lambda batches: _signed(batches, shingle),
        "doc_id long, place long, n_shingles long, copy_a long, copy_b long, keys array<long>, sketch binary"), "signatures")
    copies = ["copy_a", "copy_b"]
    firsts = signed.where("n_shingles > 0").groupBy(copies).agg(F.min("place").alias("place"))
    nodes = stored(signed.join(firsts, [*copies, "place"]).dropDuplicates([*copies, "place"])
                   .select("place", "n_shingles", "keys", "sketch"), "different")
    orders = nodes.select(F.posexplode("keys").alias("tree", "key"), "place", "sketch")
    close = (orders.repartitionByRange("tree", "key", "place").sortWithinPartitions("tree", "key", "place")
             .mapInArrow(_neighbours, "a long, b long"))
    near = components(close)
    groups = (near.union(near.select("root", "root").distinct()).withColumnRenamed("id", "place")
              .join(nodes.select("place", (F.col("n_shingles") + OWN).alias("load")), "place"))
    groups = stored(groups, "groups")
    # All texts are shuffled once, whatever the sizes; from here on only those of the groups are read. Rows
    # that repeat both place and text count once.
    held = (texts.select("place", "text").hint("merge").join(groups.select("place"), "place")
            .groupBy("place", F.xxhash64("text")).agg(F.first("text").alias("text")).select("place", "text"))
    linked = components(_confirmed(groups, stored(held, "texts"), shingle, percent))
    roots = (firsts.join(linked.withColumnRenamed("id", "place"), "place", "left")
             .select(*copies, F.coalesce("root", "place").alias("root")))
    root = F.coalesce("root", "place")
    return signed.join(roots, copies, "left").select(
        "doc_id", "n_shingles", F.when(root < _UNNAMED, root).alias("component_id"), (root == F.col("place")).alias("kept"))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and whether it is the one to keep."""
    return similar_documents(table(spark, tables_dir, "documents"))
