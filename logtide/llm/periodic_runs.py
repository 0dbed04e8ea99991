"""Passages in which a document repeats the same few words over and over.

A run is a longest stretch of words in which each word equals the one a fixed number of
places, the period, before it. Two equal words that far apart on a grid whose steps grow
with the period lie inside every long run of that period; how far they go on being
equal to both sides tells where it starts and ends. Those lengths come from an index over
few suffixes: positions are sampled by a difference cover, so any two positions reach sampled
ones after the same few words, and sorted samples answer the rest with a range minimum.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtide.llm.words import Hasher, Words, mix, text_slices

#: Every difference modulo CYCLE is the difference of two members of COVER.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)
SHORTEST, REPEATS, PAIRS = 6, 4, 1 << 20
_SHIFTS = np.array([[next(s for s in range(CYCLE) if (i + s) % CYCLE in COVER and (i + gap + s) % CYCLE in COVER)
                     for gap in range(CYCLE)] for i in range(CYCLE)])


class CommonPrefixes:
    """Answers how many symbols two suffixes of ``text`` have in common."""

    def __init__(self, text: np.ndarray):
        self.text = np.concatenate((text, np.arange(-2 * CYCLE, 0)))
        size = len(self.text)
        sampled = np.flatnonzero(np.isin(np.arange(size - CYCLE + 1) % CYCLE, COVER))
        # Blocks of CYCLE symbols are named by their hashes; names of twice as many blocks follow until all differ.
        blocks = Hasher(mix(self.text.astype(np.uint64))).stretch(sampled, sampled + CYCLE)
        names = np.unique(blocks, return_inverse=True)[1]
        place = np.full(size + 1, len(sampled))
        place[sampled] = np.arange(len(sampled))
        follow = np.append(place[np.minimum(sampled + CYCLE, size)], len(sampled))
        levels = [names]
        while names.max(initial=-1) + 1 < len(sampled):
            names = self._names(names, np.append(names, -1)[follow[:-1]])
            follow = follow[follow]
            levels.append(names)
        order = np.argsort(names)
        self.rank = np.zeros(size + 1, np.int64)
        self.rank[sampled[order]] = np.arange(len(sampled))
        self.least = [self._shared_blocks(levels, order, place, sampled)]
        while 2 ** len(self.least) <= len(self.least[0]):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _names(first, second):
        """Numbers from 0 that order pairs by their first and then their second value."""
        order = np.lexsort((second, first))
        new = (np.diff(first[order], prepend=first[order[:1]]) != 0) | (np.diff(second[order], prepend=second[order[:1]]) != 0)
        names = np.empty(len(first), np.int64)
        names[order] = np.cumsum(new)
        return names

    @staticmethod
    def _shared_blocks(levels, order, place, sampled):
        """How many whole blocks each sorted sample shares with the one before it."""
        one, two = order[:-1].copy(), order[1:].copy()
        blocks = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            names = np.append(levels[level], -1)
            same = (names[one] == names[two]) & (one < len(sampled)) & (two < len(sampled))
            blocks[same] += 1 << level
            step = CYCLE << level
            for side in (one, two):
                side[same] = place[np.minimum(sampled[side[same]] + step, len(place) - 1)]
        return blocks

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The common length at each pair of different positions."""
        shift = _SHIFTS[one % CYCLE, (two - one) % CYCLE]
        length, open_ = self._compared(one, two, shift)
        a, b = one[open_] + shift[open_], two[open_] + shift[open_]
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = level == k
            blocks[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - 2 ** int(k)])
        whole = blocks * CYCLE
        length[open_] += whole + self._compared(a + whole, b + whole, np.full(len(a), CYCLE))[0]
        return length

    def _compared(self, one, two, limit):
        """Equal symbols of each pair up to its limit, and the pairs that reach it."""
        length, left = np.zeros(len(one), np.int64), np.arange(len(one))
        while True:
            left = left[length[left] < limit[left]]
            left = left[self.text[one[left] + length[left]] == self.text[two[left] + length[left]]]
            if not len(left):
                return length, np.flatnonzero(length == limit)
            length[left] += 1


def _grid(text, longest):
    """Blocks of (position, period) with equal words at the position and a period later.

    The positions of a period are (REPEATS - 1) periods apart, so every run holds one.
    """
    held, found = 0, []
    for period in range(1, longest // REPEATS + 1):
        at = np.arange(0, len(text) - period, (REPEATS - 1) * period)
        at = at[text[at] == text[at + period]]
        found.append((at, np.full(len(at), period)))
        held += len(at)
        if held >= PAIRS:
            yield map(np.concatenate, zip(*found))
            held, found = 0, []
    if held:
        yield map(np.concatenate, zip(*found))


def find_runs(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least SHORTEST symbols and REPEATS periods, by start and period.

    ``text`` holds numbers from 0; no run is longer than ``longest``.
    """
    found, ahead, back = [np.zeros((3, 0), np.int64)], None, None
    for at, period in _grid(text, longest):
        if ahead is None:
            ahead, back = CommonPrefixes(text), CommonPrefixes(text[::-1])
        end = at + period + ahead(at, at + period)
        start = at + 1 - back(len(text) - 1 - at, len(text) - 1 - at - period)
        long = end - start >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.unique([start[long], end[long], period[long]], axis=1))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # A stretch also has the multiples of its smallest period.
    least = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUNS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                   ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                   ("collapsed", pa.string())])


def _collapsed(piece):
    words = Words(piece.column("text"))
    count = len(words.starts)
    # A symbol of its own after each document keeps runs inside documents.
    place = np.arange(count) + words.row
    text = np.empty(count + words.rows, np.int64)
    text[place] = np.unique(words.hashes, return_inverse=True)[1]
    text[words.first[1:] + np.arange(words.rows)] = count + np.arange(words.rows)
    start, end, period = find_runs(text, int(words.counts.max(initial=0)))
    row = np.searchsorted(words.first + np.arange(words.rows + 1), start, side="right") - 1
    steps = np.zeros(len(text) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, end, -1)
    stay = np.cumsum(steps)[place] == 0
    texts = []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        own = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
        texts.append(b" ".join(own if stay[a:b].all() else [w for w, s in zip(own, stay[a:b].tolist()) if s]))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[row] - row, end - start, period)],
                                      ["start", "length", "period"])
    return pa.record_batch([
        piece.column("doc_id"), pa.array(words.counts, pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(words.rows + 1)), pa.int32()), runs),
        pa.array(texts, pa.binary()).cast(pa.string())], schema=_RUNS)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Finds the runs of every document and cuts them down to one period.

    Returns a row per row: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and
    ``period`` in words, by start and period) and ``collapsed`` (the words left, joined by one space).
    A run has at least six words and four periods, its period is the smallest it has, and no
    word beside it continues it. Of each run the words after its first period are dropped.

    A null text has no words. Rows are judged one by one, whatever their ``doc_id``; other columns
    are ignored. Memory follows the longest text.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: (_collapsed(piece) for piece in text_slices(batches, limit=1 << 20)),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: its number of runs, the run with most periods, and digests of runs and text.

    Of runs with equally many periods the first counts. ``start``, ``length``, ``period`` and ``exponent_milli``
    (thousandths of a period) are null without a run.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start: long, length: long, period: long>),
        (best, run) -> if(best is null or cast(run.length as decimal(19)) * best.period > cast(best.length as decimal(19)) * run.period,
                          run, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return (collapsed.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
