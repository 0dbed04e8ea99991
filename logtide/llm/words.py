"""Word positions and hashes of whole text columns.

A word is a maximal run of bytes other than space and U+0009 to U+000D. All
functions work on an Arrow string column at once, with NumPy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x):
    """Spreads 64-bit values so that every bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(base, n):
    if len(_powers[base]) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


class Hasher:
    """Hashes of any stretch of a sequence, from running sums of its weighted values."""

    def __init__(self, values):
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * _power(_BASE, self.size), out=self.sums[1:])

    def stretch(self, starts, ends):
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, self.size + 1)[starts])


class Words:
    """The words of a string column: byte ranges, hashes and the row each belongs to."""

    def __init__(self, texts):
        texts = pc.fill_null(texts, "")
        self.rows = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + self.rows + 1]
        self.offsets = (offsets - offsets[0]).astype(np.int64)
        buffer = texts.buffers()[2]
        raw = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
        self.data = raw[offsets[0]:offsets[-1]]
        solid = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        full = np.flatnonzero(np.diff(self.offsets))
        first, last = self.offsets[full], self.offsets[full + 1] - 1
        opens[first] = solid[first]
        closes[last] = solid[last]
        self.solid = solid
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(self.rows), self.counts)
        self.bytes = Hasher(_BYTE[self.data])
        self.hashes = self.bytes.stretch(self.starts, self.ends)
        self.sequence = Hasher(self.hashes)

    def windows(self, size):
        """First word and hash of every run of ``size`` words inside one row."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[at + size <= self.first[self.row[at] + 1]]
        return at, self.sequence.stretch(at, at + size)

    def covered(self, at, size):
        """True for each word inside one of the runs of ``size`` words that start at ``at``."""
        steps = np.zeros(len(self.starts) + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + size, -1)
        return np.cumsum(steps[:-1]) > 0

    def per_row(self, flags):
        """How many of the bytes flagged lie in each row."""
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_slices(batches, column="text", limit=2 << 20):
    """Cuts record batches into pieces of about ``limit`` bytes of text, a row at least.

    Bounds what the array arithmetic holds at a time, whatever the batch size.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def pack(values):
    """Compresses an integer array by byte planes, so constant high bytes cost nothing."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed, dtype, count):
    size = np.dtype(dtype).itemsize
    planes = pa.decompress(packed, count * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, count).T).view(dtype).ravel()
