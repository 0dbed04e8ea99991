"""Counts that describe a document's text, in one pass over all texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.storage import stored
from logtide.llm.words import Words, mix, text_slices

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks", "n_distinct"]
REPEAT = 5


def _repeats(row, hashes):
    """Which entries have an equal one in their row, and which have an equal one before them."""
    keys = mix(hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_equal, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    any_equal[order[1:]] = earlier[order[1:]] = same
    any_equal[order[:-1]] |= same
    return any_equal, earlier


def _counts(words):
    data, n = words.data, words.rows
    per_row, count = words.per_row, lambda row: np.bincount(row, minlength=n)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[words.offsets] = True
    breaks[1:][data == 10] = True
    line_start = np.flatnonzero(breaks[:-1])
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10)) if len(line_start) else line_end
    held = np.searchsorted(words.starts, line_end) > np.searchsorted(words.starts, line_start)
    line_start, line_end = line_start[held], line_end[held]
    line_row = np.searchsorted(words.offsets, line_start, side="right") - 1
    at, hashes = words.windows(REPEAT)
    twice = _repeats(words.row[at], hashes)[0]
    letters = (data | 32) - np.uint8(97) < 26
    digits = data - np.uint8(48) < 10
    return {
        "n_words": words.counts,
        "word_chars": per_row(words.solid & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))),
        "n_dup_lines": count(line_row[_repeats(line_row, words.bytes.stretch(line_start, line_end))[1]]),
        "n_repeat_words": count(words.row[words.covered(at[twice], REPEAT)]),
        "n_lines": count(line_row),
        "n_upper": per_row(data - np.uint8(65) < 26),
        "n_digits": per_row(digits),
        "n_marks": per_row(words.solid & (data < 128) & ~letters & ~digits),
        "n_distinct": words.counts - count(words.row[_repeats(words.row, words.hashes)[1]]),
    }


def document_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and the counts named in ``COUNTS``, stored.

    A null text counts as empty: all its counts are zero. The table holds no text,
    so whatever reads it afterwards is cheap.

    ``n_words`` words; ``word_chars`` code points in them; ``n_symbols`` characters of
    ``SYMBOLS``; ``n_lines`` lines that hold a word; ``n_dup_lines`` those equal to an
    earlier line; ``n_repeat_words`` words inside runs of five words that occur
    twice or more in the text; ``n_upper`` and ``n_digits`` ASCII capitals and digits;
    ``n_marks`` other ASCII characters in words; ``n_distinct`` different words.
    """
    def count(batches):
        for piece in text_slices(batches):
            counts = _counts(Words(piece.column("text")))
            yield pa.record_batch([piece.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                                  ["doc_id", *COUNTS])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)])
    return stored(documents.select("doc_id", "text").mapInArrow(count, schema), "statistics")


def ratios(table: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The counts of each row as sizes and shares that compare across lengths, one column each."""
    x = {c: table.column(c).to_numpy().astype(float) for c in COUNTS}
    words, chars, lines = (np.maximum(1, x[c]) for c in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(x["n_words"]), x["word_chars"] / words, np.minimum(x["n_symbols"] / words, 5),
        x["n_dup_lines"] / lines, x["n_repeat_words"] / words, x["n_upper"] / chars, x["n_digits"] / chars,
        np.minimum(x["n_marks"] / words, 5), np.log1p(words / lines), x["n_distinct"] / words])
