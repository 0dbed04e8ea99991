"""Language identification by cross-parsing.

Sample text of each language becomes a suffix automaton, which follows any
substring of the sample. Whatever lies between letters counts as one gap. A text is cut greedily into the longest phrases the
automaton knows; the language that needs the fewest phrases per character wins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtide.llm.words import Words, text_slices
from logtide.plans.common import table

DOCUMENTS, CHARS, SEGMENT = 60, 400, 256
#: Letters have codes from GAP + 1 on. If there are more than SYMBOLS, all but the FREQUENT ones take three codes each.
GAP, SYMBOLS, FREQUENT = 1, 62, 40
_END = np.uint32(1 << 31)


def suffix_automaton(symbols):
    """Transitions of the smallest automaton that accepts every substring: one dict per state."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        to = step[at][symbol]
        if length[to] == length[at] + 1:
            link[new] = to
            continue
        copy = len(step)
        step.append(dict(step[to]))
        length.append(length[at] + 1)
        link.append(link[to])
        while at >= 0 and step[at].get(symbol) == to:
            step[at][symbol] = copy
            at = link[at]
        link[to] = link[new] = copy
    return step


class CrossParser:
    """Counts the phrases that texts need in each language.

    Every automaton is a table of next states by (state, code). Where a phrase
    can't go on, the entry holds the state that starts the next one, with a mark.
    """

    def __init__(self, samples):
        self.languages = sorted(samples)
        seen = {}
        for text in samples.values():
            for c in text.lower():
                seen[c] = seen.get(c, 0) + c.isalpha()
        letters = sorted((c for c in seen if seen[c]), key=lambda c: (-seen[c], c))
        self.width = min(len(letters), SYMBOLS) + GAP + 1
        code = {c: codes for c, codes in zip(letters, self._codes(len(letters)))}
        # One row of codes for every code point; letters that no sample holds have code 0, which ends any phrase.
        self.code = np.zeros((0x110000, 3), np.uint8)
        self.size = np.ones(0x110000, np.uint8)
        for i in range(0x110000):
            if not chr(i).isalpha():
                self.code[i, 0] = GAP
            elif codes := code.get(chr(i).lower()):
                self.code[i, :len(codes)], self.size[i] = codes, len(codes)
        tables, self.roots, size = [], [], 0
        for name in self.languages:
            points = np.frombuffer(samples[name].encode("utf-32-le"), np.uint32)
            steps = suffix_automaton(self.encode(points, np.array([0, len(points)]))[0].tolist())
            own = np.zeros((len(steps), self.width), np.uint32)
            for c in range(1, self.width):
                own[:, c] = steps[0].get(c, 0)
            own = (own + np.uint32(size)) * np.uint32(self.width) | _END
            for state, onward in enumerate(steps):
                for c, to in onward.items():
                    if c:
                        own[state, c] = (to + size) * self.width
            self.roots.append(size * self.width)
            size += len(steps)
            tables.append(own)
        self.next = np.concatenate(tables).ravel()

    @staticmethod
    def _codes(count):
        """The codes of ``count`` letters, the most frequent first."""
        first = GAP + 1
        if count <= SYMBOLS:
            return [(first + i,) for i in range(count)]
        rare = range(count - FREQUENT)
        return [(first + i,) for i in range(FREQUENT)] + [
            (first + FREQUENT + i // SYMBOLS ** 2, first + i // SYMBOLS % SYMBOLS, first + i % SYMBOLS) for i in rare]

    def encode(self, points, offsets):
        """Letter codes of the texts that lie end to end in ``points``, each gap once, and their new offsets."""
        codes = self.code[points, 0]
        stay = codes != GAP
        stay[1:] |= codes[:-1] != GAP
        sizes = self.size[points] * stay
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[offsets]
        if self.width < GAP + 1 + SYMBOLS or sizes.max(initial=0) < 2:
            return codes[stay], offsets
        return self.code[points][np.arange(3) < sizes[:, None]], offsets

    def phrases(self, codes, offsets):
        """Phrases per language (rows) and text (columns); texts are cut into segments parsed side by side."""
        lengths = np.diff(offsets)
        pieces = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(lengths)), pieces)
        start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
        left = np.minimum(offsets[text + 1] - start, SEGMENT)
        order = np.argsort(-left, kind="stable")
        text, start, left = text[order], start[order], left[order]
        state = np.repeat(np.array(self.roots, np.uint32)[:, None], len(text), 1)
        found = np.zeros(state.shape, np.int64)
        for i in range(left[0] if len(left) else 0):
            n = np.searchsorted(-left, -i, side="left")
            onward = self.next[state[:, :n] + codes[start[:n] + i]]
            found[:, :n] += onward >> np.uint32(31)
            state[:, :n] = onward & ~_END
        return np.array([np.bincount(text, row, len(lengths)) for row in found])


def _samples(documents, documents_each, chars):
    """Sample text by language: a stretch from anywhere in each of the documents with the smallest id hashes."""
    known = documents.where("lang is not null and text is not null and doc_id is not null").withColumn(
        "draw", F.xxhash64("doc_id"))
    # One row per language: there are as many automata later.
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return {}
    reach = F.create_map(*(F.lit(x) for row in counts for x in (
        row.lang, -2.0 ** 63 + 2.0 ** 64 * min(1.0, 4 * documents_each / row["count"]))))
    start = 1 + F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.length("text") - chars + 1))
    near = known.where(F.col("draw") <= F.try_element_at(reach, "lang")).select(
        "lang", "draw", F.substring("text", start, F.lit(chars)).alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = near.withColumn("rank", first).where(F.col("rank") <= documents_each).orderBy("lang", "rank").collect()
    samples = {}
    for row in rows:
        samples[row.lang] = samples.get(row.lang, "") + row.text + "\n"
    return samples


def identify(documents: DataFrame, learn: DataFrame, documents_each: int = DOCUMENTS, chars: int = CHARS) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, by its whole text.

    ``learn`` holds the rows (``doc_id``, ``text``, ``lang``) to learn from, of which a bounded
    sample is used: ``chars`` characters in a row from ``documents_each`` documents per language.
    ``score`` compares the two best languages: 0.5 for a tie, towards 1 the
    fewer phrases the winner needs. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing could be learnt. Ties
    go to the language first by name.
    """
    samples = _samples(learn, documents_each, chars)
    parser = documents.sparkSession.sparkContext.broadcast(CrossParser(samples) if samples else None)

    def predict(batches):
        letter = np.array([chr(i).isalpha() for i in range(0x110000)])
        cross = parser.value
        names = np.array([*(cross.languages if cross else []), "und"], object)
        for piece in text_slices(batches):
            words = Words(piece.column("text"))
            points = np.frombuffer(words.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            offsets = np.concatenate(([0], np.cumsum(words.per_row((words.data & 0xC0) != 0x80))))
            letters = np.concatenate(([0], np.cumsum(letter[points])))[offsets]
            best, score = np.full(words.rows, len(names) - 1), np.zeros(words.rows)
            some = np.diff(letters) > 0
            if cross:
                counts = cross.phrases(*cross.encode(points, offsets)) + 1.0
                winner = counts.argmin(0)
                ranked = np.sort(counts, 0)
                best[some] = winner[some]
                score[some] = (ranked[1] / (ranked[0] + ranked[1]) if len(ranked) > 1 else np.ones(words.rows))[some]
            yield pa.record_batch([piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of them."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify(documents, documents.where(~held_out).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
