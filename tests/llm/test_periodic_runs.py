"""Periodic runs against a comparison of all words, on texts made up for the tests."""

import random

import numpy as np

from logtide.llm.periodic_runs import CommonPrefixes, collapse_runs, find_runs, run_digests


def expected(words):
    """(start, length, period) of every run of six words and four periods or more."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - at >= max(6, 4 * period):
                    runs.setdefault((at, i + period - at), period)
                at = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def repetitive(draw):
    words = [draw.randrange(draw.choice((1, 2, 3, 40))) for _ in range(draw.randrange(120))]
    if words and draw.random() < 0.5:
        start = draw.randrange(len(words))
        period = 1 + (len(words) - start) // draw.randrange(3, 11)
        words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
    return words


def test_common_prefixes_equal_plain_comparison():
    draw = random.Random(1)
    for _ in range(100):
        text = repetitive(draw) + repetitive(draw) + [99]
        one, two = np.array([draw.sample(range(len(text)), 2) for _ in range(30)]).T if len(text) > 1 else np.zeros((2, 0), int)
        for a, b, length in zip(one, two, CommonPrefixes(np.array(text))(one, two)):
            assert text[a:a + length] == text[b:b + length]
            assert max(a, b) + length == len(text) or text[a + length] != text[b + length]


def test_runs_equal_plain_comparison():
    draw = random.Random(2)
    for _ in range(500):
        words = repetitive(draw)
        start, end, period = find_runs(np.array(words, np.int64), len(words))
        assert list(zip(start, end - start, period)) == expected(words)


def test_documents_are_collapsed(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "x " + "a b\t" * 4 + "a y", "é É " * 9, "w " * 100_000]
    texts += [" ".join(f"w{w}" for w in repetitive(draw)) for _ in range(200)]
    rows = [(i, text, "x", 0) for i, text in enumerate(texts)] + [(None, "b " * 7, None, None), (5, "a " * 6, "x", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, period long").repartition(3)
    got = collapse_runs(frame).collect()
    assert len(got) == len(rows)
    for row in got:
        words = ("b " * 7 if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = [(0, len(words), 1)] if len(words) == 100_000 else expected(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(collapse_runs(frame)).collect()}
    assert best[0] == (0, None, None, None, None) and best[6] == (1, 1, 9, 2, 4500) and best[None] == (1, 0, 7, 1, 7000)
    assert collapse_runs(frame.limit(0)).count() == 0
