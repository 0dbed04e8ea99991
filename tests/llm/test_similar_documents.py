"""Groups of near copies against all pairs, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from logtide.llm import similar_documents as similar

SCHEMA = "doc_id long, text string, root string, place long, keys string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    """Size, component and verdict of each document, by comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def found(spark, rows):
    frame = spark.createDataFrame([(i, text, "x", 0, "y") for i, text in rows], SCHEMA).repartition(3)
    return sorted((r.doc_id, (r.n_shingles, r.component_id, r.kept)) for r in similar.similar_documents(frame).collect())


def edited(draw, words, changes):
    words = list(words)
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    base = [[f"w{draw.randrange(300)}" for _ in range(60)] for _ in range(4)]
    texts = [edited(draw, words, changes) for words in base for changes in (0, 0, 1, 2, 3, 4, 5, 9, 20)]
    texts += [None, "", " \t\n", "One", "one", "two", "a b c d e f", "A b c d e  f", "a b c d e", "é É", "é é", " ".join(f"x{i}" for i in range(50000))]
    return list(enumerate(texts))


def test_components_equal_all_pairs(spark, rows):
    assert dict(found(spark, rows)) == expected(rows)


@pytest.mark.parametrize("pivots", [32, 0])
def test_large_groups_are_cut_into_parts(spark, monkeypatch, pivots):
    # One text with up to nine changes: some copies are linked to few others only.
    draw = random.Random(2)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, edited(draw, base, draw.randrange(10))) for i in range(150)]
    monkeypatch.setattr(similar, "LOAD", 20_000)
    monkeypatch.setattr(similar, "PIVOTS", pivots)
    assert dict(found(spark, rows)) == expected(rows)


def test_rows_without_or_with_repeated_ids(spark):
    text, other = " ".join("abcdefghij"), " ".join("klmnopqrst")
    frame = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text), (7, None)], "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in similar.similar_documents(frame).collect())
    assert got == {(3, 9, 3, True): 2, (5, 9, 3, False): 1, (None, 9, 3, False): 1, (7, 0, 7, True): 1}
    alone = found(spark, [(None, other)])
    assert alone == [(None, (9, None, True))] and found(spark, []) == []
