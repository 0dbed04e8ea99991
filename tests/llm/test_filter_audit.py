"""The filter audit against a plain run of every order of the filters, on rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from logtide.llm import filter_audit

TEXTS = [None, "", "short text", "#mark", "a b c " * 20, " ".join(f"w{i}" for i in range(60)), " ".join(f"W{i}" for i in range(60)),
         " ".join(f"w{i}|" for i in range(70)), "é É " * 60, "SHOUT " * 50]


def failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             re.search(r"[#$%&*|]", text), copy)
    return {name for name, fails in zip("ABCDE", tests) if fails}


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(TEXTS), draw.choice(["a", "b", "", None]), "x", 1) for i in range(200)] + [(None, TEXTS[5], "a", "x", 1)] * 2
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 250, 2)] + [(0, 1, 1), (None, 1, 1)]
    return (rows, spark.createDataFrame(rows, "doc_id long, text string, source string, part string, good int").repartition(3),
            labels, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_every_order_equals_a_plain_run(tables):
    rows, documents, labels, label_table = tables
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", 999), 999 if i is None else i)
    parts = {"a": [], "b": [], "": []}
    for i, text, source, *_ in rows:
        parts[source or ""].append((i, failed(text or "", i is not None and first[text or ""] < i)))
    want = {}
    for part, docs in parts.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                shares[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails for _, fails in docs) - len(gone), sum(fails == {name} for _, fails in docs),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(filter_audit.failure_masks(documents, label_table)).collect()}
    assert got == want


def test_empty_tables(tables):
    _, documents, _, labels = tables
    audit = lambda docs, marks: filter_audit.audit(filter_audit.failure_masks(docs, marks))
    assert audit(documents.limit(0), labels).count() == 0
    assert audit(documents, labels.limit(0)).where("good_lost + toxic_lost = 0").count() == 3 * 120 * 5


def test_neighbouring_orders_reach_all():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for swap in filter_audit.neighbouring_orders(n):
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.neighbouring_orders(n)) + 1 == max(1, len(list(permutations(range(n)))))
