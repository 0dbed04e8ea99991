"""Corpus operators on scripts, short items and rows whose ids say nothing. All texts are made up."""

import random
from itertools import combinations

import numpy as np
import pytest

from logtide.llm import decontamination, jaccard_join, language_id, quality_rules

SCRIPTS = {
    "ja": "これはとても良い本です。私は毎日学校へ行きます。今日の天気は晴れで、明日は雨が降るでしょう。図書館で新しい本を借りました。",
    "ko": "이것은 매우 좋은 책입니다. 나는 매일 학교에 갑니다. 오늘 날씨는 맑고 내일은 비가 올 것입니다. 도서관에서 새 책을 빌렸습니다.",
    "zh": "这是一本非常好的书。我每天都去学校。今天天气晴朗，明天可能会下雨。我在图书馆借了一本新书，晚上回家慢慢读。",
    "en": "This is a very good book. I go to school every day. The weather is fine today and it may rain tomorrow. I took a new book home.",
    "got": "𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂 𐌸𐌿 𐌹𐌽 𐌷𐌹𐌼𐌹𐌽𐌰𐌼 𐍅𐌴𐌹𐌷𐌽𐌰𐌹 𐌽𐌰𐌼𐍉 𐌸𐌴𐌹𐌽",
}


def test_languages_of_many_scripts(spark):
    learn = spark.createDataFrame([(i, text * 3, lang) for i, (lang, text) in enumerate(SCRIPTS.items())],
                                  "doc_id long, text string, lang string")
    parts = [(lang, text[at:at + 12]) for lang, text in SCRIPTS.items() for at in range(0, len(text) - 12, 6)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(parts)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, learn).collect()}
    assert sum(found[i] == lang for i, (lang, _) in enumerate(parts)) >= 0.97 * len(parts)


def test_phrases_equal_longest_matches():
    draw = random.Random(1)
    # Few letters, and more than have a code of their own.
    for letters in ("abc ", "ab " + "".join(chr(0x4E00 + i) for i in range(70))):
        samples = {lang: "".join(draw.choices(letters, k=300)) for lang in "xy"}
        parser = language_id.CrossParser(samples)
        text = "".join(draw.choices(letters, k=100)).strip()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes, offsets = parser.encode(points, np.array([0, len(points)]))
        counts = parser.phrases(codes, offsets)[:, 0]
        for lang, count in zip("xy", counts):
            every = np.frombuffer(samples[lang].encode("utf-32-le"), np.uint32)
            known = bytes(parser.encode(every, np.array([0, len(every)]))[0])
            phrase, ends = b"", 0
            for code in codes:
                onward = phrase + bytes([code])
                # A code that the sample lacks ends a phrase and starts none.
                ends += onward not in known
                phrase = onward if onward in known else bytes([code]) if bytes([code]) in known else b""
            assert count == ends


@pytest.mark.parametrize("size", [8, 9, 10, 11, 12])
def test_short_items_leak_with_the_changes_allowed(spark, size):
    words = [f"w{i}" for i in range(size)]
    pairs = list(combinations(range(size), 2))
    texts = [words, *([("other" if i in pair else w) for i, w in enumerate(words)] for pair in pairs)]
    docs = spark.createDataFrame([(i, " ".join(["before", *text, "after"])) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "w0 w1 w2 w3 w4 w5 w6")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()}
    assert found == {(i, 1) for i in range(len(texts) if size >= 10 else 1)}


def test_rows_are_judged_by_their_own_text(spark):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(50))
    good, bad = [prose() for _ in range(6)], "too short"
    rows = [(None, text) for text in good[:3]] + [(None, bad), (7, good[3]), (7, bad), (8, good[4]), (9, good[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(8, 1), (9, 1)], "doc_id long, quality int")
    assert {r.text for r in quality_rules.passing(docs, labels).collect()} >= {*good[:4]}
    assert bad not in {r.text for r in quality_rules.passing(docs, labels).collect()}

    near = good[0].split()
    near = " ".join(near[:-1] + ["changed"])
    rows = [(None, good[0]), (None, good[0]), (None, near), (7, good[1]), (7, good[1]), (7, good[2]), (8, good[2]), (9, None), (None, None)]
    left = jaccard_join.first_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.text or "") for r in left)
    assert len(left) == 5 and texts[:2] == ["", ""] and {good[1], good[2]} <= set(texts)
