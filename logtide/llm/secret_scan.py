"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Long tokens go through three tests against random text in their alphabet: an even use of
its letters (chi-squared), the number of runs above and below its middle, and the
correlation of neighbours. Those that pass are weighed against plain language: how much
likelier random text is to spell them than the words of all texts, letter after letter.
A token counts as a secret only where false discoveries stay below the rate asked for.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logtide.plans.common import table

# Pattern, the group whose length counts, and its least length.
KINDS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN, LEAST, RATE = r"[A-Za-z0-9+/_=-]{16,}", 20, 0.05
# Random text fails the three tests with the chance LEVEL. Odds are told apart up to 2 ** MOST_BITS.
LEVEL, MOST_BITS = 0.01, 60
# Longer words that mix letters and digits say nothing about plain language.
LETTERS, MOST_MIXED = "0123456789abcdefghijklmnopqrstuvwxyz", 7
ALPHABETS = {"0123456789abcdef": "^[0-9a-f]+$", "0123456789ABCDEF": "^[0-9A-F]+$",
             "abcdefghijklmnopqrstuvwxyz0123456789": "^[a-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "^[A-Z0-9]+$",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": None}
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Where ``pattern`` matches, from the lengths of the matches and of what lies between them."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"))
    empty = F.array().cast(_SPAN)
    found = F.aggregate(
        F.filter(steps, lambda s: s["hit"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, s: F.struct(
            (done["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(s["gap"])).alias("start"), F.lit(rank).alias("rank"),
                (done["at"] + F.length(s["gap"]) + F.length(s["hit"])).alias("end"), F.lit(kind).alias("kind")))).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """Spans (start, end exclusive, kind) of the known forms of secrets, by start."""
    def long_enough(pattern, group, least):
        return lambda s: F.length(F.regexp_extract(
            F.substring(text, s["start"] + 1, s["end"] - s["start"]), pattern, group)) >= least

    return F.array_sort(F.concat(*(F.filter(_matches(text, form[0], kind, rank), long_enough(*form))
                                   for rank, (kind, form) in enumerate(KINDS.items()))))


def _chance(z: Column) -> Column:
    """The upper tail of the normal distribution, by a logistic curve that is within 0.0002 of it."""
    z = F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def randomness(token: Column) -> Column:
    """0 to 1: the chance of random text in the token's alphabet to do worse in any of three tests."""
    letters = F.split(F.regexp_replace(F.translate(token, "-_", "+/"), "=+", ""), "")
    alphabet = F.coalesce(*(F.when(F.lit(True) if form is None else F.rlike(token, F.lit(form)), F.lit(a))
                            for a, form in ALPHABETS.items()))
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def tests(codes, k):
        n = F.size(codes).cast("double")
        pairs = lambda f: F.transform(F.slice(codes, F.lit(2), F.size(codes) - 1), lambda c, i: f(F.get(codes, i), c))
        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(n - F.size(F.array_remove(codes, c)), F.lit(2.0))))
        even = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        above = lambda c: c > k / 2
        high = F.size(F.filter(codes, above)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = (total(pairs(lambda a, b: (above(a) != above(b)).cast("double"))) - expected) / F.sqrt(
            F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.01)))
        correlated = lambda mean: F.coalesce(F.try_divide(
            total(pairs(lambda a, b: (a - mean) * (b - mean))), total(F.transform(codes, lambda c: (c - mean) * (c - mean)))), F.lit(1.0))
        serial = (_let(total(codes) / n, correlated) + 1 / n) * F.sqrt(n)
        worst = F.least(_chance(even), 2 * _chance(F.abs(runs)), 2 * _chance(F.abs(serial)))
        return F.when(n < 2, 0.0).otherwise(F.least(3 * worst, F.lit(1.0)))

    return _let(alphabet, lambda a: _let(F.transform(letters, lambda c: F.instr(a, c).cast("double")),
                                         lambda codes: tests(codes, F.length(a).cast("double"))))


def _coded(token: Column) -> Column:
    return F.rlike(token, F.lit("[0-9]")) & F.rlike(token, F.lit("[A-Za-z]")) & (F.length(token) >= LEAST)


def letter_costs(texts: DataFrame) -> list:
    """How many bits plain language needs for each letter after each other one, as a flat square table.

    Capitals count as small letters; place 0 stands for all that is neither letter nor digit, and
    follows itself half of the time. A tenth of the chance is spread evenly, so rare pairs
    cost 8.5 bits at most, and without any text nearly all cost the same.
    """
    word = F.col("word")
    words = (texts.select(F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word"))
             .where((word != "") & ((F.length(word) <= MOST_MIXED) | ~F.rlike(word, F.lit("[0-9]")) | ~F.rlike(word, F.lit("[a-z]"))))
             .groupBy("word").agg(F.count("*").alias("n")))
    closed = F.concat(F.lit(" "), word, F.lit(" "))
    pairs = words.select("n", F.explode(F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(closed, i, F.lit(2)))).alias("pair"))
    seen = np.ones((len(LETTERS) + 1,) * 2)
    for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        seen[tuple(LETTERS.find(letter) + 1 for letter in r.pair)] += r.n
    seen[0, 0] = seen[0, 1:].sum()
    return (-np.log2(0.9 * seen / seen.sum(1, keepdims=True) + 0.1 / len(seen))).ravel().tolist()


def _odds(token: Column, costs: Column) -> Column:
    """Bits by which random text is likelier than plain language to spell the token; 0 if it fails the tests."""
    k = len(LETTERS) + 1
    hexadecimal = F.rlike(token, F.lit("^([0-9a-f]+|[0-9A-F]+)$"))
    spelt = lambda at: F.aggregate(F.transform(at, lambda b, i: F.get(
        costs, F.coalesce(F.get(at, i - 1), F.lit(0)) * k + b)), F.lit(0.0), lambda total, bits: total + bits)
    bits = (_let(F.transform(F.split(F.lower(token), ""), lambda c: F.instr(F.lit(LETTERS), c)), spelt)
            - F.length(token) * F.when(hexadecimal, 4.0).otherwise(float(np.log2(k))) - 1)
    return _let(bits, lambda b: F.when((b >= 1) & (randomness(token) >= LEVEL), F.least(F.floor(b), F.lit(MOST_BITS)))
                .otherwise(0).cast("int"))


def least_odds(texts: DataFrame, costs: Column, rate: float = RATE) -> int | None:
    """The least odds, in bits, that count as a discovery; none if no token is one.

    Plain language spells a token with odds of ``b`` bits or more with a chance of 2 ** -b at most,
    however many ordinary tokens there are to one secret. The Benjamini-Hochberg rule
    turns these chances into one limit.
    """
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token"))
    grades = tokens.where(_coded(F.col("token"))).groupBy(_odds(F.col("token"), costs).alias("bits")).count().collect()
    every, above, limit = sum(r["count"] for r in grades), 0, None
    for r in sorted(grades, key=lambda r: -r.bits):
        above += r["count"]
        if every * 2.0 ** -r.bits <= rate * above:
            limit = r.bits
    return limit


def _random_spans(text: Column, base: Column, costs: Column, limit: int | None) -> Column:
    if limit is None:
        return F.array().cast(_SPAN)

    def secret(span):
        free = ~F.exists(base, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return free & _let(F.substring(text, span["start"] + 1, span["end"] - span["start"]), lambda token: F.when(
            _coded(token), _odds(token, costs) >= limit).otherwise(False))

    return F.filter(_matches(text, TOKEN, "random", len(KINDS)), secret)


def secret_spans(documents: DataFrame, rate: float = RATE) -> DataFrame:
    """``documents`` with ``text`` never null, and two columns more: ``base`` and ``spans``.

    ``base`` holds the spans of the known forms, ``spans`` those and ``random`` ones: tokens of 20
    characters or more, with letters and digits, that pass for random text and touch no other
    span. Positions count code points; ends are exclusive; spans are in order of start. A null
    text counts as empty. Every row is searched by itself, whatever its ``doc_id``. Columns of
    ``documents`` that have these names already are replaced.
    """
    costs = F.lit(letter_costs(documents))
    limit = least_odds(documents, costs, rate)
    return (documents.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("base", pattern_spans(F.col("text")))
            .withColumn("spans", F.array_sort(F.concat("base", _random_spans(F.col("text"), F.col("base"), costs, limit)))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in the place of every span; spans that overlap become one."""
    cut = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
            .otherwise(done["out"]).alias("out"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = secret_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_digest(F.col("base")), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"))
