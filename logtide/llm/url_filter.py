"""Allow or block URLs: by rule where one fits, else by a classifier that learnt from the rules' verdicts."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.plans.common import table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
GRAM, BUCKETS, SAMPLE = 3, 4096, 2000


def _fits(rule):
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))


def _grams(host, path):
    text = F.concat(host, F.lit(" "), path)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1))),
                       lambda i: F.substring(text, i, GRAM))


def judge_urls(pages: DataFrame, rules=RULES, sample: int = SAMPLE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    The host is what follows the first ``://``, with A-Z in lower case, and the path what follows
    the host, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule
    (a short list: verdict, host and start of the path) fits its host and all subdomains; the longest
    that fits decides, the first listed if two are as long.

    For URLs that no rule fits, ``rule`` is null and logistic regression on hashed character
    runs of host and path decides. It learns from at most ``sample`` URLs allowed and as many
    blocked by rule, those with the smallest hashes. If the rules gave only one
    verdict, the rest gets it too; if none, the rest is allowed.
    """
    part = lambda i: F.coalesce(F.regexp_extract("url", "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    urls = pages.select("page_id", F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))
    order = sorted(rules, key=lambda x: -len(x[1]))
    first = F.coalesce(*(F.when(_fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                         for verdict, rule in order))
    urls = urls.withColumn("first", first).select("page_id", "host", "path", "first.rule", "first.verdict")

    decided = urls.where("rule is not null").select("host", "path", "verdict").distinct()
    table_of = {v: decided.where(F.col("verdict") == v).orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample)
                for v in ("allow", "block")}
    known = [v for v, rows in table_of.items() if rows.limit(1).count()]
    if len(known) < 2:
        return urls.withColumn("verdict", F.coalesce("verdict", F.lit((known or ["allow"])[0])))
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    learnt = reduce(DataFrame.union, table_of.values()).select(
        _grams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == "block").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(hashed.transform(learnt))
    scored = model.transform(hashed.transform(urls.withColumn("grams", _grams(F.col("host"), F.col("path")))))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return judge_urls(table(spark, tables_dir, "pages"))
