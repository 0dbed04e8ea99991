"""Prepares a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which ``run`` writes as Parquet
under ``spark.checkpoint.dir`` and reads again for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtide.llm import decontamination, jaccard_join, mixing, quality_rules, secret_scan
from logtide.llm.storage import stored
from logtide.plans.common import table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    return jaccard_join.first_of_each_class(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    found = secret_scan.secret_spans(docs.select("text", F.struct("*").alias("row")))
    clean = found.select("row", secret_scan.redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
