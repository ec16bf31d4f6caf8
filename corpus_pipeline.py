"""Clean a text corpus for training: drop bad texts, near-duplicates and texts that hold
benchmark passages, redact personal data, and plan the reading of the mixed sources.

Each stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.decontamination import contamination
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import near_duplicate_groups
from nightledger.llm.personal_data import redacted
from nightledger.llm.quality import KEEP_FROM, fit_quality_model, quality_score
from nightledger.llm.tables import keep, sent_if_small, table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose quality score is 0.7 or more, learnt from all labels."""
    model = fit_quality_model(docs, table(spark, tables_dir, "labels"))
    return docs.filter(quality_score(model, "text") >= KEEP_FROM)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = keep(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(sent_if_small(dropped, 24), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).filter("not kept"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return _without(docs, contamination(docs, table(spark, tables_dir, "benchmark")).filter("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def plan_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often, and in the order, that the mixture of sources reads them."""
    return mix_sources(docs)


STAGES = [
    ("quality", drop_bad_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("mixing", plan_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
