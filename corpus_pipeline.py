"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame, which ``run`` stores and reads
again as the next one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import contamination, jobs, ngram_join, pseudonyms, toxicity
from jobledger.llm.storage import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out the documents that the classifier finds toxic."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, docs, base), score_col="_score")
    return scored.where(F.col("_score") < jobs.TOXIC).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    copies = ngram_join.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out the documents that hold an item of the benchmark."""
    found = contamination.find_benchmark_items(docs, jobs.table(spark, base, "benchmark"))
    return docs.join(keep(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    changed = pseudonyms.pseudonymize(docs, jobs.PSEUDONYM_KEY)
    return changed.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` below ``base``."""
    docs = jobs.table(spark, base, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), f"pipeline-{name}")
    return docs
