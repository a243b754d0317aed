"""Whole-table jobs over a folder of corpus tables: ``(spark, base)`` to one result each.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored
as ``<base>/<table>.parquet``.  Tokenizer files lie in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import (contamination, exact_copies, licenses, ngram_join, packing, pseudonyms, token_files, toxicity, url_rules,
                           vector_links, warc)
from jobledger.session import configure, run_folder

#: Keeps pseudonyms stable between runs; give real data a secret key of its own.
PSEUDONYM_KEY = "jobledger"
#: Texts with at least this probability count as toxic.
TOXIC = 0.3
#: Tokens per packed sequence, and the id that ends a document there and in token files.
SEQUENCE, PACK_END, FILE_END = 1024, 2, 1

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table."""
    configure(spark)
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.Model:
    """Trained on the labels outside the held-out quarter."""
    return toxicity.train(docs, table(spark, base, "labels").where(~held_out()))


def pseudonymized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text with personal values replaced by pseudonyms."""
    return pseudonyms.pseudonymize(table(spark, base, "documents").select("doc_id", "text"), PSEUDONYM_KEY)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and license texts found in every document."""
    return licenses.scan_licenses(table(spark, base, "documents")).drop("matches")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, from a model trained on the labelled ones."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's class of near duplicates and number of links."""
    return ngram_join.near_duplicates(table(spark, base, "documents"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives and read back."""
    archives = warc.write_archives(table(spark, base, "pages"), run_folder(spark, "archives"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page allowed or blocked by its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, base, "pages"), rules)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found inside a document."""
    return contamination.find_benchmark_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def packed(docs: DataFrame) -> DataFrame:
    """The token pieces of ``docs``, each with its place in a packed sequence."""
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), SEQUENCE, PACK_END, with_ids=False)
    return packing.pack(pieces.drop("ids"), SEQUENCE)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences for training."""
    return packed(table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's number of links and component of near duplicates."""
    return vector_links.near_vectors(table(spark, base, "embeddings"))


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents written to token files and read back."""
    files = token_files.write_token_files(table(spark, base, "documents"), run_folder(spark, "token-files"),
                                          tokenizer("word_bpe_49k.json"), FILE_END)
    return token_files.read_token_files(files)


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    return exact_copies.exact_copies(table(spark, base, "documents"))
