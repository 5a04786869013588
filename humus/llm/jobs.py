"""Named jobs `(spark, folder) -> DataFrame` over the document, page and benchmark tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humus.llm import (
    decontamination, licenses, near_duplicates, packing, positive_unlabelled, quality, substrings, token_counts, toxicity,
    url_filter, warc,
)
from humus.sources.workspace import job_folder

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and place of every piece of every tokenised document."""
    return packing.packed_documents(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens each document has."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the class of equal and nearly equal texts it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's url with the rule that decides it and the verdict."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic, by models fitted on the labelled ones."""
    return toxicity.toxic_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it stays."""
    judged = quality.document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model of trusted good ones; a fifth of the documents takes no part in training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = positive_unlabelled.train(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    scored = positive_unlabelled.score_documents(docs, model)
    accepted = F.col("score") >= positive_unlabelled.ACCEPTED
    return scored.select("doc_id", held_out.alias("held_out"), "score", accepted.cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence notices each document holds."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages cover, and the digest of the text without them."""
    kept = substrings.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and report each page's record."""
    path = job_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path).select(
        warc.page_number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        "payload_digest", "record_type", warc.page_number("refers_to").alias("refers_to"))
    sizes = records.where("record_type = 'response'").select("payload_digest", F.col("own_bytes").alias("payload_bytes"))
    return records.join(sizes, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
