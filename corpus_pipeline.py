"""From raw documents to packed training sequences, one stored table for each stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of `documents`; the last returns where every piece lies in its sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from humus.llm import decontamination, near_duplicates, packing, quality, substrings
from humus.llm.storage import write_and_read


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, _table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of equal or nearly equal ones."""
    return near_duplicates.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; texts without one stay as they are."""
    return substrings.with_unique_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark_items(docs, _table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
