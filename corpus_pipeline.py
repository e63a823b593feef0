"""Preparation of a text corpus for training, from raw documents to packed sequences.

Each stage works on all documents that the one before kept. All but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.benchmarks import drop_leaks
from strata.llm.jobs import tokenizer_file
from strata.llm.language import keep_identified, train_language_model
from strata.llm.packing import pack_documents
from strata.llm.secrets import redact_secrets, train_network
from strata.llm.similar import similar_documents
from strata.llm.stages import drop_members, store


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without letters or with no clear language go."""
    return keep_identified(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    groups = similar_documents(docs, width=5, percent=80)
    copies = store(groups.where("doc_id != component_id").select("doc_id"), "near_duplicates")
    return drop_members(docs, copies, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return redact_secrets(docs, train_network(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048, closing=0)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
