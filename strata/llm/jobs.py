"""Corpus jobs: each applies one operator to its whole input table.

Every job takes the session and the folder that holds the tables, and derives
the columns it returns from the operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.benchmarks import find_leaks
from strata.llm.language import predict_language, train_language_model
from strata.llm.likelihood import score_documents
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_documents
from strata.llm.phrases import mine_phrases
from strata.llm.quality import judge_quality
from strata.llm.repeats import remove_repeats
from strata.llm.search import search_documents
from strata.llm.secrets import scan_secrets, train_network
from strata.llm.similar import similar_documents
from strata.llm.webpages import extract_main_text


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed for, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by patterns and a network trained on their findings."""
    docs = _table(spark, data_dir, "documents")
    return scan_secrets(docs, train_network(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds; the third shows the accuracy."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(_fold(3) != 1))
    return predict_language(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), capacity=2048, closing=0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return judge_quality(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six of seven folds."""
    scored = score_documents(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 85 % alike."""
    return similar_documents(_table(spark, data_dir, "documents"), width=4, percent=85)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing 100-byte strings that occur earlier."""
    return remove_repeats(_table(spark, data_dir, "documents"), length=100)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return mine_phrases(_table(spark, data_dir, "documents"), longest=4, least=30, percent=80, limit=2000)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to review what a model could learn of it."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), limit=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document; labelled quality raises or lowers its chance."""
    weight = F.when(F.col("quality") == 1, 4.0).when(F.col("quality") == 0, 1.0).otherwise(2.0)
    labels = _table(spark, data_dir, "labels").select("doc_id", weight.alias("weight"))
    return mix_sources(_table(spark, data_dir, "documents"), labels, share=1.5, most=2, weights=(5, 2, 1))
