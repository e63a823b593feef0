"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_remove_copies(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    first = {text: doc for doc, text in sorted(texts.items(), reverse=True)}
    assert kept <= set(first.values())
    assert len(kept) > 0.8 * len(first)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.collect()} == kept
