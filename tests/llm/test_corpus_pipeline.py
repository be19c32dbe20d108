"""The corpus pipeline on made-up documents and on the odd table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, seen = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= seen and len(kept) > 0.8 * len(seen), name
        assert name == "tokens" or docs.columns == columns
        seen = kept
    assert docs.where("size(ids) = 0").isEmpty()


def test_pipeline_runs_on_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir)
    assert docs.isEmpty()
