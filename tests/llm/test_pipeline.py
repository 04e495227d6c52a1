"""The corpus pipeline on stored tables, odd rows and no rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_return_documents_and_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


def test_each_stage_takes_odd_and_no_rows(spark, small_dir, odd_documents, no_documents):
    for docs in (odd_documents.withColumnsRenamed({"lang": "kept"}), no_documents):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small_dir)
            assert out.columns[: len(docs.columns)] == docs.columns, name
            assert len(out.collect()) <= 2 * docs.count(), name
