"""The whole pipeline on the smallest documents table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root, odd_docs):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        ids = {r.doc_id for r in after.collect()}
        assert ids and ids <= before, name
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} <= before
    assert all(r.offset + r.length <= 2048 for r in packed)


def test_odd_and_empty_tables(spark, tmp_path, odd_docs):
    """NULL and empty texts are rejected by the quality rules; an empty table stays empty."""
    odd = odd_docs.union(odd_docs).selectExpr("*", "length(text) AS n_chars")  # every made-up row twice
    for name, docs in (("odd", odd), ("empty", odd.limit(0))):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert all(r.offset + r.length <= 2048 for r in packed), name
        assert not {r.doc_id for r in packed} & {0, 1, 2}, name
    assert packed == []
