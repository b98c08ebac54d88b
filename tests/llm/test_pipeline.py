"""The corpus pipeline, stage by stage, over the odd copy of the tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_handle_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.store_table(stage(spark, docs, folder), "test-stage")
        assert kept.columns == docs.columns and 0 < kept.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()
