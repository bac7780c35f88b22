"""The pipeline keeps clean documents and ends in tokens that decode exactly."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_over_a_folder_of_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("exact").count() == tokens.count() > docs.count() // 2
