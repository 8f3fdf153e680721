"""The pipeline on the smallest tables: each stage keeps whole documents and the columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root).cache()
        assert after.columns == docs.columns, name
        docs = after
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] > 0
    packed = corpus_pipeline.pack(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == kept[4]


def test_an_empty_table_passes_through(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0, name
