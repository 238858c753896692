"""The corpus pipeline on the folder with odd rows, stage by stage."""

import os

import corpus_pipeline
from marketlens.session import stored


def test_stages_keep_whole_rows_and_decide(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name)
        after = docs.count()
        if name == "tokens":
            assert after == before and "n_tokens" in docs.columns
        else:
            assert docs.columns == columns
            assert 0.7 * before < after < before
        if name == "exact_dedup":
            assert docs.selectExpr("count(distinct coalesce(text, ''))").first()[0] == after
        before = after
