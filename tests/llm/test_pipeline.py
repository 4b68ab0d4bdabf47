"""The whole pipeline over odd tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_its_stages_keep(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        none = stage(spark, docs.limit(0), odd_dir)
        assert none.columns == docs.columns and none.count() == 0
    packed = corpus_pipeline.run(spark, odd_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.select("doc_id").join(docs, "doc_id", "left_anti").count() == 0


def test_language_is_predicted_once_per_text(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
