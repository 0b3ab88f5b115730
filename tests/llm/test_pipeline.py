from __future__ import annotations

import os

import corpus_pipeline


def test_whole_pipeline(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    assert 0.6 * documents.count() < len(kept) < documents.count()
    assert len(kept & bad) <= 0.05 * len(bad)


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, folder)
            assert after.count() >= 0
            assert stage is corpus_pipeline.pack or after.dtypes == docs.dtypes


def test_texts_of_few_languages_stay(spark, odd_docs, documents):
    """With one language only texts without letters go; with two, a text half in each stays."""
    kept = corpus_pipeline.keep_known_languages(spark, odd_docs, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 4, 4, 4, 5, 6, 8]
    two = documents.where("lang IN ('en', 'de')").select("doc_id", "text", "lang")
    halves = [two.where(f"lang = '{lang}' AND length(text) > 300").orderBy("doc_id").first().text[:300] for lang in ("en", "de")]
    mixed = spark.createDataFrame([(-1, " ".join(halves), None)], two.schema)
    assert corpus_pipeline.keep_known_languages(spark, two.union(mixed), "").where("doc_id = -1").count() == 1
