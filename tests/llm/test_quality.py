from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from techpulse.llm.quality import ACCEPTED_QUALITY, learn_quality, quality_of


def test_scores_of_unseen_documents(spark, documents):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    model = learn_quality(documents, labels.where("doc_id % 4 <> 2"))
    unseen = documents.join(labels.where("doc_id % 4 = 2"), "doc_id").select("quality", quality_of(F.col("text"), model).alias("score"))
    assert np.mean([(r.score >= ACCEPTED_QUALITY) == r.quality for r in unseen.collect()]) > 0.95


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (7, 0, 0), (6, 0, 0), (None, 1, 0), (8, None, 0), (2, 1, 0)],
                                   "doc_id bigint, quality int, toxic int")
    model = learn_quality(odd_docs, labels)
    scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", quality_of(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[4] > 0.5 > scores[7]
    assert scores[1] == scores[2] == scores[3]
    assert learn_quality(no_docs, labels) is None
    assert {r.s for r in odd_docs.select(quality_of(F.col("text"), None).alias("s")).collect()} == {1.0}


def test_wording_alone_tells_good_from_bad(spark):
    """Made-up texts: every advertising word has a plain word of the same shape in its place."""
    random, plain, advert = np.random.default_rng(5), "river stone maple cloud field winter garden bridge".split(), "offer prize bonus deals cheap casino lottos credit".split()
    rows = [(i, " ".join((plain if i % 2 else advert)[k] for k in random.integers(0, 8, 60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = learn_quality(docs.where("doc_id < 300"), docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    scores = docs.where("doc_id >= 300").select("doc_id", quality_of(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= ACCEPTED_QUALITY) == r.doc_id % 2 for r in scores)
