from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from techpulse.llm.byte_gru import ByteGru
from techpulse.llm.languages import language_of, learn_languages


def test_gradients_match_differences():
    network, random = ByteGru(3, 4), np.random.default_rng(1)
    network.weights = [w.astype(float) for w in network.weights]
    x, labels = random.integers(97, 103, (7, 5)).astype(np.uint8), random.integers(0, 3, 5)
    for weight, slopes in zip(network.weights, network.gradients(x, labels)[1]):
        at = (int(x[0, 0]) if len(weight) == 256 else 0, 1)
        before, losses = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = before + step
            losses.append(network.gradients(x, labels)[0])
        weight[at] = before
        assert abs((losses[0] - losses[1]) / 2e-3 - slopes[at]) < 1e-4


def test_languages_of_unseen_documents(documents):
    named = documents.where("lang IS NOT NULL")
    model = learn_languages(named.where("doc_id % 4 <> 2"))
    found = named.where("doc_id % 4 = 2").select("lang", language_of(F.col("text"), model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.97
    assert all(0 <= r.found.score <= 1 for r in found)


def test_odd_rows(odd_docs, no_docs):
    model = learn_languages(odd_docs)
    found = {r.doc_id: r.found for r in odd_docs.select("doc_id", language_of(F.col("text"), model).alias("found")).collect()}
    assert {i for i, f in found.items() if f.lang == "und"} == {1, 2, 3, 7}
    assert found[1].score == 0 and model.languages == ["en"]
    untaught = learn_languages(no_docs)
    assert {r.found.lang for r in odd_docs.select(language_of(F.col("text"), untaught).alias("found")).collect()} == {"und"}
