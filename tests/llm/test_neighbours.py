from __future__ import annotations

import numpy as np

from techpulse.llm.neighbours import SearchSettings, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_recall_scores_and_ties(spark):
    random = np.random.default_rng(4)
    points = (random.normal(size=(3000, 16)) * random.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    points[100:400] = points[100]  # one vector many times over
    vectors = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), SearchSettings(k=10, shard_rows=500)).collect()
    exact, hits = points.astype(float) @ points.astype(float).T, 0
    np.fill_diagonal(exact, -np.inf)
    for query in range(0, 3000, 20):
        rows = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in rows] == list(range(1, 11))
        assert [(-s, v) for _, v, s in rows] == sorted((-s, v) for _, v, s in rows)
        np.testing.assert_allclose([s for _, _, s in rows], exact[query, [v for _, v, _ in rows]])
        hits += (exact[query, [v for _, v, _ in rows]] >= np.sort(exact[query])[-10] - 1e-9).sum()
    assert hits >= 0.9 * 10 * 150


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, None, 1), (2, [0.0, 0.0], 1), (3, [None, 1.0], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1),
            (6, [2.0, 1.0], None), (6, [2.0, 1.0], None), (7, [3.0], 1), (None, [1.0, 1.0], 1), (8, [-1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id < 6")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 6, 2.0), (0, 2, 8, -1.0)]
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.where("false")).count() == 0


def test_an_id_in_many_rows_is_one_candidate(spark):
    random = np.random.default_rng(6)
    points = random.normal(size=(400, 8)).astype(np.float32)
    points[:100, 0] += 9  # one id in 100 rows, all nearer than any other
    ids = np.maximum(np.arange(400) - 99, 0)
    queries = spark.createDataFrame([(-1, [1.0] + [0.0] * 7, 0)], SCHEMA)
    vectors = spark.createDataFrame([(int(i), p.tolist(), 0) for i, p in zip(ids, points)], SCHEMA)
    found = nearest_neighbours(vectors, queries, SearchSettings(k=20, chance=0.999)).orderBy("rank").collect()
    scores = [points[:100, 0].max(), *np.sort(points[100:, 0])[::-1][:19]]
    np.testing.assert_allclose([r.score for r in found], scores, rtol=1e-6)
