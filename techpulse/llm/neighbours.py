"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled by the longest one and given one more component that brings
all to length 1; the nearest by distance are then those of largest inner product.
Each table projects them on random normal directions and cuts every projection
into intervals, which make the buckets. For a query, the chance that a near
neighbour lies in a bucket follows from its own projections and from how similar
near neighbours are, measured on a few queries. Buckets are visited in that order
until the chances add up, and what all tables offer is ranked by exact product.

Buckets are dealt into shards of bounded size, a large one over several. A shard's
vectors stay in a task while its queries stream past, and a task that has several
shards passes on only the best of all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Intervals of a projection; the outer two are open.
INTERVALS = 4
#: Queries whose neighbours a task keeps before it passes them on.
HELD_QUERIES = 200_000
_ERF = np.vectorize(math.erf, otypes=[float])


@dataclass(frozen=True)
class SearchSettings:
    """Neighbours wanted, the chance to find one, tables and their shape, rows of a shard."""

    k: int = 20
    chance: float = 0.95
    tables: int = 2
    projections: int = 6
    width: float = 2.0
    shard_rows: int = 8192
    measured_queries: int = 64


class HashTables:
    """Random directions and offsets of all tables, for vectors of length up to ``longest``."""

    def __init__(self, size: int, longest: float, settings: SearchSettings) -> None:
        random = np.random.default_rng(20)
        self.longest, self.width, self.tables = longest, settings.width, settings.tables
        self.directions = random.normal(size=(settings.tables, size + 1, settings.projections))
        self.offsets = random.uniform(0, settings.width, (settings.tables, settings.projections))
        self.buckets = INTERVALS ** settings.projections

    def buckets_of(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1, keepdims=True)))
        cut = np.floor((np.hstack([scaled, rest]) @ self.directions + self.offsets[:, None]) / self.width)
        digits = np.clip(cut + INTERVALS // 2, 0, INTERVALS - 1).astype(np.int64)
        codes = digits @ (INTERVALS ** np.arange(digits.shape[2]))
        return (codes + np.arange(self.tables)[:, None] * self.buckets).T

    def chances(self, queries: np.ndarray, buckets: np.ndarray, similarity: float) -> np.ndarray:
        """The chance of each bucket to hold a neighbour of the given similarity, for each query."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        spread, out = math.sqrt(max(1e-6, 1 - similarity ** 2)), np.empty((len(queries), len(buckets)))
        edges = np.array([-1e9, *((np.arange(1, INTERVALS) - INTERVALS // 2) * self.width), 1e9])
        for table in range(self.tables):
            own, middle = buckets // self.buckets == table, unit @ self.directions[table][:-1] * similarity
            codes, chance = buckets[own] % self.buckets, 1.0
            for i in range(middle.shape[1]):
                below = 0.5 + 0.5 * _ERF((edges - self.offsets[table, i] - middle[:, i:i + 1]) / (spread * math.sqrt(2)))
                chance = chance * np.diff(below)[:, codes // INTERVALS ** i % INTERVALS]
            out[:, own] = chance
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(frame: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return frame.select(F.col("vec_id").cast("bigint"), vector.alias("vector")).where("vec_id IS NOT NULL").where(good)


def _typical_similarity(vectors: DataFrame, queries: DataFrame, tables: HashTables, settings: SearchSettings) -> float:
    """How similar the last wanted neighbour is, at the lower quartile of a few queries searched exactly."""
    few = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.measured_queries).collect()
    if not few:
        return 0.0
    ids, asked = np.array([r.vec_id for r in few]), np.array([r.vector for r in few])
    asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = asked @ _matrix(batch.column(1)).T / tables.longest
            like[ids[:, None] == batch.column(0).to_numpy()] = -1
            top = -np.sort(-like, axis=1)[:, :settings.k]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(ids)), top.shape[1])), pa.array(top.ravel())],
                                             names=["query", "similarity"])

    order = Window.partitionBy("query").orderBy(F.desc("similarity"))
    last = vectors.mapInArrow(nearest, "query bigint, similarity double").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= settings.k).groupBy("query").agg(F.min("similarity").alias("similarity"))
    return float(np.clip(last.agg(F.percentile("similarity", 0.25)).first()[0], 0, 0.99))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both ``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``. A query's own id
    is no candidate. Vectors that are null, all zero, hold a null or non-finite
    component, lack an id or differ in length from most others take no part. Rows
    that repeat an id count as one candidate, by the best of their scores.
    """
    spark, k = vectors.sparkSession, settings.k
    vectors, queries = _usable(vectors), _usable(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors, queries = vectors.where(F.size("vector") == usual.size), queries.where(F.size("vector") == usual.size)
    tables = HashTables(usual.size, math.sqrt(usual.longest), settings)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, n = np.unique(tables.buckets_of(_matrix(batch.column(1))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n)], names=["bucket", "n"])

    filled = sorted((r.bucket, r.n) for r in vectors.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect())  # at most tables * INTERVALS ** projections rows
    buckets, sizes = np.array([b for b, _ in filled]), np.array([n for _, n in filled])
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // settings.shard_rows, (ends - 1) // settings.shard_rows
    similarity = _typical_similarity(vectors, queries, tables, settings)
    enough = 1 - (1 - settings.chance) ** (1 / settings.tables)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = batch.column(0).to_numpy(), tables.buckets_of(_matrix(batch.column(1)))
            for table in range(settings.tables):
                at = np.searchsorted(buckets, codes[:, table])
                shard = first[at] + ids % (last[at] - first[at] + 1)
                yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), pa.array(np.zeros(len(ids), np.int32)), batch.column(0),
                                                  batch.column(1), pa.array(at[:, None].tolist(), pa.list_(pa.int64()))], names=names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = tables.chances(_matrix(batch.column(1)), buckets, similarity)
            rows, shards, lists = [], [], []
            for i, own in enumerate(chance):
                visited = []
                for table in range(settings.tables):
                    at = np.flatnonzero(buckets // tables.buckets == table)
                    at = at[np.argsort(-own[at], kind="stable")]
                    done = (np.cumsum(own[at]) >= enough) & (np.cumsum(sizes[at]) > 2 * k)
                    visited.append(at[:int(done.argmax()) + 1] if done.any() else at)
                visit = np.sort(np.concatenate(visited))
                for shard in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first[visit], last[visit])])).tolist():
                    rows.append(i)
                    shards.append(shard)
                    lists.append(visit[(first[visit] <= shard) & (last[visit] >= shard)].tolist())
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), pa.array(np.ones(len(rows), np.int32)), taken.column(0),
                                              taken.column(1), pa.array(lists, pa.list_(pa.int64()))], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # of each query: ids and scores, over the shards so far
        current, parts, held = -1, [], None

        def rank(query: int, ids: np.ndarray, score: np.ndarray) -> None:
            if query in best:
                ids, score = np.append(best[query][0], ids), np.append(best[query][1], score)
            order = np.lexsort((ids, -score))
            first = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]  # the best row of each id
            best[query] = ids[first], score[first]

        def ranked() -> pa.RecordBatch:
            rows = [np.concatenate(c) if best else np.empty(0, t) for c, t in zip(
                zip(*((np.full(len(i), q), i, s) for q, (i, s) in best.items())) if best else [()] * 3, (np.int64, np.int64, float))]
            best.clear()
            return pa.RecordBatch.from_arrays(list(map(pa.array, rows)), names=["query_id", "vec_id", "score"])

        for batch in batches:
            shard, kind = (batch.column(i).to_numpy() for i in (0, 1))
            cuts = [0, *(np.flatnonzero((np.diff(shard) != 0) | (np.diff(kind) != 0)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if shard[start] != current:
                    current, parts, held = shard[start], [], None
                if kind[start] == 0:
                    parts.append((part.column(2).to_numpy(), _matrix(part.column(3)), part.column(4).flatten().to_numpy()))
                    continue
                if held is None and parts:
                    held = [np.concatenate(c) for c in zip(*parts)]
                for at in range(0, len(part) if held else 0, 256):
                    block, (own, matrix, home) = part.slice(at, 256), held
                    asked = _matrix(block.column(3))
                    for row, query, vector, visit in zip(asked @ matrix.T, block.column(2).to_pylist(), asked, block.column(4).to_pylist()):
                        open_ = np.zeros(len(buckets), bool)
                        open_[visit] = True
                        near = np.flatnonzero(open_[home] & (own != query))
                        most = k * settings.tables  # a vector may come from every table
                        while len(near) > most:
                            top = near[row[near] >= np.partition(row[near], len(near) - most)[len(near) - most] - 1e-9]
                            if len(set(own[top].tolist())) >= k:
                                near = top
                                break
                            most *= 2  # rows that repeat an id leave too few others
                        rank(query, own[near], (matrix[near] * vector).sum(1))  # the same sum wherever the pair meets
                if len(best) > HELD_QUERIES:
                    yield ranked()
        yield ranked()

    tasks = min(int(last[-1]) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = ["shard", "kind", "vec_id", "vector", "buckets"]
    schema = "shard int, kind int, vec_id bigint, vector array<double>, buckets array<bigint>"
    work = vectors.mapInArrow(place, schema).union(queries.mapInArrow(ask, schema)).repartitionById(
        tasks, F.col("shard") % tasks).sortWithinPartitions("shard", "kind")
    found = work.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
