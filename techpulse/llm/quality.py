"""Document quality by votes of the nearest labelled documents.

A text is described by its words and by their style: how each begins and ends, its
length, whether it repeats the word before, and the same for pairs of words. The
counts are hashed into a fixed number of dimensions, and a singular value
decomposition of the labelled sample gives the latent directions, of wording and of
style apart, so that neither drowns the other. The sample's vectors are broadcast;
every document is compared with all of them in blocks, and the nearest vote for
their label with the weight of their similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from techpulse.llm.tables import hashed_sample
from techpulse.llm.words import Slice, mix, slices, words

#: Dimensions of the counts: first those of style, then those of words.
STYLES, WORDS = 1024, 4096
TERMS = STYLES + WORDS
#: Score from which a document is accepted.
ACCEPTED_QUALITY = 0.7
#: Documents compared with the sample at once.
BLOCK = 512
_KIND = np.zeros(256, np.uint64)  # letters 0, capitals 1, digits 2, every other ASCII character its own
_KIND[:128] = np.arange(3, 131)
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2


@dataclass(frozen=True)
class QualitySettings:
    """Largest sample of each label, latent directions and voting neighbours."""

    sample: int = 2000
    directions: int = 48
    neighbours: int = 15


@dataclass(frozen=True)
class QualityModel:
    """Term weights by direction (of styles, of words), unit vectors of the sample, their labels and what each stands for."""

    project: tuple[np.ndarray, np.ndarray]
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int


def term_counts(part: Slice) -> Iterator[np.ndarray]:
    """One row of damped term counts for every text of a slice, in blocks of texts."""
    found, data = words(part, fold_case=True), part.data
    texts, at = len(found.bounds) - 1, np.empty(0, np.int64)
    if len(found.start):
        first, last = _KIND[data[found.start]], _KIND[data[found.end - 1]]
        second = np.minimum(_KIND[data[np.minimum(found.start + 1, found.end - 1)]], 3)
        size = np.minimum(np.log2(found.end - found.start).astype(np.uint64), 5)
        text = np.repeat(np.arange(texts), np.diff(found.bounds))
        follows = np.append(False, text[1:] == text[:-1])
        again = np.append(False, found.hashes[1:] == found.hashes[:-1]) & follows
        style = ((first * 256 + last) * 4 + second) * 2 + again
        pairs = mix(np.append(0, style[:-1]).astype(np.uint64) << np.uint64(24) ^ style)[follows]
        at = np.concatenate([text * TERMS + (mix(style * 8 + size) % np.uint64(STYLES)).astype(np.int64),
                             text[follows] * TERMS + (pairs % np.uint64(STYLES)).astype(np.int64),
                             text * TERMS + STYLES + (found.hashes % np.uint64(WORDS)).astype(np.int64)])
    at, n = np.unique(at, return_counts=True)
    for start in range(0, texts, BLOCK):
        out = np.zeros((min(BLOCK, texts - start), TERMS), np.float32)
        own = slice(*np.searchsorted(at, (start * TERMS, (start + len(out)) * TERMS)))
        out.ravel()[at[own] - start * TERMS] = np.sqrt(n[own])
        yield out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _directions(counts: np.ndarray, n: int) -> np.ndarray:
    """Weights of the terms in the ``n`` leading singular directions, found by subspace iteration."""
    rarity = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    x = _unit(counts * rarity)
    basis = np.random.default_rng(1).normal(size=(x.shape[1], min(2 * n, *x.shape))).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
    return rarity[:, None] * (basis @ turn[:n].T)


def _vectors(counts: np.ndarray, project: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Unit vectors whose cosine is the mean of those of style and of wording."""
    return _unit(np.hstack([_unit(part @ p) for part, p in zip((counts[:, :STYLES], counts[:, STYLES:]), project)]))


def learn_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel | None:
    """Describe labelled documents. ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    Of each label the documents with the smallest hashed ids are taken, up to
    ``settings.sample``. Null labels and ids are left out; of several labels for one
    document the lowest counts. Returns None if no document has a label.
    """
    marks = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int")).dropna().where("quality IN (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = {r.quality: r["count"] for r in marks.groupBy("quality").count().collect()}
    bad, good = (hashed_sample(marks.where(F.col("quality") == q), settings.sample, total.get(q, 0), "doc_id") for q in (0, 1))
    chosen = bad.union(good)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [zlib.compress(row.tobytes(), 1) for part in slices(batch.column(2)) for block in term_counts(part) for row in block]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], names=["doc_id", "quality", "counts"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select("doc_id", "quality", "text").mapInArrow(describe, "doc_id bigint, quality int, counts binary")
    rows = sorted((r.doc_id, r.quality, bytes(r.counts)) for r in sample.collect())
    if not rows:
        return None
    known, counts = np.array([q for _, q, _ in rows]), np.stack([np.frombuffer(zlib.decompress(c), np.float32) for _, _, c in rows])
    project = _directions(counts[:, :STYLES], settings.directions), _directions(counts[:, STYLES:], settings.directions)
    stands_for = np.array([total.get(q, 0) / max(1, (known == q).sum()) for q in (0, 1)])
    return QualityModel(project, _vectors(counts, project), known, stands_for[known], min(settings.neighbours, len(rows)))


def quality_scores(counts: np.ndarray, model: QualityModel) -> np.ndarray:
    """The neighbours' weighted vote for label 1, for each row of ``counts``. A row
    that resembles nothing gets the share of label 1 among all labelled documents."""
    prior = float((model.weights * model.labels).sum() / model.weights.sum())
    cosine = _vectors(counts, model.project) @ model.vectors.T
    near = np.argpartition(-cosine, model.neighbours - 1, axis=1)[:, :model.neighbours]
    weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 8 * model.weights[near]
    return np.clip(((weight * model.labels[near]).sum(1) + 1e-3 * prior) / (weight.sum(1) + 1e-3), 0, 1)


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """Scores of whole texts from 0 to 1. Null and empty texts get the share of label
    1; without a model every text scores 1, since nothing speaks against it."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [quality_scores(block, model) for part in slices(column) for block in term_counts(part)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(text)
