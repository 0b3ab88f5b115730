"""Document fingerprints by I-Match over randomised lexicons.

Only terms within a band of inverse document frequency count: common ones say
little, rare ones are often slips. The share of documents that a term must have
bounds the lexicon, whatever the corpus. Randomised lexicons each leave out a
part of it. In every one of them, all distinct terms that a document has there
give one hash, so two texts agree where none of their differing terms is left.

The fullest lexicons keep seven eighths of the terms and recognise copies with
small edits, the next ones half as many each time, down to a few terms, where
texts with only parts in common still agree. How far up they agree tells how
alike the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from techpulse.llm.words import mix, slices, words

#: Lexicons of each size, and sizes; each size keeps half the terms of the one before.
LEXICONS, SIZES = 32, 14
#: Terms hashed at once.
TERMS_AT_ONCE = 1 << 13
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 1 << 20
_FIRST_KEY = -(1 << 63)
_SERIES = mix(np.arange(1, LEXICONS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class TermBand:
    """Least and largest share of documents that have a term of the lexicon."""

    least: float = 5e-4
    most: float = 0.1


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0))
        return pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(n.astype(np.int32))], names=["term", "n"])

    for batch in batches:
        for part in slices(batch.column(0)):
            found = words(part, fold_case=True)
            held += [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            size += sum(map(len, held[len(held) - len(found.bounds) + 1:]))
            if size > 8 * COUNTED_TERMS:
                yield counted()
                held, size = [], 0
    yield counted()


def band_lexicon(docs: DataFrame, band: TermBand) -> np.ndarray:
    """Sorted hashes of the terms whose share of ``docs`` lies in the band: at most
    the mean number of distinct terms in a document, divided by ``band.least``."""
    total = docs.count()
    counts = docs.select(F.col("text").cast("string")).mapInArrow(_term_counts, "term bigint, n int")
    terms = counts.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n").between(band.least * total, band.most * total))
    return np.sort(terms.select("term").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def _hashes(terms: np.ndarray) -> np.ndarray:
    """8-bit hashes of the terms that each lexicon keeps, one row a size, 0 where it keeps none.

    A term draws a number for each series of lexicons, which tells how many of the
    sizes keep it. Terms are added up as 32-bit numbers, which floats hold exactly.
    """
    total = np.zeros((SIZES + 1) * LEXICONS, np.uint64)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        some = mix(terms[at:at + TERMS_AT_ONCE])
        drawn = (some[:, None] * _SERIES >> np.uint64(32)) + 0.5
        sizes = np.minimum(np.frexp(0.875 * 2.0 ** 32 / drawn)[1], SIZES)
        values = np.repeat(((some >> np.uint64(32)) | np.uint64(1)).astype(float), LEXICONS)
        total += np.bincount((sizes * LEXICONS + np.arange(LEXICONS)).ravel(), values, len(total)).astype(np.uint64)
    total = np.cumsum(total.reshape(-1, LEXICONS)[:0:-1], 0)[::-1]
    return np.where(total > 0, mix(total) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def fingerprints(texts: list[str], lexicon: np.ndarray) -> list[np.ndarray]:
    """The hashes of each text in all randomised lexicons. A text without terms of
    the lexicon is described by all its terms."""
    out = []
    for part in slices(pa.array(texts, pa.large_string())):
        found = words(part, fold_case=True)
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            every = np.unique(found.hashes[a:b])
            at = np.minimum(np.searchsorted(lexicon, every), max(0, len(lexicon) - 1))
            terms = every[lexicon[at] == every] if len(lexicon) else every[:0]
            out.append(_hashes(terms if len(terms) else every))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: about the part of both texts' terms that they share.

    Texts with u terms of which d differ agree in lexicons that keep some of the u
    and none of the d: those of about log2(u / d) sizes. Equal fingerprints have 1.
    """
    if np.array_equal(a, b):
        return 1.0
    return 1.0 - 2.0 ** -(((a == b) & (a > 0)).sum() / LEXICONS)


def compare_with_next(docs: DataFrame, band: TermBand = TermBand()) -> DataFrame:
    """Fingerprint every document, an edited copy and compare them.

    The edited copy has the last half of the text (rounded down, in code points)
    replaced by as much of the beginning of the next document by ``doc_id``, or
    all of it; the first document follows the last. Returns ``doc_id``,
    ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next``. Null texts are empty. A null ``doc_id`` comes
    first, and rows that share one are ordered by text.
    """
    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(band_lexicon(docs, band))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_FIRST_KEY)).alias("key"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = np.unique(rows.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 10_000).alias("b")).first().b or [])

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    placed = rows.withColumn("part", range_of("key"))
    heads = sorted((r.key, r.part) for r in placed.groupBy("part").agg(F.min("key").alias("key")).collect())
    before = [[key, part] for (key, _), (_, part) in zip(heads[1:] + heads[:1], heads)]
    follows = spark.createDataFrame(before, "key bigint, follows int")
    first_texts = rows.where(F.col("key").isin([k for k, _ in heads])).groupBy("key").agg(F.min("text").alias("text"))
    tails = first_texts.join(F.broadcast(follows), "key").select(
        F.lit(None).cast("bigint").alias("doc_id"), "text", "key", F.col("follows").alias("part"), F.lit(True).alias("tail"))
    ranges = placed.withColumn("tail", F.lit(False)).union(tails).repartitionById(n, F.col("part")).sortWithinPartitions(
        "tail", "key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        ids, texts, known = [], [], []

        def finish() -> pa.RecordBatch:
            nonlocal ids, texts, known
            known += fingerprints(texts[len(known):], lexicon.value)
            edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
            changed = fingerprints(edited, lexicon.value)
            columns = [ids[:-1], [len(t) for t in texts[:-1]], edited, [k.tobytes().hex() for k in known[:-1]],
                       [k.tobytes().hex() for k in changed], list(map(likeness, known, changed)), list(map(likeness, known, known[1:]))]
            ids, texts, known = ids[-1:], texts[-1:], known[-1:]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            size = 0
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > 1 << 21:
                    yield finish()
                    size = 0
            yield finish()

    return ranges.select("doc_id", "text").mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
