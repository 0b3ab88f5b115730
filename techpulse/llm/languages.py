"""Language identification by a recurrent network that labels every byte.

The network learns from the whole texts of a bounded number of documents per language.
A text is read whole, in windows side by side; the probabilities at the positions
of letters are averaged to those of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from techpulse.llm.byte_gru import ByteGru
from techpulse.llm.words import Slice, slices

WINDOW = 64
#: Windows that the network reads side by side.
SIDE_BY_SIDE = 4096
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class LanguageSettings:
    """Largest number of documents to learn from, per language, and least size and
    training steps of the network. It has at least two hidden units a language, and
    training goes on until every window of the sample was seen."""

    documents: int = 400
    hidden: int = 8
    steps: int = 160


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru | None


def learn_languages(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Train on rows of ``docs`` (``doc_id``, ``text``, ``lang``) that have a language.

    Of each language the documents with the smallest hashed ids are taken, up to
    ``settings.documents``, and read whole. Every window that is mostly letters counts.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"))
    rows, place = rows.where("lang IS NOT NULL"), F.xxhash64("doc_id")
    share = F.least(F.lit(1.0), F.lit(2.0 * settings.documents + 100) / F.col("count"))
    counts = F.broadcast(rows.groupBy("lang").count())  # a row per language; rows must not be shuffled by theirs
    early = rows.select("doc_id", "lang").join(counts, "lang").where(place <= share * 2.0 ** 64 - 2.0 ** 63)
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    chosen = early.withColumn("place", F.row_number().over(order)).where(F.col("place") <= settings.documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                raw = (text.as_py() or "").encode()
                pieces = np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW)
                found.append(pieces[_LETTER[pieces].mean(1) > 0.5].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["lang", "windows"])

    texts = rows.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text")
    sample = sorted((r.lang, bytes(r.windows)) for r in texts.mapInArrow(cut, "lang string, windows binary").collect() if r.windows)
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], None)
    windows = _FOLD[np.frombuffer(b"".join(w for _, w in sample), np.uint8).reshape(-1, WINDOW)]
    labels = np.repeat([languages.index(lang) for lang, _ in sample], [len(w) // WINDOW for _, w in sample])
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), np.bincount(labels).max()) for i in range(len(languages))])
    network = ByteGru(len(languages), max(settings.hidden, 2 * len(languages)))
    network.train(windows[even], labels[even], settings.steps)
    return LanguageModel(languages, network)


def _pooled(part: Slice, network: ByteGru) -> np.ndarray:
    """Mean probabilities over the letters of each text, all 0 without letters."""
    length = np.diff(part.offsets)
    count = -(-length // WINDOW)
    padded = np.full((int(count.sum()), WINDOW), 32, np.uint8)
    first = np.cumsum(count) - count
    shift = np.repeat(first * WINDOW - part.offsets[:-1], length)
    padded.ravel()[np.arange(len(part.data)) + shift] = part.data
    sums = np.empty((len(padded), network.weights[5].shape[1]), np.float32)
    for at in range(0, len(padded), SIDE_BY_SIDE):
        x = np.ascontiguousarray(padded[at:at + SIDE_BY_SIDE].T)
        sums[at:at + SIDE_BY_SIDE] = (network.probabilities(_FOLD[x])[0] * _LETTER[x][:, :, None]).sum(0)
    out = np.zeros((len(length), sums.shape[1]))
    np.add.at(out, np.repeat(np.arange(len(length)), count), sums)
    return out / np.maximum(out.sum(1, keepdims=True), 1e-9)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (its probability, 0 to 1) for whole texts.

    A text that is null or has no letter is ``und`` with score 0; so is every text
    where the model has no language.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def label(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in slices(column) if model.network else ():
            for i, p in enumerate(_pooled(part, model.network)):
                own = part.data[part.offsets[i]:part.offsets[i + 1]]
                known = p.any() and (_LETTER[own[own < 128]].any()
                                     or any(map(str.isalpha, own.tobytes().decode())))
                langs.append(model.languages[int(p.argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(p.max())) if known else 0.0)
        if not model.network:
            langs, scores = [UNKNOWN] * len(column), [0.0] * len(column)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return label(text)
