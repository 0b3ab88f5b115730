"""Packing documents into fixed-length training sequences along a space-filling curve.

A document's token counts, hashed into a fixed number of dimensions, are
projected at random to three coordinates. Their Hilbert key orders documents so
that similar ones are neighbours. Spark sorts by that key across the cluster, and
each partition then fills sequences with its documents in that order, cutting
where a sequence is full. Only a partition's last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from techpulse.llm.byte_bpe import ByteBpe
from techpulse.llm.tables import Scratch

HASH_DIMENSIONS = 256
CURVE_DIMENSIONS = 3
CURVE_BITS = 16
#: Bytes of ids in a batch of packed pieces.
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Path of the tokenizer file, the id that ends a document, and tokens per sequence."""

    tokenizer: str
    end_id: int = 0
    length: int = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (one per row, ``bits`` bits each).

    Gray-code form: from the highest bit down, a set bit reflects the lower bits
    of the first axis, a clear one exchanges them with those of its own axis.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    for before, axis in zip(axes[:-1], axes[1:]):
        axis ^= before
    flip = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    key = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _tokenize(settings: PackingSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(settings.tokenizer)
        end = np.array([settings.end_id], coder.dtype).tobytes()
        random = np.random.default_rng(11)
        bucket = random.integers(0, HASH_DIMENSIONS, coder.size)
        weight = np.log2(np.arange(coder.size) + 2)  # later merges are rarer and say more
        project = random.normal(size=(HASH_DIMENSIONS, CURVE_DIMENSIONS))
        for batch in batches:
            rows, vectors = [], np.zeros((len(batch), HASH_DIMENSIONS))
            for i, text in enumerate(batch.column(1)):
                ids = coder.encode(text.as_py() or "")
                rows.append(ids.tobytes() + end)
                vectors[i] = np.sqrt(np.bincount(bucket[ids], weight[ids], HASH_DIMENSIONS))
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            flat = np.clip((vectors @ project / 4 + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hilbert_keys(flat, CURVE_BITS)), pa.array(rows, pa.binary()),
                 pa.array(np.full(len(batch), coder.dtype.itemsize, np.int32))],
                names=["doc_id", "curve", "ids", "width"])

    return run


def _fill(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        sequence, offset, held, rows = TaskContext.get().partitionId() << 40, 0, 0, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc, raw, width in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.frombuffer(raw.as_buffer(), f"<u{width}").astype("<u4")
                start = 0
                while start < len(ids):
                    n = min(length - offset, len(ids) - start)
                    rows.append((doc, start, n, len(ids), sequence, offset, ids[start:start + n].tobytes()))
                    start, offset, held = start + n, offset + n, held + 4 * n
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    held, rows = 0, []
        if rows:
            yield batch_of(rows)

    return run


def pack_sequences(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in
    the sequence and ``ids`` (little-endian 32-bit). A null or empty text is its
    end id alone. Rows that repeat, or have a null ``doc_id``, are packed like others.
    """
    curve = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _tokenize(settings), "doc_id bigint, curve bigint, ids binary, width int")
    curve = Scratch(docs.sparkSession, "packing").save(curve)  # sorting by range reads its input twice
    ordered = curve.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.select("doc_id", "ids", "width").mapInArrow(
        _fill(settings.length), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, ids binary")
