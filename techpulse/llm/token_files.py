"""Token ids in raw binary files, found by document through a minimal perfect hash.

A *shard* holds nothing but ids, document after document in ascending order of
``doc_id``, each id an unsigned little-endian number of ``width`` bytes. An *index
part* covers the documents whose key hashes to it: a minimal perfect hash gives
every key a slot of its own, and the slot holds the key's fingerprint and where its
ids lie. A lookup is one hash, one comparison and one read, however many documents
there are. Both lists of files are tables, written last, so files of failed or
repeated tasks are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from techpulse.llm.byte_bpe import ByteBpe
from techpulse.llm.tables import Scratch
from techpulse.llm.words import mix
from techpulse.session import shared_file

#: Bytes of payload after which a shard is closed.
SHARD_BYTES = 64 << 20
#: Keys in an index part, about.
PART_KEYS = 1 << 16
#: Bytes read at once from a shard, and bytes of ids in a batch of rows.
READ_BYTES = 2 << 20
_LEVEL, _MARK = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


class PerfectHash:
    """Numbers ``n`` distinct 64-bit keys from 0 to ``n - 1``, in about four bits a key.

    On each level a key points at one bit. Keys alone on theirs set it; the others
    go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls._bit(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.empty(0, "<u8"))

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _LEVEL % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or that of another key, for one that was not given."""
        out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + self._bit(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + below)[found]
            left, base = left[~found], base + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """What a slot remembers of its key, independent of the bits that the hash looks at."""
    return (mix(keys ^ _MARK) >> np.uint64(32)).astype(np.uint32)


def index_part(keys: np.ndarray, known: np.ndarray, places: np.ndarray) -> bytes:
    """An index file: ``places`` (shard, offset, length) by key. Rows whose key is not
    ``known`` (null) share the last slot."""
    distinct = np.unique(keys[known])
    table = PerfectHash.of(distinct)
    slot = np.full(len(keys), len(distinct))
    slot[known] = table.numbers(keys[known])
    marks = np.empty(len(distinct), np.uint32)
    marks[table.numbers(distinct)] = fingerprints(distinct)
    order = np.lexsort((places[1], places[0], slot))
    out = io.BytesIO()
    np.savez(out, sizes=table.sizes, words=table.words, marks=marks, places=places[:, order],
             first=np.searchsorted(slot[order], np.arange(len(distinct) + 2)))
    return out.getvalue()


class IndexPart:
    """Looks up keys in one index file."""

    def __init__(self, content: bytes) -> None:
        stored = np.load(io.BytesIO(content))
        self.table, self.marks = PerfectHash(stored["sizes"], stored["words"]), stored["marks"]
        self.first, self.places = stored["first"], stored["places"]

    def find(self, keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every place found: which of ``keys`` it belongs to, and the place."""
        slot = np.where(known, self.table.numbers(keys), len(self.marks))
        held = np.flatnonzero(slot >= 0)
        held = held[~known[held] | (np.append(self.marks, 0)[slot[held]] == fingerprints(keys[held]))]
        lo, n = self.first[slot[held]], np.diff(self.first)[slot[held]]
        at = np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.repeat(held, n), self.places[:, at]


@dataclass(frozen=True)
class TokenFileSettings:
    """Path of the tokenizer file and the id that ends a document."""

    tokenizer: str
    end_id: int = 2


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files: its shards and the parts of its index."""

    spark: SparkSession
    folder: str

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema("shard bigint, path string, width int, start bigint, tokens bigint").parquet(f"{self.folder}/shards")

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema("part bigint, index string, parts bigint").parquet(f"{self.folder}/index")


def _write_shards(settings: TokenFileSettings, folder: str, shard_bytes: int):
    """Encode documents in the order they come and write their ids; return where each lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, shard, out, path = ByteBpe(settings.tokenizer), (TaskContext.get().partitionId() << 32) - 1, None, ""
        width, end = coder.dtype.itemsize, np.array([settings.end_id], coder.dtype).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    shard, name = shard + 1, f"{folder}/{uuid.uuid4().hex}.ids"
                    system, path = shared_file(name)
                    system.create_dir(path.rsplit("/", 1)[0])
                    out = system.open_output_stream(path, compression=None)
                payload = coder.encode(text.as_py() or "").tobytes() + end
                rows.append((doc, shard, name, width, out.tell() // width, len(payload) // width))
                out.write(payload)
                if out.tell() >= shard_bytes:
                    out.close()
                    out = None
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                             names=["doc_id", "shard", "path", "width", "offset", "length"])
        if out is not None:
            out.close()

    return run


def _keys(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), ids.is_valid().to_numpy(zero_copy_only=False)


def write_token_files(docs: DataFrame, settings: TokenFileSettings, shard_bytes: int = SHARD_BYTES, part_keys: int = PART_KEYS) -> TokenFiles:
    """Encode all of ``docs`` (``doc_id``, ``text``) and write their ids with an index.

    Every document ends with ``end_id``; a null or empty text is that id alone. Rows
    that repeat a ``doc_id``, or have none, are all stored and found together. The
    files lie in a new folder under the shared work folder.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "token_files")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    places = scratch.save(ordered.mapInArrow(_write_shards(settings, f"{scratch.folder}/payload", shard_bytes),
                                             "doc_id bigint, shard bigint, path string, width int, offset bigint, length bigint"))

    # One row a shard: few, however many documents they hold.
    sizes = places.groupBy("shard").agg(F.first("path").alias("path"), F.first("width").alias("width"), F.sum("length").alias("tokens"))
    start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    sizes.select("shard", "path", "width", start.alias("start"), "tokens").write.parquet(f"{scratch.folder}/shards")

    parts = max(1, -(-places.count() // part_keys))
    folder = f"{scratch.folder}/parts"

    def build(group: pa.Table) -> pa.Table:
        keys, known = _keys(group["doc_id"].combine_chunks())
        location = f"{folder}/{uuid.uuid4().hex}.npz"
        system, path = shared_file(location)
        system.create_dir(path.rsplit("/", 1)[0])
        with system.open_output_stream(path, compression=None) as out:
            out.write(index_part(keys, known, np.stack([group[c].to_numpy() for c in ("shard", "offset", "length")])))
        return pa.table({"part": group["part"][:1], "index": [location], "parts": [parts]})

    dealt = places.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "shard", "offset", "length")
    dealt.groupBy("part").applyInArrow(build, "part bigint, index string, parts bigint").write.parquet(f"{scratch.folder}/index")
    scratch.drop(places)
    return TokenFiles(spark, scratch.folder)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up keys that are sorted by index file."""
    location, part = None, None
    for batch in batches:
        keys, known = _keys(batch.column(0))
        files, at = batch.column(1).to_pylist(), 0
        while at < len(files):
            if files[at] != location:
                location = files[at]
                system, path = shared_file(location)
                with system.open_input_stream(path, compression=None) as stream:
                    part = IndexPart(stream.read())
            end = next((i for i in range(at, len(files)) if files[i] != location), len(files))
            of, places = part.find(keys[at:end], known[at:end])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, end - at).take(pa.array(of)), *map(pa.array, places)],
                                             names=["doc_id", "shard", "offset", "length"])
            at = end


def _read_payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the ids at places that are sorted by shard and offset."""
    location, file, held, at = None, None, b"", 0

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "n_tokens", "ids"])

    for batch in batches:
        rows, size = [], 0
        for doc, start, path, width, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if path != location:
                system, name = shared_file(path)
                location, file, held, at = path, system.open_input_file(name), b"", 0
            low, high = offset * width, (offset + length) * width
            if low < at or high > at + len(held):
                held, at = file.read_at(max(high - low, READ_BYTES), low), low
            rows.append((doc, start + offset, length, np.frombuffer(held, f"<u{width}", length, low - at).astype("<u4").tobytes()))
            size += 4 * length
            if size > READ_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)


def read_documents(files: TokenFiles, wanted: DataFrame) -> DataFrame:
    """The stored ids of the documents named in ``wanted`` (``doc_id``).

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian 32-bit) for every stored document with such an id; ids
    that were not stored give no row. An absent id is taken for a stored one with a
    probability of one in four billion.
    """
    parts = files.index.agg(F.coalesce(F.max("parts"), F.lit(1))).first()[0]
    keyed = wanted.select(F.col("doc_id").cast("bigint")).distinct().withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    asked = keyed.join(files.index, "part").select("doc_id", "index").repartition("index").sortWithinPartitions("index")
    places = asked.mapInArrow(_look_up, "doc_id bigint, shard bigint, offset bigint, length bigint")
    located = places.join(files.shards, "shard").repartition("shard").sortWithinPartitions("shard", "offset")
    return located.select("doc_id", "start", "path", "width", "offset", "length").mapInArrow(
        _read_payload, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
