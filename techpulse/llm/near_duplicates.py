"""Near-duplicate documents by one-permutation MinHash.

1. Each text becomes its set of hashed word shingles. One hash of every shingle
   fills ``bands * rows`` bins with their smallest value; an empty bin borrows
   from a filled one picked by hashing (optimal densification), so two sets
   agree in a bin with the probability of their Jaccard similarity.
2. Equal sets are one node from here on. Nodes that agree in a whole band share
   a bucket, and each is tied only to the bucket's smallest node: a star, so
   candidate pairs stay below nodes times bands, whatever a bucket's size.
3. Links are confirmed on full sets, star by star. Nodes close to the centre are
   linked to it; each of the others is compared with the whole star, since it
   may resemble a member that the centre does not. A large star is cut into
   blocks, and each pair of blocks is a task of its own. Only links leave a task.
4. Connected components of the links are the groups.

With 32 bands of 6 rows a pair of similarity 0.85 is missed with a probability
under 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from techpulse.llm.components import connected_components
from techpulse.llm.tables import Scratch
from techpulse.llm.words import mix, slices, words

#: Shingles and members in a block of a star; two blocks and the centre meet in a task.
BLOCK_SHINGLES, BLOCK_MEMBERS = 1 << 20, 1 << 12
_SHINGLE = np.random.default_rng(7).integers(1, 1 << 64, 64, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Words per shingle, the least similarity in percent, and the signature's shape."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text. A text of fewer than
    ``k`` words has one shingle, one without words none."""
    for part in slices(column):
        found = words(part, fold_case=True)
        h, bounds = found.hashes, found.bounds
        full = np.zeros(max(0, len(h) - k + 1), np.uint64)
        for j in range(k):
            full += mix(h[j:len(h) - k + 1 + j] ^ _SHINGLE[j]) if len(full) else full
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi - lo >= k:
                yield np.unique(mix(full[lo:hi - k + 1]))
            else:
                short = sum((mix(h[lo + j:lo + j + 1] ^ _SHINGLE[j]) for j in range(hi - lo)), np.zeros(int(hi > lo), np.uint64))
                yield mix(short + np.uint64(hi - lo))


@cache
def _borrowing_order(bins: int, attempt: int, n: int) -> np.ndarray:
    """From which bins each bin borrows, at ``n`` attempts after the first ``attempt``."""
    at = np.arange(bins, dtype=np.uint64)[:, None] * np.uint64(1 << 24) + np.arange(attempt + 1, attempt + n + 1, dtype=np.uint64)
    return (mix(at) % np.uint64(bins)).astype(np.int32)


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the densified one-permutation signature of a non-empty set."""
    bins = bands * rows
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)  # ascending, as the set is sorted
    first = np.flatnonzero(np.diff(at, prepend=np.uint64(bins)))
    filled, least = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    filled[at[first]], least[at[first]] = True, shingles[first]
    source, empty, attempt, tried = np.arange(bins), np.flatnonzero(~filled), 0, 8
    while len(empty):
        order = _borrowing_order(bins, attempt, tried)[empty]
        found = filled[order]
        first, borrows = found.argmax(1), found.any(1)
        source[empty[borrows]] = order[borrows, first[borrows]]
        empty, attempt, tried = empty[~borrows], attempt + tried, 4 * tried
    grid = least[source].reshape(bands, rows) * _SHINGLE[:rows]
    return mix(grid.sum(1) + np.arange(bands, dtype=np.uint64))


def sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """``doc_id``, a hash of the text, the size of its shingle set, the set's hash (null if empty) and its band keys."""
    k, bands, rows = settings.shingle_words, settings.bands, settings.rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for s in shingle_sets(batch.column(1), k):
                sizes.append(len(s))
                nodes.append(int(mix(s ^ _SHINGLE[9]).sum().astype(np.int64)) if len(s) else None)
                keys.append(band_keys(s, bands, rows).astype(np.int64) if len(s) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "n_shingles", "node", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, bands array<bigint>")


def _links_in(star: list[tuple[int, bool, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that join up the members of a star, given as (node, is centre, set)."""
    star.sort(key=lambda m: not m[1])
    sizes = np.array([len(s) for _, _, s in star])
    value, owner = np.concatenate([s for _, _, s in star]), np.repeat(np.arange(len(star)), sizes)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]

    def like(i: int) -> np.ndarray:
        lo = np.searchsorted(value, star[i][2], "left")
        n = np.searchsorted(value, star[i][2], "right") - lo
        at = np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(star))
        return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

    group = np.arange(len(star))
    links, near_centre = [], np.zeros(len(star), bool)
    for i in range(len(star)):
        if near_centre[i]:
            continue
        linked = like(i)
        if i == 0:
            near_centre[linked] = True
        for j in linked[group[linked] != group[i]]:
            if group[j] != group[i]:
                links.append((star[i][0], star[j][0]))
                group[group == group[j]] = group[i]
    return links


def _confirm(percent: int):
    """Stream sorted star rows and emit the links of each complete star."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, star, links = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("centre", "low", "high")))
            for now, node, shingles in zip(keys, batch.column("node").to_pylist(), batch.column("shingles")):
                if now != key:
                    links += _links_in(star, percent) if len(star) > 1 else []
                    key, star = now, []
                star.append((node, node == now[0], np.frombuffer(shingles.as_buffer(), np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])
            links = []
        if len(star) > 1:
            links = _links_in(star, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % Jaccard similarity.

    Reads ``doc_id`` and ``text`` only. Returns, for every row, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of its group),
    ``kept`` (whether that is its own) and ``text_hash`` (to tell rows of one id apart). Null and wordless texts have no
    shingles and form no links: each is its own group. Rows that repeat a
    ``doc_id`` are judged each by its own text; a null ``doc_id`` never names a
    group unless all of the group's are null, and is then not kept.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    k, percent = settings.shingle_words, settings.percent
    rows = scratch.save(sketches(docs, settings))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    placed = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    centres = placed.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = scratch.save(placed.join(centres, "bucket").where("node <> centre").select("centre", "node", "n_shingles").distinct())

    blocks = stars.groupBy("centre").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)).alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda j: F.struct(
        F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    members = stars.join(blocks, "centre").select("centre", "node", F.explode(pairs).alias("p")).select("centre", "node", "p.*")
    places = members.union(members.select("centre", F.col("centre").alias("node"), "low", "high").distinct())

    wanted = stars.select("node").union(stars.select("centre")).distinct()
    owners = rows.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = scratch.save(_full_sets(docs, owners, k))
    tasks = places.join(sets, "node").repartition("centre", "low", "high").sortWithinPartitions("centre", "low", "high")
    links = tasks.select("centre", "low", "high", "node", "shingles").mapInArrow(_confirm(percent), "a bigint, b bigint")

    groups = connected_components(links, scratch)
    ids = nodes.select("node", "doc_id").join(groups, "node")
    named = ids.join(ids.groupBy("component").agg(F.min("doc_id").alias("linked_id")), "component").select("node", "linked_id")
    alone = nodes.select("node", F.col("doc_id").alias("first_id"))
    found = rows.select("doc_id", "text_hash", "n_shingles", "node").join(alone.join(named, "node", "left"), "node", "left")
    component = F.coalesce("linked_id", "first_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "text_hash")


def keep_one_of_each_group(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """``docs`` without the rows that are not ``kept``, and without exact repeats of an id and its text.

    Texts without words are kept, and so are rows without an id.
    """
    groups = near_duplicate_groups(docs, settings)
    dropped = groups.where("NOT kept AND doc_id IS NOT NULL").select("doc_id", "text_hash").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    return keyed.join(dropped, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def _full_sets(docs: DataFrame, owners: DataFrame, k: int) -> DataFrame:
    """The whole shingle set of every node in ``owners``, from the text of one document that has it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, nodes, sets = batch.column(0).to_pylist(), [], []
            for node, s in zip(wanted, shingle_sets(batch.column(1), k)):
                if len(s) and int(mix(s ^ _SHINGLE[9]).sum().astype(np.int64)) == node:
                    nodes.append(node)
                    sets.append(s.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    joined = texts.join(owners, F.equal_null(texts.doc_id, owners.doc_id)).select("node", "text")
    return joined.mapInArrow(build, "node bigint, shingles binary").dropDuplicates(["node"])
