"""How quality filters interact: what each removes in every possible order.

The documents of a part (a source, say) are cut into ranges of ascending ids, and a
range keeps one posting list per filter: the sorted numbers of the documents that
fail it. What an order of filters removes follows from unions of these lists. A
galloping k-way merge computes them range by range, Spark adds up their sizes, and
no list of a whole part is ever held in one place. Posting lists are written once;
auditing them again does not read a text.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from techpulse.llm.tables import Scratch

#: Documents in a range.
RANGE_ROWS = 1 << 16
#: Texts that make up at least this share of all rows are joined apart; there are at most as many as its inverse.
_FREQUENT = 1000
_WORD = r"[^\x20\x09-\x0D]+"


def gallop(ids: Sequence[int], at: int, limit: int) -> int:
    """The first place from ``at`` on whose id is not below ``limit``: steps double until one goes too far."""
    step = 1
    while at + step < len(ids) and ids[at + step] < limit:
        at, step = at + step, 2 * step
    return bisect_left(ids, limit, at, min(at + step + 1, len(ids)))


def union(lists: Sequence[Sequence[int]]) -> list[int]:
    """The ids in any of several sorted lists: whole stretches are copied up to the next id of another list."""
    heads, out = [(ids[0], i, 0) for i, ids in enumerate(lists) if len(ids)], []
    heapq.heapify(heads)
    while heads:
        _, i, at = heads[0]
        ids = lists[i]
        if len(heads) == 1:
            out += ids[at:]
            break
        limit = min(h[0] for h in heads[1:3])
        end = gallop(ids, at, limit)
        out += ids[at:end]
        end += end < len(ids) and ids[end] == limit  # the other list brings it
        heapq.heapreplace(heads, (ids[end], i, end)) if end < len(ids) else heapq.heappop(heads)
    return out


def difference(ids: Sequence[int], others: Sequence[int]) -> list[int]:
    """The ids of one sorted list that are not in another."""
    out, at, next_other = [], 0, 0
    while at < len(ids) and next_other < len(others):
        next_other = gallop(others, next_other, ids[at])
        if next_other < len(others):
            end = gallop(ids, at, others[next_other])
            out += ids[at:end]
            at = end + (end < len(ids) and ids[end] == others[next_other])
    return out + list(ids[at:])


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on whole texts; true where a text fails. Null reads as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats_earlier(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` with ``repeats``: whether a row with a smaller ``order`` has the same ``key``.

    Keys that hold a thousandth of all rows are few and are broadcast, so that no
    task receives all rows of one.
    """
    groups = rows.groupBy(key).agg(F.min(order).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    frequent = F.col("n") * _FREQUENT > rows.count()
    marked = rows.join(F.broadcast(groups.where(frequent).select(key, F.col("earliest").alias("of_frequent"))), key, "left")
    # Rows that have their answer get a key of their own and are spread.
    spread = F.when(F.col("of_frequent").isNull(), F.col(key)).otherwise(F.concat(F.lit("-"), F.monotonically_increasing_id()))
    other = groups.where(~frequent).select(F.col(key).alias("other_key"), "earliest")
    found = marked.withColumn("own_key", spread).join(other, F.col("own_key") == F.col("other_key"), "left")
    return found.withColumn("repeats", F.coalesce(F.coalesce("of_frequent", "earliest") < F.col(order), F.lit(False))).select(*rows.columns, "repeats")


def posting_lists(rows: DataFrame, names: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Sorted lists of the rows for which each of the boolean columns ``names`` holds.

    ``rows`` has ``part`` (not null) and ``doc_id``. One row per part and range of
    ids: ``part``, ``first_id``, ``documents`` and ``lists``, which has for each name
    the numbers of its documents, counted from the range's first. Rows that repeat a
    ``doc_id`` count each; null counts as the smallest.
    """
    schema = "part string, first_id bigint, documents bigint, lists array<array<int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, n, lists = None, None, 0, []

        def done() -> list[tuple]:
            return [(part, first, n, lists)] if n else []

        for batch in batches:
            out = []
            for now, doc, *flags in zip(*(c.to_pylist() for c in batch.columns)):
                if now != part or n == range_rows:
                    out += done()
                    part, first, n, lists = now, doc, 0, [[] for _ in names]
                for held, flag in zip(lists, flags):
                    if flag:
                        held.append(n)
                n += 1
            if out:
                yield _batch(out)
        if n:
            yield _batch(done())

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["part", "first_id", "documents", "lists"])

    ordered = rows.select("part", "doc_id", *names).repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return ordered.mapInArrow(run, schema)


def union_sizes(lists: DataFrame, filters: int) -> DataFrame:
    """For every part and set of filters: how many documents fail any of them.

    ``lists`` are posting lists whose first ``filters`` are those of the filters and
    the others mark documents. Returns ``part``, ``filters`` (a bit for each),
    ``documents`` and ``sizes``: of the union, and of its share of each marked list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, documents, ids in zip(*(c.to_pylist() for c in batch.columns)):
                for chosen in range(1 << filters):
                    failing = union([ids[i] for i in range(filters) if chosen >> i & 1])
                    marked = [len(failing) - len(difference(failing, m)) for m in ids[filters:]]
                    rows.append((part, chosen, documents, [len(failing), *marked]))
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                             names=["part", "filters", "documents", "sizes"])

    return lists.select("part", "documents", "lists").mapInArrow(run, "part string, filters int, documents bigint, sizes array<bigint>")


def audit(lists: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order of ``filters``.

    ``lists`` are posting lists of ``filters`` and then ``marks``. One row per part,
    ``filter_order`` and ``step``, with document counts: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail it but were removed before),
    ``unique_fails`` (fail no other filter), ``<mark>_lost`` for each mark, and
    ``shapley``, what the filter removes summed over all orders. The number of orders
    is the factorial of that of filters, so this suits up to seven or so.
    """
    k, every = len(filters), (1 << len(filters)) - 1
    sizes = union_sizes(lists, k)
    totals = sizes.groupBy("part", "filters").agg(F.sum("documents").alias("documents"),
                                                  F.array(*[F.sum(F.col("sizes")[i]) for i in range(1 + len(marks))]).alias("sizes"))
    parts = totals.groupBy("part").agg(F.max("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("filters", "sizes"))).alias("unions"))
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = []
        for order in permutations(range(k)):
            before = 0
            for step, i in enumerate(order, 1):
                steps.append(("".join(filters[j] for j in order), step, i, before, before | 1 << i))
                before |= 1 << i
        for batch in batches:
            for part, documents, unions in zip(*(c.to_pylist() for c in batch.columns)):
                size = [u["sizes"] for u in unions]
                shapley = [0] * k
                for _, _, i, before, after in steps:
                    shapley[i] += size[after][0] - size[before][0]
                rows = []
                for order, step, i, before, after in steps:
                    removed, *lost = (b - a for a, b in zip(size[before], size[after]))
                    rows.append((part, order, step, documents - size[after][0], removed, size[1 << i][0] - removed,
                                 size[every][0] - size[every ^ 1 << i][0], *lost, shapley[i]))
                kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=["part", "filter_order", "step", *names])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in names))


def document_posting_lists(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Posting lists of ``docs`` for the filters of ``text_failures``, for ``E`` (the text
    repeats that of a smaller ``doc_id`` anywhere in the table), and for documents
    that ``labels`` (``doc_id``, ``quality``, ``toxic``) marks as good or toxic.

    Null texts and parts read as empty. A document with several labels has a mark if
    any of them gives it; null ids have no label and repeat nothing.
    """
    scratch = Scratch(docs.sparkSession, "filter_audit")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failures = text_failures(F.col("text"))
    judged = scratch.save(docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("doc_id").cast("bigint"),
                                      F.sha2(text, 256).alias("text_hash"), *[c.alias(n) for n, c in failures.items()]))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = repeats_earlier(judged, "text_hash", "doc_id").withColumnRenamed("repeats", "E").join(marks, "doc_id", "left")
    return scratch.save(posting_lists(rows, [*failures, "E", "good", "toxic"]))
