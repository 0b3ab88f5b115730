"""Judging URLs by host and path rules with a sort-merge range join.

Reversed, a host's labels make a key (``a.example.net`` becomes
``net.example.a.``) under which a host and its subdomains are one interval. URLs
and rules are dealt into key ranges, each rule to every range that its interval
meets, and sorted. One sweep over a range keeps a stack of the rules whose
intervals are open: those of the current host and its parents.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from techpulse.llm.tables import hashed_sample

#: URLs that are looked at to place the borders between ranges.
SAMPLE_ROWS = 10_000
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


class OpenRules:
    """The stack of a sweep: host keys, each a prefix of the next, with their rules by path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        rules[path] = max(rules.get(path, ("", "")), (rule, verdict))

    def longest(self, path: str) -> tuple[str, str] | None:
        """The longest open rule whose path begins ``path``; of equals, that of the narrower host."""
        best = None
        for _, rules in reversed(self.stack):
            for length in sorted({len(p) for p in rules}, reverse=True):
                found = rules.get(path[:length]) if length <= len(path) else None
                if found:
                    best = found if best is None or len(found[0]) > len(best[0]) else best
                    break
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains if the URL's path starts with the rule's. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path, null if none fits) and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path. Of two rules
    for the same host and path the larger verdict in text order counts (``block``).
    Repeated rows are judged each; a frequent URL is spread over several ranges.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def key_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(u) for u in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in ([h for h, _ in parts], [p for _, p in parts],
                                                                       [host_key(h) + p for h, p in parts]))],
                names=["page_id", "host", "path", "key"])

    urls = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string")).mapInArrow(
        key_urls, "page_id bigint, host string, path string, key string")
    sample = sorted(r.key for r in hashed_sample(urls, SAMPLE_ROWS, pages.count(), "page_id", "key").select("key").collect())
    borders = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.udf("array<int>")
    def ranges_of_rule(host: str) -> list[int]:
        key = host_key((host or "").translate(_LOWER))
        return list(range(bisect_left(borders, key), bisect_right(borders, key + "\U0010FFFF") + 1))

    @F.arrow_udf("int")
    def range_of_url(keys: pa.Array, ids: pa.Array) -> pa.Array:
        out = []
        for key, page in zip(keys.to_pylist(), ids.to_pylist()):
            low, high = bisect_left(borders, key), bisect_right(borders, key)
            out.append(low + zlib.crc32(str(page).encode()) % (high - low + 1))
        return pa.array(out, pa.int32())

    @F.udf("string")
    def key_of_rule(host: str) -> str:
        return host_key((host or "").translate(_LOWER))

    opening = rules.select(F.explode(ranges_of_rule("host")).alias("part"), key_of_rule("host").alias("key"), F.lit(0).alias("kind"),
                           F.lit(None).cast("bigint").alias("page_id"), "host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    asking = urls.select(range_of_url("key", "page_id").alias("part"), "key", F.lit(1).alias("kind"), "page_id", "host", "path",
                         F.lit(None).cast("string").alias("verdict"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules = OpenRules()
        for batch in batches:
            rows = []
            for key, kind, page, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    open_rules.open(key, path, (host or "") + path, verdict)
                else:
                    open_rules.move_to(key)
                    rows.append((page, host, path, *(open_rules.longest(path) or (None, default))))
            kinds = [pa.int64()] + [pa.string()] * 4
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    dealt = opening.union(asking).repartitionById(ranges, F.col("part")).sortWithinPartitions("key", "kind")
    return dealt.select("key", "kind", "page_id", "host", "path", "verdict").mapInArrow(
        sweep, "page_id bigint, host string, path string, rule string, verdict string")
