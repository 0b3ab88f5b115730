"""Event-time aggregates of the mention fact table.

Counts group on (window, term) or finer keys and combine map-side, so one
skewed repository or term never lands whole in a single task. Repository
lists are rebuilt from per-repository counts, so a name crosses the shuffle
once per (window, term, repository) instead of once per mention.

Overlapping windows are added up from panes: the longest stretches of time that
every window holds whole or not at all. A mention is counted once, in its pane,
however many windows contain it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from techpulse.functions.codecs import sorted_repeated
from techpulse.functions.times import utc_day

ONE_MINUTE = "1 minute"


_MICROSECONDS = {"microsecond": 1, "millisecond": 1000, "second": 10**6, "minute": 60 * 10**6, "hour": 3600 * 10**6,
                 "day": 86400 * 10**6, "week": 7 * 86400 * 10**6}


def _microseconds(interval: str) -> int:
    """Length of an interval such as ``1 hour 30 minutes``."""
    parts = re.findall(r"(\d+)\s+([a-z]+)", interval.lower())
    return sum(int(n) * _MICROSECONDS[unit.removesuffix("s")] for n, unit in parts)


def _counts(mention_rows: DataFrame, keys: list[str], length: str, slide: str | None) -> DataFrame:
    pane = f"{math.gcd(_microseconds(length), _microseconds(slide))} microseconds" if slide else length
    counts = (mention_rows.groupBy(F.window("event_time", pane).alias("window"), *keys)
              .agg(F.count(F.lit(1)).alias("event_count")))
    if slide:
        counts = (counts.withColumn("pane_start", F.col("window.start"))
                  .groupBy(F.window("pane_start", length, slide).alias("window"), *keys)
                  .agg(F.sum("event_count").alias("event_count")))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "event_count")


def window_counts(mention_rows: DataFrame, length: str = ONE_MINUTE, slide: str | None = None) -> DataFrame:
    """Mentions per (event-time window, term). Windows are half-open and
    aligned to the epoch; with a shorter ``slide`` a mention counts in every
    window containing it."""
    return _counts(mention_rows, ["matched_keyword"], length, slide)


def window_repo_counts(mention_rows: DataFrame, length: str = ONE_MINUTE, slide: str | None = None) -> DataFrame:
    """Mentions per (window, term, repository name): the grain from which term
    totals and repository totals both follow by summing."""
    return _counts(mention_rows, ["matched_keyword", "repo_name"], length, slide)


def window_counts_with_repos(mention_rows: DataFrame, length: str = ONE_MINUTE,
                             slide: str | None = None) -> DataFrame:
    """Per (window, term): ``event_count`` and ``repos``, the repository name of
    every mention, repeats kept, sorted by code point.

    Two aggregation steps: counts per (window, term, repository) first, then
    one ``(name, n)`` pair per repository per group, expanded at the end.
    """
    per_repo = window_repo_counts(mention_rows, length, slide)
    return (per_repo.groupBy("window_start", "window_end", "matched_keyword")
            .agg(F.sum("event_count").alias("event_count"),
                 F.collect_list(F.struct(F.col("repo_name").alias("name"),
                                         F.col("event_count").alias("n"))).alias("pairs"))
            .select("window_start", "window_end", "matched_keyword",
                    F.col("event_count").cast("long").alias("event_count"),
                    sorted_repeated(F.col("pairs")).alias("repos")))


def daily_counts(mention_rows: DataFrame) -> DataFrame:
    """Mentions per (UTC day, term)."""
    return (mention_rows.groupBy(utc_day("event_time").alias("day"), "matched_keyword")
            .agg(F.count(F.lit(1)).alias("mentions")))


def hourly_profile(annotated: DataFrame) -> DataFrame:
    """Mentions per (UTC hour of day, term), pooled over all days."""
    return annotated.groupBy("hour_utc", "matched_keyword").agg(F.count(F.lit(1)).alias("mentions"))


def term_totals(mention_rows: DataFrame, term_col: str = "matched_keyword") -> DataFrame:
    """Mentions per term."""
    return mention_rows.groupBy(term_col).agg(F.count(F.lit(1)).alias("mentions"))
