"""The update log of the streaming metrics job and everything derived from it.

The log holds one row per emitted (run, micro-batch, window, term) with the
cumulative count so far and the repositories behind it, or, as the streaming job
writes it, one row per repository (``repo_name``) as well. Replayed micro-batches
repeat rows exactly, so all views first reduce the log to one row per key. A
group's current value is its latest emitted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from techpulse.functions.codecs import snapshot_json
from techpulse.functions.times import iso_utc

LOG_KEY = ["run_id", "batch_id", "window_start", "matched_keyword"]
GROUP_KEY = ["run_id", "window_start", "matched_keyword"]
LOG_COLUMNS = ["run_id", "batch_id", "window_start", "window_end", "matched_keyword", "event_count", "repos"]


def distinct_updates(log: DataFrame) -> DataFrame:
    """One row per emitted (run, batch, window, term): replayed copies of a
    micro-batch are stored once."""
    return log.dropDuplicates(LOG_KEY + ["repo_name"] * ("repo_name" in log.columns))


def sorted_repos(log: DataFrame) -> DataFrame:
    """Sort each ``repos`` list by code point, repeats kept (a null list stays null)."""
    return log.withColumn("repos", F.sort_array("repos"))


def latest_per_group(log: DataFrame) -> DataFrame:
    """Current state of each (run, window, term): window end, count and repos
    of the row with the greatest batch id, and that batch id. Replays change
    nothing because their rows are equal."""
    latest = F.max_by(F.struct("window_end", "event_count", "repos", "batch_id"), "batch_id")
    return (log.groupBy(*GROUP_KEY).agg(latest.alias("last"))
            .select(*GROUP_KEY, "last.window_end", "last.event_count",
                    F.sort_array("last.repos").alias("repos"),
                    F.col("last.batch_id").alias("last_batch_id")))


def final_counts(log: DataFrame) -> DataFrame:
    """Greatest (latest cumulative) count of each (run, window, term)."""
    if "repo_name" in log.columns:
        return final_repo_counts(log).groupBy(*GROUP_KEY).agg(F.sum("n").cast("long").alias("event_count"))
    return log.groupBy(*GROUP_KEY).agg(F.max("event_count").alias("event_count"))


def keyword_totals(log: DataFrame) -> DataFrame:
    """All-time mentions per term, each window's final value counted once."""
    return (final_counts(log).groupBy(F.col("matched_keyword").alias("keyword"))
            .agg(F.sum("event_count").cast("long").alias("count")))


def keyword_totals_reemit(log: DataFrame) -> DataFrame:
    """Legacy totals: every emitted cumulative count summed again (a window
    emitting 2 then 3 adds 5). Replayed batches count once."""
    return (distinct_updates(log).groupBy(F.col("matched_keyword").alias("keyword"))
            .agg(F.sum("event_count").cast("long").alias("count")))


def final_repo_counts(log: DataFrame) -> DataFrame:
    """Latest number of mentions ``n`` of each (run, window, term, repository).
    From a log with repository lists, one row per list entry."""
    if "repo_name" in log.columns:
        return (log.groupBy(*GROUP_KEY, F.col("repo_name").alias("repository"))
                .agg(F.max("event_count").alias("n")))
    latest = F.max_by("repos", "batch_id")
    return (log.groupBy(*GROUP_KEY).agg(latest.alias("repos"))
            .select(*GROUP_KEY, F.explode("repos").alias("repository"), F.lit(1).cast("long").alias("n")))


def repo_totals(log: DataFrame, by_run: bool = False) -> DataFrame:
    """All-time mentions per repository (case-sensitive names)."""
    keys = ["run_id", "repository"] if by_run else ["repository"]
    return final_repo_counts(log).groupBy(*keys).agg(F.sum("n").cast("long").alias("count"))


def grand_total(log: DataFrame) -> DataFrame:
    """One row: the sum of all term totals, 0 for an empty log."""
    return final_counts(log).agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total"))


def batch_keyword_totals(log: DataFrame) -> DataFrame:
    """Per (run, batch, term): the emitted counts summed over windows."""
    return (distinct_updates(log).groupBy("run_id", "batch_id", "matched_keyword")
            .agg(F.sum("event_count").cast("long").alias("batch_count")))


def batch_repo_totals(log: DataFrame) -> DataFrame:
    """Per (run, batch, repository): occurrences in the batch's emitted lists."""
    return (distinct_updates(log)
            .select("run_id", "batch_id", F.explode("repos").alias("repository"))
            .groupBy("run_id", "batch_id", "repository")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def batch_totals(log: DataFrame) -> DataFrame:
    """Per (run, batch): the sum of all emitted counts (mentions, not events)."""
    return (distinct_updates(log).groupBy("run_id", "batch_id")
            .agg(F.sum("event_count").cast("long").alias("ai_event_count")))


def batch_snapshots(log: DataFrame, snapshot_time=None) -> DataFrame:
    """One timeline snapshot per (run, batch): its total and the full
    term -> count map. ``snapshot_time`` defaults to the processing time."""
    clock = snapshot_time if snapshot_time is not None else F.current_timestamp()
    per_term = batch_keyword_totals(log)
    return (per_term.groupBy("run_id", "batch_id")
            .agg(F.sum("batch_count").cast("long").alias("ai_event_count"),
                 F.map_from_entries(F.array_sort(F.collect_list(
                     F.struct("matched_keyword", "batch_count")))).alias("top_keywords_in_batch"))
            .select("run_id", "batch_id", clock.alias("snapshot_time"), "ai_event_count",
                    "top_keywords_in_batch"))


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots as the JSON text stored in the timeline."""
    entry = snapshot_json(iso_utc("snapshot_time"), F.col("batch_id"), F.col("ai_event_count"),
                          F.col("top_keywords_in_batch"))
    return snapshots.select("run_id", "batch_id", entry.alias("entry"))


def overcount_audit(log: DataFrame) -> DataFrame:
    """Per term: exact total, legacy re-summed total and their difference."""
    exact = keyword_totals(log).withColumnRenamed("count", "exact_count")
    reemit = keyword_totals_reemit(log).withColumnRenamed("count", "reemit_count")
    return (reemit.join(exact, "keyword", "left")
            .select("keyword", F.coalesce("exact_count", F.lit(0)).cast("long").alias("exact_count"),
                    "reemit_count",
                    (F.col("reemit_count") - F.coalesce("exact_count", F.lit(0))).cast("long").alias("overcount")))


def replayed_batches(log: DataFrame) -> DataFrame:
    """Micro-batches stored more than once: rows of the batch, distinct rows
    and the surplus. Batches without repeated rows are absent."""
    copies = log.groupBy(*LOG_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("run_id", "batch_id")
            .agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.col("copies") - 1).cast("long").alias("extra_rows"))
            .filter(F.col("extra_rows") > 0))


def to_csv_rows(log: DataFrame) -> DataFrame:
    """The update log flattened for CSV: distinct rows, the repository list as
    one JSON array text."""
    return (distinct_updates(log)
            .select("run_id", "batch_id", "window_start", "window_end", "matched_keyword", "event_count",
                    F.to_json(F.sort_array("repos")).alias("repos_text")))


def from_csv_rows(rows: DataFrame) -> DataFrame:
    """Inverse of ``to_csv_rows``: the repository list decoded again."""
    return rows.withColumn("repos", F.from_json("repos_text", "array<string>"))


def merge_state(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert updates into the current-state table keyed by (run, window, term).

    The state has the shape of ``latest_per_group``; it is turned back into log
    rows (its ``last_batch_id`` as ``batch_id``) and the greatest batch id wins,
    so merging the log in any split gives the same table, and merging a replayed
    batch again changes nothing.
    """
    rows = updates.select(*LOG_COLUMNS)
    if state is not None:
        rows = rows.unionByName(state.select(
            "run_id", F.col("last_batch_id").alias("batch_id"), "window_start", "window_end",
            "matched_keyword", "event_count", "repos"))
    return latest_per_group(rows).select(
        "run_id", "window_start", "matched_keyword", "window_end", "event_count", "repos", "last_batch_id")
