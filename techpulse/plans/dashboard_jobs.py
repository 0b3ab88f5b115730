"""Dashboard figures: leaderboards, KPIs, the activity timeline and the rows
published to the metric store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techpulse.operators import leaderboards as lb
from techpulse.operators import timeline as tl
from techpulse.operators import update_log as ul
from techpulse.plans.inputs import timeline_entries, update_log, vocabulary
from techpulse.functions.times import last_update_text
from techpulse.session import new_run_folder
from techpulse.sources import metrics_store as store

LEADERBOARD_SIZE = 10


def top_keywords(spark: SparkSession, data_dir: str, n: int = LEADERBOARD_SIZE) -> DataFrame:
    return lb.top_n(ul.keyword_totals(update_log(spark, data_dir)), "keyword", n)


def top_repos(spark: SparkSession, data_dir: str, n: int = LEADERBOARD_SIZE) -> DataFrame:
    return lb.top_n(ul.repo_totals(update_log(spark, data_dir)), "repository", n)


def top_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.top_name(ul.keyword_totals(update_log(spark, data_dir)), "keyword")


def select_keywords(spark: SparkSession, data_dir: str, list_name: str = "assistants") -> DataFrame:
    """The top-ten term leaderboard restricted to the terms of a named list."""
    chosen = vocabulary(spark, data_dir, list_name)
    return lb.select_names(top_keywords(spark, data_dir), chosen)


def repo_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.with_repo_links(top_repos(spark, data_dir))


def parse_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.parse_timeline(timeline_entries(spark, data_dir))


def timeline_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.retain_newest(timeline_entries(spark, data_dir)).select("run_id", "write_seq", "entry")


def recent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.recent_timeline(timeline_entries(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.latest_snapshot(timeline_entries(spark, data_dir))


def activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.activity_series(tl.recent_timeline(timeline_entries(spark, data_dir)))


def format_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.format_last_update(tl.latest_snapshot(timeline_entries(spark, data_dir)))


def kpi_figures(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Per run: total, latest snapshot count and its positive delta, top
    term, last update text and a no-data flag.

    The log and the timeline are each read once and reduced to one row per run;
    those rows are then joined.
    """
    per_run = (ul.final_counts(log).groupBy("run_id", F.col("matched_keyword").alias("keyword"))
               .agg(F.sum("event_count").cast("long").alias("count"))
               .groupBy("run_id")
               .agg(F.sum("count").cast("long").alias("total"),
                    F.max(F.struct("count", "keyword"))["keyword"].alias("top_technology")))
    snapshot = F.when(F.col("readable"), F.struct("timestamp", "write_seq", "ai_event_count"))
    latest = tl.decode_entries(tl.retain_newest(entries)).groupBy("run_id").agg(F.max(snapshot).alias("last"))
    total = F.coalesce("total", F.lit(0)).cast("long")
    latest_count = F.coalesce("last.ai_event_count", F.lit(0)).cast("long")
    return (per_run.join(latest, "run_id", "full")
            .select("run_id", total.alias("total"), latest_count.alias("latest_count"),
                    F.when(latest_count > 0, latest_count).alias("delta"),
                    F.coalesce("top_technology", F.lit("-")).alias("top_technology"),
                    last_update_text("last.timestamp").alias("last_update"),
                    (F.col("total").isNull() & F.col("last").isNull()).alias("no_data")))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_figures(update_log(spark, data_dir), timeline_entries(spark, data_dir))


STORE_KEYS = ("top_ai_keywords", "top_ai_repos", "total_ai_events_detected", "ai_activity_timeline")


def store_rows(log: DataFrame, entries: DataFrame, cap: int = tl.TIMELINE_CAP) -> DataFrame:
    """Rows to publish per run under the four store keys, as absolute values:
    term totals, repository totals, the grand total (``""`` member, 0 when
    none) and the newest ``cap`` timeline entries with their 0-based position,
    newest first. An entry stored several times has its newest position."""
    terms, repos, total, timeline = map(F.lit, STORE_KEYS)

    def row(key: Column, member: Column, value: Column) -> Column:
        return F.struct(key.alias("store_key"), member.alias("member"), value.cast("long").alias("value"))

    # The log is read once: each latest row of a group adds to its term, to the
    # total and to its repositories.
    by_repo = "repo_name" in log.columns
    group = ul.final_repo_counts(log).withColumnRenamed("n", "event_count") if by_repo else ul.latest_per_group(log)
    named = (F.when(F.col("repository").isNotNull(), F.array(row(repos, F.col("repository"), F.col("event_count")))) if by_repo
             else F.transform("repos", lambda r: row(repos, r, F.lit(1))))
    parts = F.concat(F.array(row(terms, F.col("matched_keyword"), F.col("event_count")), row(total, F.lit(""), F.col("event_count"))),
                     F.coalesce(named, F.array()))
    newest = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("write_seq"))) - 1
    entry = F.array(row(timeline, F.col("entry"), F.col("position")), row(total, F.lit(""), F.lit(0)))
    rows = group.select("run_id", F.inline(parts)).union(
        tl.retain_newest(entries, cap).withColumn("position", newest).select("run_id", F.inline(entry)))
    value = F.when(F.col("store_key") == timeline, F.min("value")).otherwise(F.sum("value"))
    return rows.groupBy("run_id", "store_key", "member").agg(value.alias("value"))


def publish_metric_store(spark: SparkSession, data_dir: str,
                         client: Callable[[], store.StoreClient] | None = None) -> DataFrame:
    """Write the rows of every run to a folder under the work root, publish them
    through ``client`` if there is one, and return them."""
    folder = new_run_folder(spark, "metric_store")
    store_rows(update_log(spark, data_dir), timeline_entries(spark, data_dir)).write.parquet(folder)
    rows = spark.read.schema("run_id bigint, store_key string, member string, value bigint").parquet(folder)
    if client:
        store.publish(rows, client)
    return rows


def dashboard_panel(log: DataFrame, entries: DataFrame, chosen: list[str],
                    n: int = LEADERBOARD_SIZE) -> DataFrame:
    """One refresh of the dashboard as a single long table.

    ``section`` names the widget: ``top_keywords``, ``selected_keywords``,
    ``top_repos`` (with ``url``), ``kpi`` (one row per figure and run) and
    ``activity`` (the timeline series). ``label`` is the term, repository or
    figure name, ``value`` the count, ``text`` a textual figure and
    ``time`` the point in time of an activity row.
    """
    keywords = lb.top_n(ul.keyword_totals(log), "keyword", n)
    selected = lb.select_names(keywords, chosen)
    repos = lb.with_repo_links(lb.top_n(ul.repo_totals(log), "repository", n))
    kpi = [("total", "total", None), ("latest_count", "latest_count", "delta"), ("top_technology", None, "top_technology"),
           ("last_update", None, "last_update"), ("no_data", "no_data", None)]
    figures = kpi_figures(log, entries).select("run_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"),
                 (F.col(value).cast("int") if value == "no_data" else F.col(value) if value else F.lit(None)).cast("long").alias("value"),
                 (F.col(text) if text else F.lit(None)).cast("string").alias("text"))
        for i, (label, value, text) in enumerate(kpi, 1)])))
    activity = tl.activity_series(tl.recent_timeline(entries))

    def rows(df, section, run_id, position, label, value, text=None, url=None, time=None):
        return df.select(
            F.lit(section).alias("section"), run_id.cast("long").alias("run_id"),
            position.cast("int").alias("position"), label.cast("string").alias("label"),
            value.cast("long").alias("value"), (text if text is not None else F.lit(None)).cast("string").alias("text"),
            (url if url is not None else F.lit(None)).cast("string").alias("url"),
            (time if time is not None else F.lit(None)).cast("timestamp").alias("time"))

    null_run = F.lit(None)
    parts = [
        rows(keywords, "top_keywords", null_run, F.col("rank"), F.col("keyword"), F.col("count")),
        rows(selected, "selected_keywords", null_run, F.col("rank"), F.col("keyword"), F.col("count")),
        rows(repos, "top_repos", null_run, F.col("rank"), F.col("repository"), F.col("count"), url=F.col("url")),
        rows(figures, "kpi", F.col("run_id"), F.col("position"), F.col("label"), F.col("value"), text=F.col("text")),
        rows(activity, "activity", F.col("run_id"), F.col("position"), F.lit("ai_event_count"),
             F.col("ai_event_count"), time=F.col("timestamp")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard refresh over the update log and timeline, with the
    ``assistants`` term list as the chosen filter."""
    return dashboard_panel(update_log(spark, data_dir), timeline_entries(spark, data_dir),
                           vocabulary(spark, data_dir, "assistants"))
