"""The streaming metrics job.

Flat events -> clean, match, explode -> watermark on event time (advanced by
mentions only) -> counts per (window, term, repository) -> update mode -> ``foreachBatch`` sink that stores each micro-batch in its own
log directory (overwritten if the batch is replayed) and writes one timeline
snapshot per non-empty batch. With a store client it then adds what changed to the
totals in the store, so that its readers follow the stream (see ``running_totals``).

The checkpoint keeps source offsets and window state, so a restart resumes
without reading a message twice. A run is one checkpoint: batch ids restart
with a new checkpoint, and the run id keeps their logs apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techpulse.operators import mentions as m
from techpulse.operators import update_log as ul
from techpulse.sources import metrics_store as store
from techpulse.streaming.running_totals import RunningTotals


@dataclass(frozen=True)
class MetricsStreamSettings:
    """Window length and slide, watermark delay and trigger."""
    window: str = "1 minute"
    slide: str | None = None
    watermark: str = "2 minutes"
    trigger_interval: str = "30 seconds"
    query_name: str | None = None


def window_updates(events: DataFrame, terms: Sequence[str],
                   settings: MetricsStreamSettings = MetricsStreamSettings()) -> DataFrame:
    """Watermarked window aggregation of a (streaming) flat-event DataFrame.

    Per (window, term, repo_name): ``event_count``. State and emitted rows stay
    small however many mentions a popular term collects in a window; totals by
    term and by repository both follow by summing. The watermark is set on the
    mention rows, so events without a match do not advance it.
    """
    mention_rows = m.mentions(events, terms).select("event_time", "matched_keyword", "repo_name")
    win = (F.window("event_time", settings.window, settings.slide) if settings.slide
           else F.window("event_time", settings.window))
    return (mention_rows.withWatermark("event_time", settings.watermark)
            .groupBy(win.alias("window"), "matched_keyword", "repo_name")
            .agg(F.count(F.lit(1)).alias("event_count")))


@dataclass(frozen=True)
class MetricsStreamPaths:
    """Where one run keeps its checkpoint, update log and timeline, optionally a
    CSV copy of every micro-batch for readers without Parquet, and, if it publishes
    to a store, the counts that its totals include."""
    checkpoint: str
    log: str
    timeline: str
    csv: str | None = None
    counted: str | None = None

    @classmethod
    def under(cls, folder: str, with_csv: bool = False) -> "MetricsStreamPaths":
        return cls(f"{folder}/checkpoint", f"{folder}/log", f"{folder}/timeline",
                   f"{folder}/csv" if with_csv else None, f"{folder}/counted")


def metrics_batch_writer(paths: MetricsStreamPaths, run_id: int, totals: RunningTotals | None = None):
    """The ``foreachBatch`` function: store the batch's updates and snapshot.

    A batch with no output writes nothing, so batch ids in the log and the
    timeline have gaps. The batch is persisted while its three writes run and
    released afterwards; if an executor is lost the blocks are recomputed.

    With ``totals`` the store then gets what the batch changed; a replayed batch
    counts once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("window.start").alias("window_start"),
                            F.col("window.end").alias("window_end"),
                            "matched_keyword", "event_count", "repo_name").persist()
        try:
            if rows.isEmpty():
                return
            store.write_log_batch(rows, paths.log, run_id, batch_id, rows.columns)
            logged = rows.select(F.lit(run_id).cast("long").alias("run_id"),
                                 F.lit(batch_id).cast("long").alias("batch_id"),
                                 "window_start", "matched_keyword", "event_count", "repo_name")
            snapshot = ul.encode_snapshots(ul.batch_snapshots(logged))
            store.write_timeline_batch(snapshot.withColumn("write_seq", F.col("batch_id")),
                                       paths.timeline, run_id, batch_id)
            if paths.csv:
                store.write_csv(rows, store.batch_dir(paths.csv, run_id, batch_id))
            if totals:
                totals.add(rows, store.read_timeline_batch(batch.sparkSession, paths.timeline, run_id, batch_id), batch_id)
        finally:
            rows.unpersist()

    return write


def start_metrics_stream(events: DataFrame, terms: Sequence[str], paths: MetricsStreamPaths, run_id: int,
                         settings: MetricsStreamSettings = MetricsStreamSettings(),
                         available_now: bool = False,
                         client: Callable[[], store.StoreClient] | None = None):
    """Start the metrics query on a streaming flat-event DataFrame. With ``client``
    every micro-batch also updates that key-value store; give it from a run's start on.

    With ``available_now`` the query processes everything available (in
    micro-batches sized by the source's rate limit) and stops; otherwise it
    triggers every ``settings.trigger_interval``.
    """
    totals = RunningTotals(paths.counted, run_id, settings.watermark, client) if client else None
    writer = (window_updates(events, terms, settings).writeStream
              .outputMode("update")
              .foreachBatch(metrics_batch_writer(paths, run_id, totals))
              .option("checkpointLocation", paths.checkpoint))
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=settings.trigger_interval))
    return writer.start()


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed its input, and
    surface its failure if it had one."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stored_updates(spark: SparkSession, paths: MetricsStreamPaths) -> DataFrame:
    """The committed update log of the run(s) stored under ``paths``."""
    return store.read_log(spark, paths.log, store.WINDOW_REPO_UPDATE)


def stored_timeline(spark: SparkSession, paths: MetricsStreamPaths) -> DataFrame:
    return store.read_timeline(spark, paths.timeline)


def final_window_counts(log: DataFrame) -> DataFrame:
    """The last count of every (window, term), over all runs stored: the sum of
    the last emitted count of each repository."""
    keys = ["window_start", "window_end", "matched_keyword"]
    per_repo = log.groupBy(*keys, "repo_name").agg(F.max("event_count").alias("event_count"))
    return per_repo.groupBy(*keys).agg(F.sum("event_count").cast("long").alias("event_count"))


def batch_progress(log: DataFrame) -> DataFrame:
    """What each micro-batch of the stored log brought: groups it updated,
    mentions that were new in it, and its latest window. A group's new mentions
    are its count less the one emitted before."""
    group = ["run_id", "window_start", "matched_keyword", "repo_name"]
    before = F.lag("event_count", 1, 0).over(Window.partitionBy(*group).orderBy("batch_id"))
    return (log.withColumn("new", F.col("event_count") - before).groupBy("run_id", "batch_id")
            .agg(F.count(F.lit(1)).alias("updated_groups"), F.sum("new").cast("long").alias("new_mentions"),
                 F.max("window_end").alias("latest_window_end")))


def committed_batch_ids(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Ids of the micro-batches the checkpoint records as committed."""
    from techpulse.session import glob_paths
    names = [p.rsplit("/", 1)[-1] for p in glob_paths(spark, f"{checkpoint}/commits/*")]
    ids = sorted(int(n) for n in names if n.isdigit())
    return spark.createDataFrame([(i,) for i in ids], "batch_id bigint")
