"""One event history from everything that was stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from techpulse.plans.ingest_jobs import ingest_raw_events
from techpulse.plans.inputs import decoded_messages, landed_events
from techpulse.plans.page_jobs import ingest_saved_pages
from techpulse.session import new_run_folder

_COPIED = ["event_type", "repo_name", "actor_login", "created_at", "text_content"]


def merge_events(sources: dict[str, DataFrame]) -> DataFrame:
    """Every event id of ``sources`` once, copied whole from the first source that has it.

    Of several copies in a source the one with the lowest ``partition`` and
    ``offset`` counts, where it has these columns, then the first in order of the
    copied columns. ``sources`` of the result names all that have the event. Events
    without an id are left out. Copies are reduced in each task before the shuffle.
    """
    def copies(place: int, name: str, events: DataFrame) -> DataFrame:
        logged = [F.col(c).cast("long") if c in events.columns else F.lit(None).cast("long") for c in ("partition", "offset")]
        copy = F.struct(F.lit(place).alias("place"), logged[0].alias("partition"), logged[1].alias("offset"), *_COPIED)
        return events.where("event_id <> ''").select("event_id", F.lit(name).alias("source"), copy.alias("copy"))

    every = reduce(DataFrame.union, [copies(i, name, events) for i, (name, events) in enumerate(sources.items())])
    return (every.groupBy("event_id").agg(F.min("copy").alias("copy"), F.array_sort(F.collect_set("source")).alias("sources"))
            .select("event_id", *[f"copy.{c}" for c in _COPIED], "sources"))


def source_coverage(history: DataFrame) -> DataFrame:
    """Per source: the events that it has, and those that no other source has."""
    return (history.select(F.explode("sources").alias("source"), (F.size("sources") == 1).alias("alone"))
            .groupBy("source").agg(F.count(F.lit(1)).alias("events"), F.count_if("alone").alias("only_here")))


def write_event_history(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Merge ingested events, saved API pages, the message log and landed events.
    Writes ``history`` and ``coverage`` into ``out_dir`` and returns their paths."""
    paths = {name: f"{out_dir}/{name}" for name in ("history", "coverage")}
    merge_events({"repo_events": ingest_raw_events(spark, data_dir), "api_pages": ingest_saved_pages(spark, data_dir),
                  "activity_messages": decoded_messages(spark, data_dir),
                  "landed_events": landed_events(spark, data_dir)}).write.parquet(paths["history"])
    source_coverage(spark.read.parquet(paths["history"])).write.parquet(paths["coverage"])
    return paths


def merged_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored event once, with the sources that have it, as written."""
    return spark.read.parquet(write_event_history(spark, data_dir, new_run_folder(spark, "event_history"))["history"])
