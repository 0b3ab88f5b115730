"""Saved responses of the activity API, one row per poll.

A body is read as a variant, which tells a missing field from one that is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from techpulse.functions.text import TRACKED_EVENT_TYPES, event_text
from techpulse.sources.tables import read_parquet
from techpulse.schemas import API_PAGE


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved responses (``poll_id``, ``fetched_at``, ``body``), every row."""
    return read_parquet(spark, path, API_PAGE)


def stream_api_pages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses landed as Parquet files, read as a stream in arrival order."""
    reader = spark.readStream.schema(API_PAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _events(body: Column) -> Column:
    """The elements of a JSON array as variants; null for any other text. Read as
    the field of an object, text after the array makes it unreadable."""
    page = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))), "$.v", "variant")
    whole = F.schema_of_variant(page).startswith("ARRAY") & body.rlike(r"\]\s*\z")
    return F.when(whole, F.try_variant_get(page, "$", "array<variant>"))


def is_page(body: Column) -> Column:
    """Whether a body is a JSON array."""
    return _events(body).isNotNull()


def page_events(pages: DataFrame) -> DataFrame:
    """One row per event of every readable page: ``poll_id``, ``fetched_at``,
    ``page_pos`` (from 0) and ``event`` (a variant)."""
    return pages.select("poll_id", "fetched_at", F.posexplode(_events(F.col("body"))).alias("page_pos", "event"))


def _name(parent: str, field: str) -> Column:
    """A nested name: empty when it or its parent is missing, null when it is null."""
    found = F.try_variant_get("event", f"$.{parent}.{field}", "variant")
    return F.when(found.isNull(), F.lit("")).otherwise(F.try_variant_get("event", f"$.{parent}.{field}", "string"))


def flat_page_events(pages: DataFrame) -> DataFrame:
    """The events of saved pages in the shape of ``normalize_events``, with
    ``page_pos`` for the position."""
    def text(path: str) -> Column:
        return F.try_variant_get("event", path, "string")

    commits = F.try_variant_get("event", "$.payload.commits", "array<struct<message:string>>")
    payload = F.struct(commits.alias("commits"), text("$.payload.description").alias("description"), F.struct(
        text("$.payload.pull_request.title").alias("title"), text("$.payload.pull_request.body").alias("body")).alias("pull_request"))
    rows = page_events(pages).select(
        "poll_id", "page_pos", "fetched_at", text("$.id").alias("event_id"), text("$.type").alias("event_type"),
        _name("repo", "name").alias("repo_name"), _name("actor", "login").alias("actor_login"),
        text("$.created_at").alias("created_at"), F.struct(text("$.repo.name").alias("name")).alias("repo"), payload.alias("payload"))
    return rows.select("poll_id", "page_pos", "event_id", "event_type", "repo_name", "actor_login", "created_at",
                       F.col("fetched_at").alias("collected_at"), event_text("event_type").alias("text_content"))


def accepted_page_events(pages: DataFrame) -> DataFrame:
    """The flat events of saved pages that ingest accepts: a tracked type and a non-empty id."""
    return flat_page_events(pages).where(F.col("event_type").isin(list(TRACKED_EVENT_TYPES)) & (F.col("event_id") != ""))
