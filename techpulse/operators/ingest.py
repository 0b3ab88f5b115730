"""Ingest: filter, deduplicate and flatten raw events.

Deduplication is an aggregate on the event id, so it shuffles once on that
key and combines map-side. Raw events are flattened before the shuffle, so
only the seven flat strings and the arrival position travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from techpulse.functions.text import TRACKED_EVENT_TYPES, event_text


def tracked_type(types: Sequence[str] = TRACKED_EVENT_TYPES) -> Column:
    """True for events of the tracked types (exact, case-sensitive match)."""
    return F.col("type").isin(list(types))


def has_event_id() -> Column:
    """True when the raw event id is neither null nor empty."""
    return F.col("id").isNotNull() & (F.col("id") != "")


def filter_event_types(raw: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Keep raw events whose type is one of ``types``; null types are dropped."""
    return raw.filter(tracked_type(types))


def require_event_id(raw: DataFrame) -> DataFrame:
    """Drop raw events whose id is null or the empty string."""
    return raw.filter(has_event_id())


def accepted_events(raw: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Raw events that ingest accepts: a tracked type and a non-empty id."""
    return raw.filter(tracked_type(types) & has_event_id())


def with_event_text(raw: DataFrame) -> DataFrame:
    """Add ``text_content``: repository name plus type-specific payload text."""
    return raw.withColumn("text_content", event_text())


def normalize_events(raw: DataFrame, collected_at: Column | None = None) -> DataFrame:
    """Flatten raw events to the seven-field flat event.

    A null ``repo`` or ``actor`` struct gives an empty name or login; an
    explicit null name stays null. ``collected_at`` is the fetch time of the
    row unless another clock column is given (an ingest process stamps its own).
    """
    clock = collected_at if collected_at is not None else F.col("fetched_at")
    return raw.select(
        "poll_id", "poll_pos",
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        F.when(F.col("repo").isNull(), F.lit("")).otherwise(F.col("repo.name")).alias("repo_name"),
        F.when(F.col("actor").isNull(), F.lit("")).otherwise(F.col("actor.login")).alias("actor_login"),
        F.col("created_at"),
        clock.alias("collected_at"),
        event_text().alias("text_content"),
    )


def first_occurrences(raw: DataFrame) -> DataFrame:
    """Per accepted event id: the first occurrence in fetch order (smallest
    ``(poll_id, poll_pos)``) and how many accepted rows carry the id."""
    first = F.min(F.struct("poll_id", "poll_pos", "fetched_at"))
    return (accepted_events(raw)
            .groupBy("id")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("id", "first.poll_id", "first.poll_pos", "first.fetched_at", "copies"))


def new_events_per_poll(raw: DataFrame) -> DataFrame:
    """Number of ids whose first accepted occurrence lies in each poll; every
    poll of the input is listed, with 0 when it brought nothing new."""
    polls = raw.select("poll_id").distinct()
    firsts = first_occurrences(raw).groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_events"))
    return (polls.join(firsts, "poll_id", "left")
            .select("poll_id", F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events")))


FLAT_COLUMNS = ["event_id", "event_type", "repo_name", "actor_login",
                "created_at", "collected_at", "text_content"]


def ingest_events_with_position(raw: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Deduplicated flat events of the tracked types with the ``poll_id`` and
    ``poll_pos`` of the copy kept (the first in fetch order).

    Rows are flattened first, so the shuffle on ``event_id`` carries flat
    strings only; the minimum of a struct led by ``(poll_id, poll_pos)`` picks
    the first copy (a sort-based aggregate, which spills instead of failing
    when an executor's share does not fit in memory).
    """
    flat = normalize_events(accepted_events(raw, types))
    ordered = F.struct("poll_id", "poll_pos", *[c for c in FLAT_COLUMNS if c != "event_id"])
    return (flat.groupBy("event_id")
            .agg(F.min(ordered).alias("first"))
            .select("event_id", *[F.col(f"first.{c}").alias(c) for c in FLAT_COLUMNS if c != "event_id"],
                    "first.poll_id", "first.poll_pos"))


def ingest_events(raw: DataFrame, types: Sequence[str] = TRACKED_EVENT_TYPES) -> DataFrame:
    """Raw events to deduplicated flat events of the tracked types; of rows
    sharing an id the first in fetch order is kept."""
    return ingest_events_with_position(raw, types).select(*FLAT_COLUMNS)


def new_events_per_poll_of(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """``new_events_per_poll`` from already deduplicated events that carry the
    ``poll_id`` of their kept copy; every poll of ``raw`` is listed."""
    polls = raw.select("poll_id").distinct()
    firsts = kept.groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_events"))
    return (polls.join(firsts, "poll_id", "left")
            .select("poll_id", F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events")))
