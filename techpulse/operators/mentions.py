"""Metrics stage: clean decoded events, match the vocabulary, explode mentions.

All of it is narrow (no shuffle): per-row expressions and one explode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from techpulse.functions.text import MOST_TERM_EXPRESSIONS, clean_repo, clean_text, combined_text, matched_terms, term_hits
from techpulse.functions.times import parse_iso_timestamp, utc_hour


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``event_id`` and ``repo_name``; empty
    strings pass."""
    return events.filter(F.col("event_id").isNotNull() & F.col("repo_name").isNotNull())


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``created_at`` and drop events whose time
    is missing or does not parse."""
    return (events.withColumn("event_time", parse_iso_timestamp("created_at"))
            .filter(F.col("event_time").isNotNull()))


def clean_events(events: DataFrame) -> DataFrame:
    """Drop incomplete events, parse the event time and add the cleaned text,
    cleaned repository name and their combination."""
    return (with_event_time(drop_incomplete(events))
            .withColumn("text_clean", clean_text("text_content"))
            .withColumn("repo_clean", clean_repo("repo_name"))
            .withColumn("combined", combined_text("text_clean", "repo_clean")))


def match_keywords(cleaned: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add ``matched_terms``: vocabulary terms that are literal substrings of
    the combined text, in vocabulary order, each at most once."""
    return cleaned.withColumn("matched_terms", matched_terms("combined", terms))


def explode_mentions(matched: DataFrame) -> DataFrame:
    """One row per (event, matched term) as ``matched_keyword``; events with
    no match give no row.

    They are dropped after the explode: for a plain ``explode`` Spark filters by the
    size of the array first and cleans the text again for every term in that filter.
    """
    return (matched.withColumn("matched_keyword", F.explode_outer("matched_terms"))
            .filter(F.col("matched_keyword").isNotNull()))


def mentions(events: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Flat events to the mention fact table (clean, match, explode).

    For short vocabularies explodes the per-term slots directly and drops the
    empty ones, which gives the same rows as exploding ``matched_terms`` without
    building the compacted array first.
    """
    if len(terms) > MOST_TERM_EXPRESSIONS:
        return clean_events(events).withColumn("matched_keyword", F.explode(matched_terms("combined", terms)))
    if not terms:
        return clean_events(events).withColumn("matched_keyword", F.lit(None).cast("string")).filter(F.lit(False))
    return (clean_events(events)
            .withColumn("matched_keyword", F.explode(term_hits("combined", terms)))
            .filter(F.col("matched_keyword").isNotNull()))


def annotate_mentions(mention_rows: DataFrame) -> DataFrame:
    """Add ``is_ai_related`` (always true) and ``hour_utc`` (0-23, UTC)."""
    return (mention_rows.withColumn("is_ai_related", F.lit(True))
            .withColumn("hour_utc", utc_hour("event_time")))
