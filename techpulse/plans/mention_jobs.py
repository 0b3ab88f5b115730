"""Batch jobs of the metrics stage over the message log and saved flat events.

Decoding, cleaning, matching and exploding are narrow; each job shuffles at
most once, on its grouping key, after map-side combining.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techpulse.functions.codecs import decode_value
from techpulse.functions.text import term_hits
from techpulse.operators import ingest, mentions as m, sketches, windows
from techpulse.plans.inputs import (decoded_messages, landed_events, message_log, raw_events,
                                   vocabulary)
from techpulse.sources.messages import decode_messages as decode_message_values
from techpulse.functions.times import parse_iso_timestamp, utc_day
from techpulse.operators.leaderboards import top_n
from techpulse.session import new_run_folder

_MSG_ID = ["partition", "offset"]


def decode_messages_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that also keep their append time."""
    return decode_message_values(message_log(spark, data_dir),
                                 keep=("partition", "offset", "timestamp"))


def kept_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that have an id, a repository and a parseable time,
    with cleaned and combined text."""
    return m.clean_events(decoded_messages(spark, data_dir))


def matched_events(spark: SparkSession, data_dir: str, list_name: str = "default") -> DataFrame:
    return m.match_keywords(kept_events(spark, data_dir), vocabulary(spark, data_dir, list_name))


def message_mentions(spark: SparkSession, data_dir: str, list_name: str = "default") -> DataFrame:
    """The mention fact table of the whole message log."""
    return m.mentions(decoded_messages(spark, data_dir), vocabulary(spark, data_dir, list_name))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bytes decoded to the seven flat-event columns."""
    return decoded_messages(spark, data_dir)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events with an event id and a repository name."""
    return m.drop_incomplete(decoded_messages(spark, data_dir)).select(*_MSG_ID, "event_id", "repo_name")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events with their parsed UTC event time."""
    return (m.with_event_time(m.drop_incomplete(decoded_messages(spark, data_dir)))
            .select(*_MSG_ID, "event_id", "event_time"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_events(spark, data_dir).select(*_MSG_ID, "text_clean")


def clean_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_events(spark, data_dir).select(*_MSG_ID, "repo_clean")


def combined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_events(spark, data_dir).select(*_MSG_ID, "combined")


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms found in each kept event, in vocabulary order."""
    return matched_events(spark, data_dir).select(*_MSG_ID, "event_id", "matched_terms")


def explode_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (event, matched term)."""
    return message_mentions(spark, data_dir).select(
        *_MSG_ID, "event_id", "repo_name", "event_time", "matched_keyword")


def annotate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.annotate_mentions(message_mentions(spark, data_dir)).select(
        *_MSG_ID, "matched_keyword", "is_ai_related", "hour_utc")


def term_mention_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per term over the whole message log."""
    return windows.term_totals(message_mentions(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most-mentioned terms of the message log, ranked (ties by
    term descending)."""
    totals = term_mention_totals(spark, data_dir).withColumnRenamed("matched_keyword", "keyword")
    return top_n(totals, "keyword", n, count_col="mentions")


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time and event type: kept events, how many carry a
    collection time, and percentiles (approximate, fixed memory per group) and
    maximum of the seconds between creation and collection. The upper
    percentiles tell how long a watermark delay must be to count late events."""
    kept = m.with_event_time(m.drop_incomplete(decoded_messages(spark, data_dir)))
    lag = (F.unix_micros(parse_iso_timestamp("collected_at")) - F.unix_micros("event_time")) / F.lit(1_000_000)
    quantiles = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    return (kept.groupBy(utc_day("event_time").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count(lag).alias("with_collection_time"),
                 quantiles.alias("q"), F.max(lag).alias("max_lag_s"))
            .select("day", "event_type", "events", "with_collection_time",
                    F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p90_lag_s"),
                    F.col("q")[2].alias("p99_lag_s"), "max_lag_s"))


# Watermark delays compared by ``watermark_sweep``, in seconds.
SWEEP_DELAYS = (60, 120, 300, 600, 1800, 3600)


def watermark_sweep(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = SWEEP_DELAYS,
                    window_seconds: int = 60) -> DataFrame:
    """For each watermark delay, how many mentions arrive after the watermark
    has already passed the end of their window.

    Messages are taken in arrival order (append time, then partition and
    offset) and the watermark is advanced continuously: before each message it
    is the latest mention event time seen so far minus the delay. A streaming
    run advances it once per micro-batch, so its drops stay at or below these
    counts; the sweep shows which delay keeps late mentions rare.

    The running maximum is a distributed prefix scan: arrivals are sorted into
    ranges of about equal size and written down with the number of their range.
    The maximum of all earlier ranges comes from a table with one row for each, and
    only the running maximum inside a range needs an ordered window. A bulk load
    that arrives within one minute is spread over as many tasks as any other.
    """
    terms = vocabulary(spark, data_dir)
    arrival = ["timestamp", "partition", "offset"]
    ranges = (m.mentions(decode_messages_with_arrival(spark, data_dir), terms)
              .select(*arrival, "event_time", F.window("event_time", f"{window_seconds} seconds").end.alias("window_end"))
              .repartitionByRange(*arrival).withColumn("range", F.spark_partition_id()))
    # Stored, because a range sampled anew may have other borders.
    path = f"{new_run_folder(spark, 'watermark_sweep')}/arrivals"
    ranges.write.parquet(path)
    rows = spark.read.schema(ranges.schema).parquet(path)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before_range = rows.groupBy("range").agg(F.max("event_time").alias("latest")).select(
        "range", F.max("latest").over(earlier).alias("earlier_max"))
    in_range = Window.partitionBy("range").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    seen = (rows.withColumn("range_so_far", F.max("event_time").over(in_range))
            .join(before_range, "range")
            .withColumn("latest_seen", F.greatest("range_so_far", "earlier_max")))
    slack = F.unix_seconds("latest_seen") - F.unix_seconds("window_end")
    counts = seen.agg(F.count(F.lit(1)).alias("mentions"),
                      *[F.count_if(slack >= d).alias(f"late_{d}") for d in delays])
    stacked = F.explode(F.array(*[F.struct(F.lit(d).cast("long").alias("delay_seconds"),
                                           F.col(f"late_{d}").alias("late_mentions")) for d in delays]))
    return (counts.select("mentions", stacked.alias("d"))
            .select("d.delay_seconds", "mentions", "d.late_mentions",
                    (F.col("d.late_mentions") / F.greatest(F.col("mentions"), F.lit(1))).alias("late_share")))


def repo_first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (repository, term): when the repository first mentioned the term
    (event time and UTC day), when it last did, and how many mentions it made.
    Tracks adoption rather than volume: a repository counts once per term
    however active it is. One keyed aggregation with map-side combining, so
    the busiest repository is pre-aggregated in every task."""
    return (message_mentions(spark, data_dir)
            .groupBy(F.col("repo_name").alias("repository"), "matched_keyword")
            .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("mentions"))
            .select("repository", "matched_keyword", "first_seen", utc_day("first_seen").alias("first_day"),
                    "last_seen", "mentions"))


def term_burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, over the one-minute windows in which it is mentioned: how many
    such minutes, and the median, 90th and 99th percentile (approximate, fixed
    memory per term) and maximum of mentions per minute, to size alert
    thresholds for spikes."""
    per_minute = windows.window_counts(message_mentions(spark, data_dir))
    quantiles = F.percentile_approx("event_count", [0.5, 0.9, 0.99], 10000)
    return (per_minute.groupBy("matched_keyword")
            .agg(F.count(F.lit(1)).alias("active_minutes"), quantiles.alias("q"),
                 F.max("event_count").alias("max_per_minute"))
            .select("matched_keyword", "active_minutes", F.col("q")[0].alias("p50_per_minute"),
                    F.col("q")[1].alias("p90_per_minute"), F.col("q")[2].alias("p99_per_minute"),
                    "max_per_minute"))


def repo_term_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: how many distinct terms it mentions, its mentions, and
    its most-mentioned term (ties by term descending). Counts per (repository,
    term) combine map-side first, so the busiest repository never reaches one
    task as raw rows."""
    per_term = (message_mentions(spark, data_dir)
                .groupBy(F.col("repo_name").alias("repository"), "matched_keyword")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_term.groupBy("repository")
            .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").cast("long").alias("mentions"),
                 F.max(F.struct("n", "matched_keyword"))["matched_keyword"].alias("top_term")))


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and event type: kept events, events mentioning at least one
    term and mentions, to see which kinds of activity carry the talk."""
    n_terms = F.size("matched_terms")
    return (matched_events(spark, data_dir)
            .groupBy(utc_day("event_time").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(n_terms > 0).alias("matching_events"),
                 F.sum(n_terms).cast("long").alias("mentions")))


def term_actor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and term: mentions and the number of distinct actors behind
    them (missing or empty logins not counted), to tell broad adoption from
    one busy account. The distinct count is exact: a first aggregation on
    (day, term, actor) combines map-side, the second counts its rows."""
    day = utc_day("event_time").alias("day")
    per_actor = (message_mentions(spark, data_dir)
                 .groupBy(day, "matched_keyword", F.nullif(F.col("actor_login"), F.lit("")).alias("actor"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_actor.groupBy("day", "matched_keyword")
            .agg(F.sum("n").cast("long").alias("mentions"), F.count("actor").alias("actors")))


def weekly_rising_terms(spark: SparkSession, data_dir: str, n: int = 5, min_mentions: int = 5) -> DataFrame:
    """Per UTC week (starting Monday): the ``n`` terms whose mentions grew most
    against the week before, among terms with at least ``min_mentions`` that
    week; ties by term descending. Only terms that grew are listed. The previous
    week comes from an equi-join on (term, week - 7 days), so a term absent the
    week before counts from zero. The first week has none before it and no rows."""
    day = utc_day("event_time")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = (message_mentions(spark, data_dir).groupBy(week.alias("week_start"), "matched_keyword")
              .agg(F.count(F.lit(1)).alias("mentions")))
    previous = weekly.select(F.date_add("week_start", 7).alias("week_start"), "matched_keyword",
                             F.col("mentions").alias("previous_mentions"))
    growth = (weekly.filter(F.col("mentions") >= min_mentions)
              .join(previous, ["week_start", "matched_keyword"], "left")
              .select("week_start", "matched_keyword", "mentions",
                      F.coalesce("previous_mentions", F.lit(0)).cast("long").alias("previous_mentions"))
              .withColumn("growth", (F.col("mentions") - F.col("previous_mentions")).cast("long"))
              .where((F.col("growth") > 0) & (F.col("week_start") > weekly.agg(F.min("week_start")).scalar())))
    by_growth = Window.partitionBy("week_start").orderBy(F.desc("growth"), F.desc("matched_keyword"))
    return (growth.withColumn("rank", F.row_number().over(by_growth))
            .filter(F.col("rank") <= n)
            .select("week_start", "rank", "matched_keyword", "mentions", "previous_mentions", "growth"))


def term_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per term and UTC day with the previous calendar day's count and
    the change. A day on which a term falls to 0 has a row as well, up to the last
    day of the log. Each day's count is added once as its own and once as the
    previous one of the day after."""
    daily = windows.daily_counts(message_mentions(spark, data_dir))
    none = F.lit(0).cast("long")
    after = daily.select(F.date_add("day", 1).alias("day"), "matched_keyword", none.alias("mentions"),
                         F.col("mentions").alias("previous_mentions"))
    both = daily.select("day", "matched_keyword", "mentions", none.alias("previous_mentions")).union(after)
    return (both.groupBy("day", "matched_keyword")
            .agg(F.sum("mentions").cast("long").alias("mentions"), F.sum("previous_mentions").cast("long").alias("previous_mentions"))
            .where(F.col("day") <= daily.agg(F.max("day")).scalar())
            .select("day", "matched_keyword", "mentions", "previous_mentions",
                    (F.col("mentions") - F.col("previous_mentions")).alias("change")))


def matching_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept events, events with at least one term, and mentions, in one pass."""
    n_terms = F.size("matched_terms")
    return matched_events(spark, data_dir).agg(
        F.count(F.lit(1)).alias("kept_events"),
        F.count_if(n_terms > 0).alias("matching_events"),
        F.coalesce(F.sum(n_terms), F.lit(0)).cast("long").alias("mentions"))


def window_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_counts(message_mentions(spark, data_dir))


def window_keyword_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return (windows.window_counts_with_repos(message_mentions(spark, data_dir))
            .select("window_start", "matched_keyword", "repos"))


def window_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_repo_counts(message_mentions(spark, data_dir))


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute windows sliding by five minutes."""
    return windows.window_counts(message_mentions(spark, data_dir), "10 minutes", "5 minutes")


def daily_term_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.daily_counts(message_mentions(spark, data_dir))


def hourly_mention_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hourly_profile(m.annotate_mentions(message_mentions(spark, data_dir)))


def custom_vocabulary_counts(spark: SparkSession, data_dir: str, list_name: str = "extended") -> DataFrame:
    """Mention totals for a named vocabulary, terms used exactly as stored."""
    return (message_mentions(spark, data_dir, list_name)
            .groupBy(F.col("matched_keyword").alias("term"))
            .agg(F.count(F.lit(1)).alias("mentions")))


def approx_distinct_repos_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_repos(message_mentions(spark, data_dir))


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_repositories(message_mentions(spark, data_dir))


def _write_window_table(spark: SparkSession, table: DataFrame, job: str) -> DataFrame:
    path = f"{new_run_folder(spark, job)}/windows"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def mention_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the metrics job over the whole message log: one-minute
    window counts and repository lists per term, written as a table."""
    return backfill_metrics(message_log(spark, data_dir), vocabulary(spark, data_dir))


def backfill_metrics(messages: DataFrame, terms: list[str]) -> DataFrame:
    """The backfill over any copy of the message log, such as its archive."""
    table = windows.window_counts_with_repos(m.mentions(decode_message_values(messages), terms))
    return _write_window_table(messages.sparkSession, table, "metrics_backfill")


def replay_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline replay of saved flat events through cleaning, matching and
    one-minute window counting, written as a table."""
    terms = vocabulary(spark, data_dir)
    table = windows.window_counts_with_repos(m.mentions(landed_events(spark, data_dir), terms))
    return _write_window_table(spark, table, "landed_replay")


def raw_backfill_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events through ingest filtering and deduplication to mention totals
    per term (each event counts at most once per term)."""
    flat = ingest.ingest_events(raw_events(spark, data_dir))
    return windows.term_totals(m.mentions(flat, vocabulary(spark, data_dir)))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the metrics job drops, unchanged and with the first reason
    that holds, written as a table so that they can be repaired and sent again."""
    event = F.col("event")
    reason = (F.when(event.isNull(), "unreadable").when(event["event_id"].isNull(), "no_event_id")
              .when(event["repo_name"].isNull(), "no_repo_name")
              .when(parse_iso_timestamp(event["created_at"]).isNull(), "bad_time"))
    dropped = (message_log(spark, data_dir).withColumn("event", decode_value("value"))
               .select("partition", "offset", "timestamp", "key", "value", reason.alias("reason")).where("reason IS NOT NULL"))
    path = f"{new_run_folder(spark, 'quarantine')}/messages"
    dropped.write.parquet(path)
    return spark.read.schema(dropped.schema).parquet(path)


def matched_words_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written words that make each term match, such as storage for rag: every
    occurrence with the letters and digits that adjoin it, and its messages."""
    # A look-ahead from each start of a word finds occurrences that overlap as well.
    pattern = F.concat(F.lit(r"(?<![a-z0-9])(?=([a-z0-9]*?\Q"), "term", F.lit(r"\E[a-z0-9]*))"))
    # A term that begins with another character can start anywhere.
    anywhere = F.concat(F.lit(r"(?=(\Q"), "term", F.lit(r"\E[a-z0-9]*))"))
    found = message_mentions(spark, data_dir).select("combined", F.col("matched_keyword").alias("term")).select(
        "term", F.explode(F.array_distinct(F.regexp_extract_all(
            "combined", F.when(F.col("term").rlike("^[a-z0-9]"), pattern).otherwise(anywhere), F.lit(1)))).alias("word"))
    return (found.groupBy(F.col("term").alias("matched_keyword"), "word").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("whole_word", F.col("word") == F.col("matched_keyword")))


def _pairs(terms: str) -> Column:
    """All pairs of an array of distinct terms, at most one per pair of the vocabulary."""
    return F.explode(F.flatten(F.transform(terms, lambda a: F.transform(
        F.filter(terms, lambda b: b > a), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))))))


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of terms: the repositories that mention both, the messages
    that do so at once, and the overlap of the terms' repositories (Jaccard)."""
    by_repo = message_mentions(spark, data_dir).select("repo_name", "matched_keyword").distinct()
    audience = by_repo.groupBy("matched_keyword").agg(F.count(F.lit(1)).alias("n"))
    both = (by_repo.groupBy("repo_name").agg(F.collect_set("matched_keyword").alias("terms"))
            .select(_pairs("terms").alias("p")).groupBy("p.term_a", "p.term_b").agg(F.count(F.lit(1)).alias("repositories")))
    at_once = (matched_events(spark, data_dir).select(_pairs("matched_terms").alias("p"))
               .groupBy("p.term_a", "p.term_b").agg(F.count(F.lit(1)).alias("shared_messages")))
    return (both.join(at_once, ["term_a", "term_b"], "left")
            .join(audience.select(F.col("matched_keyword").alias("term_a"), F.col("n").alias("n_a")), "term_a")
            .join(audience.select(F.col("matched_keyword").alias("term_b"), F.col("n").alias("n_b")), "term_b")
            .select("term_a", "term_b", "repositories", F.coalesce("shared_messages", F.lit(0)).cast("long").alias("shared_messages"),
                    (F.col("repositories") / (F.col("n_a") + F.col("n_b") - F.col("repositories"))).alias("similarity")))


def adoption_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the repositories that first mention a term on a day, how many mention
    it again so many days later."""
    days = message_mentions(spark, data_dir).select("matched_keyword", "repo_name", utc_day("event_time").alias("day")).distinct()
    first = days.groupBy("matched_keyword", "repo_name").agg(F.min("day").alias("cohort_day"))
    active = (days.join(first, ["matched_keyword", "repo_name"])
              .groupBy("matched_keyword", "cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = active.where("days_after = 0").select("matched_keyword", "cohort_day", F.col("active").alias("cohort_size"))
    return (active.join(size, ["matched_keyword", "cohort_day"])
            .select("matched_keyword", "cohort_day", "days_after", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words missing from the vocabulary: how much more often than messages in
    general those with the word mention a tracked technology (``lift``). Words that
    hold a term, or that a term is made of, are left out."""
    terms = vocabulary(spark, data_dir)
    parts = {w for term in terms for w in re.findall("[a-z0-9]+", term)}
    events = matched_events(spark, data_dir).select("repo_name", "text_clean", (F.size("matched_terms") > 0).alias("matches"))
    runs = F.array_distinct(F.regexp_extract_all("text_clean", F.lit("[a-z0-9]+"), F.lit(0)))
    word = F.filter(runs, lambda run: run.rlike("[a-z]"))
    per_repo = (events.select("repo_name", "matches", F.explode(word).alias("word"))
                .where(~F.col("word").isin(sorted(parts)) & ~F.arrays_overlap(term_hits("word", terms), F.array(*map(F.lit, terms))).eqNullSafe(True))
                .groupBy("word", "repo_name").agg(F.count(F.lit(1)).alias("messages"), F.count_if("matches").alias("matching")))
    rate = events.agg(F.count_if("matches") / F.count(F.lit(1))).scalar()
    return (per_repo.groupBy("word").agg(F.sum("messages").alias("messages"), F.sum("matching").alias("matching_messages"),
                                         F.count_if(F.col("matching") > 0).alias("repositories"))
            .where("matching_messages > 0").withColumn("lift", F.col("matching_messages") / F.col("messages") / rate))
