"""Jobs over the saved responses of the activity API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from techpulse.functions.times import parse_iso_timestamp, utc_day
from techpulse.plans.inputs import api_pages
from techpulse.session import new_run_folder
from techpulse.sources import api_pages as pages, messages as msg

_FLAT = ["event_id", "event_type", "repo_name", "actor_login", "created_at", "collected_at", "text_content", "poll_id", "page_pos"]


def ingest_pages(spark: SparkSession, saved: DataFrame, out_dir: str) -> dict[str, str]:
    """Ingest saved pages into ``out_dir`` and return the paths written.

    ``flat_events`` holds the events of the tracked types with an id, of copies
    the first one fetched; ``messages`` the same events as keyed messages;
    ``poll_counts`` the new events of every poll and whether its page was readable.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("flat_events", "messages", "poll_counts")}
    accepted = pages.accepted_page_events(saved)
    order = ["collected_at", "poll_id", "page_pos"]
    first = F.min(F.struct(*order, *[c for c in _FLAT if c not in order + ["event_id"]]))
    flat = accepted.groupBy("event_id").agg(first.alias("first")).select("event_id", "first.*").select(*_FLAT)
    flat.write.parquet(paths["flat_events"])
    written = spark.read.schema(flat.schema).parquet(paths["flat_events"])
    msg.encode_messages(written).write.parquet(paths["messages"])
    new = written.groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_events"))
    (saved.select("poll_id", F.coalesce(pages.is_page(F.col("body")), F.lit(False)).alias("readable")).join(new, "poll_id", "left")
     .select("poll_id", "readable", F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events"))
     .write.parquet(paths["poll_counts"]))
    return paths


def ingest_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API pages to deduplicated flat events of the tracked types, as written."""
    paths = ingest_pages(spark, api_pages(spark, data_dir), new_run_folder(spark, "page_ingest"))
    return spark.read.parquet(paths["flat_events"]).select(*_FLAT)


def missed_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where polling was too slow: pages that share no event with any page
    fetched before, so that events in between were probably missed.

    The page before comes from a window over each day; for a day's first page,
    from the last page of an earlier day, of which there is one row per day.
    """
    order = F.struct("fetched_at", "poll_id")
    shown = (pages.page_events(api_pages(spark, data_dir))
             .select("poll_id", "fetched_at", F.try_variant_get("event", "$.id", "string").alias("id"))
             .where("id <> ''").distinct())
    firsts = shown.groupBy("id").agg(F.min(order).alias("first")).groupBy(F.col("first.poll_id").alias("poll_id")).agg(
        F.count(F.lit(1)).alias("new_events"))
    polls = (shown.groupBy("poll_id", "fetched_at").agg(F.count(F.lit(1)).alias("events"))
             .join(firsts, "poll_id", "left").withColumn("day", utc_day("fetched_at")))
    last = polls.groupBy("day").agg(F.max("fetched_at").alias("last"))
    earlier = last.select("day", F.lag("last").over(Window.orderBy("day")).alias("earlier"))
    in_day = F.lag("fetched_at").over(Window.partitionBy("day").orderBy("fetched_at", "poll_id"))
    known = F.col("events") - F.coalesce("new_events", F.lit(0))
    return (polls.withColumn("before", in_day).join(earlier, "day")
            .select("poll_id", "fetched_at", F.coalesce("before", "earlier").alias("previous_fetched_at"), "events", known.alias("known_events"))
            .withColumn("gap", (F.col("known_events") == 0) & F.col("previous_fetched_at").isNotNull()))


def _page_rates(saved: DataFrame) -> DataFrame:
    """Per page that shows an event id: the time of its ``newest`` event, and how many
    events (``recent``) its newer half holds over how many ``seconds``, at least one.

    Some events are listed late, so the older half says little about the rate. An id
    repeated on a page counts as first listed. A page without event times has null
    for ``newest`` and ``seconds``.
    """
    listed = (pages.page_events(saved)
              .select("poll_id", "fetched_at", "page_pos", F.try_variant_get("event", "$.id", "string").alias("id"),
                      parse_iso_timestamp(F.try_variant_get("event", "$.created_at", "string")).alias("created"))
              .where("id <> ''").groupBy("poll_id", "fetched_at", "id").agg(F.min_by("created", "page_pos").alias("created")))
    # At most one page of events is collected in a group.
    times = listed.groupBy("poll_id", "fetched_at").agg(F.sort_array(F.collect_list(F.unix_micros("created")), asc=False).alias("times"))
    recent = F.ceil(F.size("times") / F.lit(2)).cast("int")
    newest = F.try_element_at("times", F.lit(1))
    spanned = (newest - F.try_element_at("times", F.greatest(recent, F.lit(1)))) / F.lit(1_000_000)
    seconds = F.when(newest.isNotNull(), F.greatest(spanned, F.lit(1.0)))
    return times.select("poll_id", "fetched_at", newest.alias("newest"), recent.alias("recent"), seconds.alias("seconds"))


def poll_gap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many events were missed at every gap that ``missed_events_audit`` finds.

    The rate of events comes from the newer halves of the pages on both sides of the
    gap. Times the seconds between their newest events it gives the events that there
    were; those the page shows are subtracted. The estimate is null where event times
    are missing, and 0 where the page reaches back far enough.

    As in the audit, what came before a day's first page is taken from a table with one
    row per day, so no window spans the whole history.
    """
    order = F.struct("fetched_at", "poll_id")
    rates = _page_rates(api_pages(spark, data_dir)).withColumn("day", utc_day("fetched_at"))
    page = F.struct("recent", "seconds")
    in_day, days = Window.partitionBy("day").orderBy("fetched_at", "poll_id"), Window.orderBy("day")
    earlier = rates.groupBy("day").agg(F.max_by(page, order).alias("last"), F.max("newest").alias("newest")).select(
        "day", F.lag("last").over(days).alias("last_page"),
        F.max("newest").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_earlier"))
    known = (rates.withColumn("page_before", F.lag(page).over(in_day))
             .withColumn("newest_in_day", F.max("newest").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
             .join(earlier, "day").withColumn("before", F.coalesce("page_before", "last_page"))
             .withColumn("newest_before", F.greatest("newest_in_day", "newest_earlier")))
    seconds = F.coalesce("seconds", F.lit(0.0)) + F.coalesce("before.seconds", F.lit(0.0))
    rate = F.when(seconds > 0, (F.col("recent") + F.coalesce("before.recent", F.lit(0))) / seconds)
    missed = F.col("events_per_second") * (F.col("newest") - F.col("newest_before")) / F.lit(1_000_000) - F.col("events")
    gaps = missed_events_audit(spark, data_dir).where("gap").select("poll_id", "fetched_at", "previous_fetched_at", "events")
    return (gaps.join(known.withColumn("events_per_second", rate), ["poll_id", "fetched_at"])
            .select("poll_id", "fetched_at", "previous_fetched_at", "events", "events_per_second",
                    F.when(missed < 0.001, 0.0).otherwise(missed).alias("missed_events")))
