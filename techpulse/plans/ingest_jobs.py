"""Ingest jobs over the landed raw events and flat events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from techpulse.functions.times import utc_day
from techpulse.operators.event_table import EventTable
from techpulse.operators import ingest
from techpulse.plans.inputs import landed_events, message_log, raw_events
from techpulse.schemas import INGESTED_EVENT
from techpulse.session import new_run_folder
from techpulse.sources import messages as msg

# The written flat table also keeps where the kept copy was fetched.
FLAT_WITH_POSITION = StructType(INGESTED_EVENT.fields + [StructField("poll_id", LongType()),
                                                         StructField("poll_pos", IntegerType())])


def raw_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw events with the declared nested schema, every row as fetched."""
    return raw_events(spark, data_dir)


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events of the four tracked types (exact, case-sensitive)."""
    return ingest.filter_event_types(raw_events(spark, data_dir)).select("poll_id", "poll_pos", "id", "type")


def require_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with a non-empty id."""
    return ingest.require_event_id(raw_events(spark, data_dir)).select("poll_id", "poll_pos", "id")


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searchable text of every raw event."""
    return (ingest.with_event_text(raw_events(spark, data_dir))
            .select("poll_id", "poll_pos", "id", "text_content"))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event flattened to the seven-field flat event."""
    return ingest.normalize_events(raw_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First accepted occurrence of each event id and its number of copies."""
    return ingest.first_occurrences(raw_events(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly accepted events per poll."""
    return ingest.new_events_per_poll(raw_events(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved flat events serialised as keyed messages."""
    return msg.encode_messages(landed_events(spark, data_dir))


def replay_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved flat events with the declared seven-string schema."""
    return landed_events(spark, data_dir)


def run_batch_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Batch ingest of the landed raw events into ``out_dir``.

    Writes the deduplicated flat events (``flat_events``, with the poll and
    page position of the copy kept), the same events as keyed messages
    (``messages``) and the new-event count per poll (``poll_counts``), and
    returns the three paths. Deduplication runs once; the other two outputs
    are read from the written flat table.
    """
    raw = raw_events(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("flat_events", "messages", "poll_counts")}
    ingest.ingest_events_with_position(raw).write.mode("overwrite").parquet(paths["flat_events"])
    flat = spark.read.schema(FLAT_WITH_POSITION).parquet(paths["flat_events"])
    msg.encode_messages(flat).write.mode("overwrite").parquet(paths["messages"])
    (ingest.new_events_per_poll_of(raw_events(spark, data_dir), flat)
     .write.mode("overwrite").parquet(paths["poll_counts"]))
    return paths


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events to deduplicated flat events of the tracked types, written as
    a flat table, as keyed messages and with per-poll counts; returns the
    flat table as written."""
    paths = run_batch_ingest(spark, data_dir, new_run_folder(spark, "batch_ingest"))
    return spark.read.schema(INGESTED_EVENT).parquet(paths["flat_events"]).select(*ingest.FLAT_COLUMNS)


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw events ingested day by day of their fetch time into a growing table."""
    raw, table = raw_events(spark, data_dir), EventTable(spark, new_run_folder(spark, "daily_ingest"))
    days = sorted(r.day for r in raw.select(utc_day("fetched_at").alias("day")).distinct().collect())
    for day in days:
        table.ingest(raw.where(utc_day("fetched_at") == F.lit(day)), day)
    return table.events()


def kafka_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a publish of the saved flat events sends to the broker topic:
    key, value and topic, in the shape the Kafka sink consumes."""
    return msg.kafka_frame(msg.encode_messages(landed_events(spark, data_dir)))


def kafka_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw message rows in the Kafka source shape, from the landed message log."""
    return message_log(spark, data_dir).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

