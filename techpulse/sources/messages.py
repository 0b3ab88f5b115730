"""The keyed message log: flat events as UTF-8 JSON values keyed by repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from techpulse.functions.codecs import decode_value, message_key, message_value
from techpulse.functions.times import iso_utc
from techpulse.schemas import FLAT_FIELDS, MESSAGE
from techpulse.sources.tables import read_parquet

DEFAULT_TOPIC = "github_events"


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """A landed copy of the message log (Parquet, Kafka source shape)."""
    return read_parquet(spark, path, MESSAGE)


def stream_message_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed message log read as a stream of files in arrival order."""
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Message bytes to the seven flat-event string columns.

    A value that is not a JSON object (invalid, truncated, ``null``, an array)
    gives null in all seven; extra fields are ignored. Columns in ``keep`` are
    carried along to identify the message.

    The decoded struct is expanded by ``inline`` (one row per message, a null
    struct giving null fields). As a generator output it is a barrier for
    filter pushdown, so each value is parsed once, and filters on the decoded
    fields run after any repartitioning of the raw messages instead of being
    pushed under it.
    """
    decoded = F.inline(F.array(decode_value("value")))
    return messages.select(*keep, decoded)


def encode_messages(events: DataFrame) -> DataFrame:
    """Flat events to keyed messages: key = repository name (null when null or
    empty), value = the event as UTF-8 JSON with nulls kept. A typed
    ``collected_at`` is written as ISO 8601 UTC text."""
    fields = []
    for name in FLAT_FIELDS:
        column = F.col(name)
        if name == "collected_at" and dict(events.dtypes).get(name) == "timestamp":
            column = iso_utc(column)
        fields.append(column.alias(name))
    return events.select(message_key("repo_name").alias("key"), message_value(*fields).alias("value"))


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to the event topic. Starts from the latest offsets by default
    and tolerates data loss (expired offsets are skipped, not fatal). Needs the
    spark-sql-kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    try:
        return reader.load()
    except Exception as error:
        if "kafka" in str(error).lower() and "data source" in str(error).lower():
            raise RuntimeError("the Kafka source needs the spark-sql-kafka connector on the classpath "
                               "(spark.jars.packages)") from error
        raise


def kafka_sink_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Producer settings for publishing keyed messages: five retries and a
    200 ms linger to batch sends."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.retries": "5",
        "kafka.linger.ms": "200",
    }


def kafka_frame(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyed messages in the column shape the Kafka sink consumes."""
    return messages.select("key", "value", F.lit(topic).alias("topic"))


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish keyed messages in one batch write (needs the Kafka connector)."""
    opts = kafka_sink_options(bootstrap_servers, topic)
    messages.select("key", "value").write.format("kafka").options(**opts).save()
