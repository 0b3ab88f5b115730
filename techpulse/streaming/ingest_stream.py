"""The streaming ingest job.

Raw events or saved API pages (in fetch order) -> tracked types with an id -> flat events ->
deduplication of ids within a one-hour horizon of fetch time -> flat events
appended to a folder through Spark's file sink, whose log tells readers which
files count, so a repeated micro-batch is read once -> keyed messages for a
folder or a broker topic.

Deduplication remembers, in the checkpointed RocksDB state store, when the copy
last emitted of every id was fetched. Each id is an entry of its own, so a
micro-batch writes as much state as it has new ids, however many are remembered.
Ids are grouped by a hash bucket only so that one Python call handles many. Within a
micro-batch the copies of an id are taken in fetch order, so the copy emitted
is the first one fetched, whatever the order in which rows reach the task.
Ids are forgotten once the watermark on fetch time passes their horizon, so
memory stays bounded on an unbounded stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from techpulse.operators import ingest
from techpulse.schemas import INGESTED_EVENT
from techpulse.session import rocksdb_state
from techpulse.sources import messages as msg
from techpulse.sources.api_pages import accepted_page_events

DEDUP_HORIZON = "1 hour"
_HORIZON_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}

_FLAT_WITH_ORDER_COLUMNS = ["poll_id", "poll_pos"] + [f.name for f in INGESTED_EVENT.fields]
FLAT_WITH_ORDER = "poll_id bigint, poll_pos int, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in INGESTED_EVENT.fields)


def horizon_ms(horizon: str) -> int:
    """``"1 hour"`` -> 3,600,000."""
    amount, unit = horizon.split()
    return int(float(amount) * _HORIZON_SECONDS[unit.rstrip("s")] * 1000)


#: Hash buckets of ids for each state partition.
BUCKETS_PER_PARTITION = 8
#: Ids are forgotten in rounds, this many in a horizon.
_ROUNDS = 4


class FirstCopies(StatefulProcessor):
    """Emits a copy of an id when none was emitted within the horizon before it, in
    fetch order, and remembers when that was."""

    def __init__(self, horizon: str = DEDUP_HORIZON) -> None:
        self.window_ms = horizon_ms(horizon)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.emitted = handle.getMapState("emitted", "event_id string", "fetched_ms bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows, ignore_index=True).sort_values(["poll_id", "poll_pos"], kind="stable")
        fetched_ms = (batch["fetched_us"] // 1000).tolist()
        keep, last = [], {}
        for position, (event_id, now) in enumerate(zip(batch["event_id"].tolist(), fetched_ms)):
            if event_id not in last:
                stored = self.emitted.getValue((event_id,))
                last[event_id] = stored and stored[0]
            if last[event_id] is None or now - last[event_id] > self.window_ms:
                keep.append(position)
                last[event_id] = now
                self.emitted.updateValue((event_id,), (now,))
        step = max(1, self.window_ms // _ROUNDS)
        for round_ms in {-(-(fetched_ms[i] + self.window_ms) // step) * step for i in keep}:
            self.handle.registerTimer(round_ms)
        yield batch.iloc[keep][_FLAT_WITH_ORDER_COLUMNS]

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() - self.window_ms
        for event_id in [e for e, (fetched_ms,) in self.emitted.iterator() if fetched_ms <= passed]:
            self.emitted.removeKey(event_id)
        return iter([])

    def close(self) -> None:
        pass


def deduplicated_flat(raw: DataFrame, horizon: str = DEDUP_HORIZON, buckets: int | None = None) -> DataFrame:
    """Streaming flat events of the tracked types, each id emitted once per
    horizon of fetch time (first copy in fetch order). ``raw`` holds raw events,
    or saved API pages with their ``body``. ``buckets`` defaults to
    ``BUCKETS_PER_PARTITION`` times the shuffle partitions; like the number of
    state partitions it is fixed by the checkpoint once the query has run."""
    if buckets is None:
        partitions = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = BUCKETS_PER_PARTITION * partitions
    flat = (accepted_page_events(raw).withColumnRenamed("page_pos", "poll_pos") if "body" in raw.columns
            else ingest.normalize_events(ingest.accepted_events(raw)))
    kept = (flat.withWatermark("collected_at", horizon)
            # Local times, which Python would see, cannot be compared with the watermark.
            .withColumn("fetched_us", F.unix_micros("collected_at"))
            .withColumn("_bucket", F.pmod(F.xxhash64("event_id"), F.lit(buckets)))
            .groupBy("_bucket")
            .transformWithStateInPandas(FirstCopies(horizon), FLAT_WITH_ORDER, "append", "EventTime"))
    # Newly accepted events per micro-batch, reported in the query progress.
    return kept.observe("ingest", F.count(F.lit(1)).alias("new_events"))


@dataclass(frozen=True)
class IngestStreamPaths:
    """Checkpoints of the two queries, and the folders they append to."""
    checkpoint: str
    flat: str
    messages_checkpoint: str
    messages: str

    @classmethod
    def under(cls, folder: str) -> "IngestStreamPaths":
        return cls(f"{folder}/checkpoint", f"{folder}/flat", f"{folder}/messages_checkpoint", f"{folder}/messages")


def _started(writer: DataStreamWriter, available_now: bool, trigger_interval: str) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=trigger_interval)).start()


def start_ingest_stream(raw: DataFrame, paths: IngestStreamPaths, horizon: str = DEDUP_HORIZON,
                        available_now: bool = False, trigger_interval: str = "30 seconds") -> StreamingQuery:
    """Start the ingest query on a streaming DataFrame of raw events or of saved
    API pages: flat events are appended to ``paths.flat``, each exactly once."""
    writer = (deduplicated_flat(raw, horizon).drop("poll_id", "poll_pos").writeStream
              .outputMode("append").format("parquet")
              .option("path", paths.flat)
              .option("checkpointLocation", paths.checkpoint))
    with rocksdb_state(raw.sparkSession):
        return _started(writer, available_now, trigger_interval)


def stream_ingested_events(spark: SparkSession, paths: IngestStreamPaths, max_files_per_trigger: int = 1000) -> DataFrame:
    """The flat events of the ingest query, read onward as a stream."""
    return (spark.readStream.schema(INGESTED_EVENT).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(paths.flat))


def start_message_stream(events: DataFrame, paths: IngestStreamPaths, bootstrap_servers: str | None = None,
                         topic: str = msg.DEFAULT_TOPIC, available_now: bool = False,
                         trigger_interval: str = "30 seconds") -> StreamingQuery:
    """Publish streamed flat events as keyed messages, to a broker's topic or,
    without one, to ``paths.messages``. A broker may see the messages of a
    repeated micro-batch again, with equal keys and values."""
    writer = (msg.encode_messages(events).writeStream.outputMode("append")
              .option("checkpointLocation", paths.messages_checkpoint))
    if bootstrap_servers:
        writer = writer.format("kafka").options(**msg.kafka_sink_options(bootstrap_servers, topic))
    else:
        writer = writer.format("parquet").option("path", paths.messages)
    return _started(writer, available_now, trigger_interval)
