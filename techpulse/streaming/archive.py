"""Archiving the message log before the broker deletes old messages.

Messages are copied byte for byte, whatever they hold, to Parquet files by UTC day
of arrival. Spark's file sink records which files count, so a restart from the
checkpoint neither loses nor repeats a message. A broker skips messages it has
already deleted without a word; the offsets that are missing tell how many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from techpulse.functions.times import utc_day
from techpulse.schemas import MESSAGE

#: Offsets that are looked through in one piece, so that a busy log partition is spread over many tasks.
OFFSETS_PER_BLOCK = 1_000_000


def start_archive_stream(messages: DataFrame, archive: str, checkpoint: str, available_now: bool = False,
                         trigger_interval: str = "1 minute") -> StreamingQuery:
    """Append a stream of messages (Kafka source shape) to the folder ``archive``."""
    writer = (messages.select(*MESSAGE.fieldNames(), utc_day("timestamp").alias("archive_day")).writeStream
              .outputMode("append").format("parquet").partitionBy("archive_day")
              .option("path", archive).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived messages in the shape of the message log, with ``archive_day``.
    A filter on that column reads only the days it names."""
    columns = T.StructType([*MESSAGE.fields, T.StructField("archive_day", T.DateType())])
    return spark.read.schema(columns).parquet(archive)


def with_lost_messages(messages: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Add ``lost_before``: how many offsets are missing between a message and the one
    before it in its log partition; 0 for the first. Of rows that repeat an offset,
    as when an archive was begun again without its checkpoint, one is kept.

    Neighbours are found within blocks of offsets; for the first message of a block,
    the one before comes from a table with one row per block.
    """
    rows = messages.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    in_block = Window.partitionBy("partition", "_block").orderBy("offset")
    last = rows.groupBy("partition", "_block").agg(F.max("offset").alias("_last"))
    earlier = last.select("partition", "_block", F.lag("_last").over(Window.partitionBy("partition").orderBy("_block")).alias("_earlier"))
    before = F.coalesce("_before", "_earlier")
    return (rows.withColumn("_before", F.lag("offset").over(in_block)).join(earlier, ["partition", "_block"])
            .withColumn("lost_before", F.coalesce(F.col("offset") - before - 1, F.lit(0)))
            .where("lost_before >= 0").select(*messages.columns, "lost_before"))
