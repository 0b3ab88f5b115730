"""Compaction of the metrics log: finished windows move into a table by day.

The stream writes a small folder per micro-batch. Once the watermark has passed a
window its rows never change, so a compaction copies them into a *segment*, a table
partitioned by UTC day, and then commits the list of micro-batches it has read with
the time up to which their windows are closed. From that moment readers take closed
rows from the segment and no longer from the micro-batch, whether its folder still
exists, is gone or is written again by a replay. A compaction that broke off has no
list and is invisible.

Layout, beside the folders of the micro-batches::

    <root>/_compacted/segment=<s>/window_day=<d>/part-*.parquet
    <root>/_compacted_batches/segment=<s>/    run, micro-batch, closed_until and whether
                                              no row of the micro-batch is open (emptied)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from techpulse.functions.times import utc_day
from techpulse.schemas import WINDOW_UPDATE
from techpulse.session import glob_paths
from techpulse.sources import metrics_store as store

_BATCHES = "run_id bigint, batch_id bigint, closed_until timestamp, emptied boolean"


def _segments(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed segments."""
    return [m.rsplit("/", 2)[1] for m in glob_paths(spark, f"{root.rstrip('/')}/_compacted_batches/segment=*/{store.MARKER}")]


def read_open(spark: SparkSession, root: str, schema: StructType = WINDOW_UPDATE, stored: DataFrame | None = None) -> DataFrame:
    """The rows of the log that no segment has taken over. ``stored`` is the log by
    micro-batch if it has been read already: listing thousands of folders takes long."""
    rows, names = stored or store.read_log(spark, root, schema), _segments(spark, root)
    if not names:
        return rows
    taken = spark.read.schema(_BATCHES).parquet(*[f"{root.rstrip('/')}/_compacted_batches/{n}" for n in names])
    closed = taken.groupBy("run_id", "batch_id").agg(F.max("closed_until").alias("closed_until"))
    return rows.join(closed, ["run_id", "batch_id"], "left").where(
        F.coalesce(F.col("window_end") > F.col("closed_until"), F.lit(True))).select(*schema.names)


def read_compacted(spark: SparkSession, root: str, schema: StructType = WINDOW_UPDATE) -> DataFrame:
    """The rows of the log that segments hold."""
    base, names = f"{root.rstrip('/')}/_compacted", _segments(spark, root)
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{n}" for n in names]).select(*schema.names)


def read_whole_log(spark: SparkSession, root: str, schema: StructType = WINDOW_UPDATE) -> DataFrame:
    """The log with a column ``compacted``; equal before, during and after a compaction but for that column."""
    return read_compacted(spark, root, schema).withColumn("compacted", F.lit(True)).unionByName(
        read_open(spark, root, schema).withColumn("compacted", F.lit(False)))


def compact_log(spark: SparkSession, root: str, delay: str = "2 minutes", schema: StructType = WINDOW_UPDATE) -> DataFrame:
    """Move the rows of closed windows into a new segment.

    A window is closed if it ends no later than its run's latest window start less the
    watermark ``delay``. Returns the ``folder`` of every micro-batch that has no open
    row left. Readers no longer need these folders; whoever owns the log may delete
    them at any time. Compacting again without new rows writes nothing.
    """
    base, segment = root.rstrip("/"), f"segment={uuid.uuid4().hex}"
    # Read once for all steps: thousands of small files take long, and a micro-batch that
    # arrives meanwhile must not be listed without its rows.
    stored = store.read_log(spark, root, schema).checkpoint()
    still_open = read_open(spark, root, schema, stored)
    ends = read_compacted(spark, root, schema).select("run_id", "window_start").union(still_open.select("run_id", "window_start")).groupBy(
        "run_id").agg((F.max("window_start") - F.expr(f"INTERVAL {delay}")).alias("closed_until"))
    closed = still_open.join(ends, "run_id").where("window_end <= closed_until").select(*schema.names)
    if not closed.isEmpty():
        days = closed.withColumn("window_day", utc_day("window_start")).hint("rebalance", "window_day")
        days.write.partitionBy("window_day").parquet(f"{base}/_compacted/{segment}")
        batches = stored.join(ends, "run_id").groupBy("run_id", "batch_id").agg(
            F.max("closed_until").alias("closed_until"),
            F.bool_and(F.coalesce(F.col("window_end") <= F.col("closed_until"), F.lit(False))).alias("emptied"))
        batches.write.parquet(f"{base}/_compacted_batches/{segment}")
    names = _segments(spark, root)
    if not names:
        return spark.createDataFrame([], "folder string")
    taken = spark.read.schema(_BATCHES).parquet(*[f"{base}/_compacted_batches/{n}" for n in names])
    done = store.stored_batches(spark, root).join(taken.where("emptied"), ["run_id", "batch_id"], "left_semi")
    return done.select(F.format_string(f"{base}/run_id=%d/batch_id=%d", "run_id", "batch_id").alias("folder"))
