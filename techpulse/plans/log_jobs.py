"""Jobs over the update log of the streaming metrics job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from techpulse.functions.times import utc_day
from techpulse.operators import update_log as ul
from techpulse.operators.leaderboards import top_n_per_group
from techpulse.plans.inputs import update_log
from techpulse.schemas import WINDOW_UPDATE
from techpulse.session import new_run_folder, path_exists, remove_own_folder, remove_own_folders
from techpulse.sources import metrics_store as store
from techpulse.sources.log_compaction import compact_log, read_whole_log

# The current-state table: the latest emitted row of every (run, window, term).
STATE_TABLE = StructType([
    StructField("run_id", WINDOW_UPDATE["run_id"].dataType),
    StructField("window_start", WINDOW_UPDATE["window_start"].dataType),
    StructField("matched_keyword", WINDOW_UPDATE["matched_keyword"].dataType),
    StructField("window_end", WINDOW_UPDATE["window_end"].dataType),
    StructField("event_count", WINDOW_UPDATE["event_count"].dataType),
    StructField("repos", WINDOW_UPDATE["repos"].dataType),
    StructField("last_batch_id", WINDOW_UPDATE["batch_id"].dataType),
    StructField("window_day", DateType()),
])


def metrics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored update log with its declared schema, every row."""
    return update_log(spark, data_dir)


def metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the emitted updates as one directory per run and micro-batch,
    replayed batches stored once, and read the committed log back."""
    root = f"{new_run_folder(spark, 'metrics_sink')}/log"
    store.write_log_bulk(spark, update_log(spark, data_dir), root)
    return ul.sorted_repos(store.read_log(spark, root)).select(*ul.LOG_COLUMNS)


def compact_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the emitted updates by micro-batch, move finished windows into a table
    by day, delete the folders this leaves empty, and read the whole log back."""
    root = f"{new_run_folder(spark, 'compacted_log')}/log"
    store.write_log_bulk(spark, update_log(spark, data_dir), root)
    remove_own_folders(compact_log(spark, root))
    return ul.sorted_repos(read_whole_log(spark, root)).select(*ul.LOG_COLUMNS, "compacted")


def batch_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.batch_keyword_totals(update_log(spark, data_dir))


def batch_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.batch_repo_totals(update_log(spark, data_dir))


def batch_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.batch_totals(update_log(spark, data_dir))


def batch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.batch_snapshots(update_log(spark, data_dir))


def encode_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.encode_snapshots(ul.batch_snapshots(update_log(spark, data_dir)))


def running_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.keyword_totals(update_log(spark, data_dir))


def running_keyword_totals_reemit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.keyword_totals_reemit(update_log(spark, data_dir))


def running_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.repo_totals(update_log(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.grand_total(update_log(spark, data_dir))


def overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.overcount_audit(update_log(spark, data_dir))


def replayed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ul.replayed_batches(update_log(spark, data_dir))


def term_repo_leaderboard(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per term, the ``n`` repositories that mention it most."""
    per_pair = (ul.final_repo_counts(update_log(spark, data_dir))
                .groupBy("matched_keyword", "repository").agg(F.sum("n").cast("long").alias("count"))
                .withColumnRenamed("matched_keyword", "keyword"))
    return top_n_per_group(per_pair, "keyword", "repository", n)


def upsert_state(spark: SparkSession, state_root: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the current-state table under ``state_root``.

    The table is partitioned by the UTC day of ``window_start``. A merge reads
    only the days its updates touch (partition pruning), merges them, stages
    the result in a scratch folder and then replaces just those day
    partitions, so its cost follows the updates, not the table: with a
    watermark, a streaming batch touches the latest day or two. Merging the
    same batch again leaves the table unchanged. Returns the state table.
    """
    days = updates.select(utc_day("window_start").alias("window_day")).distinct()
    exists = path_exists(spark, state_root)
    current = None
    if exists:
        current = (spark.read.schema(STATE_TABLE).parquet(state_root)
                   .join(days, "window_day", "left_semi").drop("window_day"))
    merged = ul.merge_state(current, updates).withColumn("window_day", utc_day("window_start"))
    staging = f"{state_root}_staging/{uuid.uuid4().hex}"
    merged.write.partitionBy("window_day").parquet(staging)
    staged = spark.read.schema(STATE_TABLE).parquet(staging)
    writer = staged.write.partitionBy("window_day")
    if exists:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(state_root)
    else:
        writer.parquet(state_root)
    remove_own_folder(spark, staging)
    return spark.read.schema(STATE_TABLE).parquet(state_root).drop("window_day")


def window_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update log merged into a fresh current-state table keyed by run,
    window and term."""
    state_root = f"{new_run_folder(spark, 'window_state')}/state"
    return upsert_state(spark, state_root, update_log(spark, data_dir))


def metrics_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct update-log rows exported as CSV with a header and read back
    with the declared schema."""
    path = f"{new_run_folder(spark, 'metrics_csv')}/csv"
    store.write_csv(ul.to_csv_rows(update_log(spark, data_dir)), path)
    return store.read_csv(spark, path)


