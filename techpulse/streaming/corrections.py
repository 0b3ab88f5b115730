"""Repairing streamed counts: mentions that came after the watermark are added.

The stream drops what arrives too late. A correction recounts the message log in
full, compares every window with what is stored and rewrites only the days that
differ. The log is the truth, so a correction that broke off is simply run again,
and one that finds nothing wrong writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from techpulse.functions.times import utc_day
from techpulse.session import new_run_folder, path_exists

COUNTS = "window_start timestamp, window_end timestamp, matched_keyword string, event_count bigint, window_day date"
_KEY = ["window_start", "window_end", "matched_keyword"]


def read_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts of (window, term); absent storage reads as an empty table."""
    stored = spark.read.schema(COUNTS).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], COUNTS)
    return stored.drop("window_day")


def write_window_counts(counts: DataFrame, root: str) -> None:
    """Store counts of (window, term), replacing those of the UTC days they fall on."""
    writer = counts.select(*_KEY, "event_count", utc_day("window_start").alias("window_day")).repartition("window_day").write
    writer.partitionBy("window_day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def correct_window_counts(exact: DataFrame, root: str) -> DataFrame:
    """Make the counts stored under ``root`` equal to ``exact`` and tell what was wrong.

    Returns a row for every group of ``exact``: its window and term, ``exact_count``,
    ``streamed_count`` (0 if it was not stored) and ``missed``. Stored groups that
    ``exact`` does not have are removed from the days that it covers.
    """
    spark = exact.sparkSession
    stored = read_window_counts(spark, root).withColumnRenamed("event_count", "streamed_count")
    compared = exact.withColumnRenamed("event_count", "exact_count").join(stored, _KEY, "full").withColumn("day", utc_day("window_start"))
    # Written down before anything is replaced: the comparison reads the table it corrects.
    path = f"{new_run_folder(spark, 'count_correction')}/compared"
    compared.write.parquet(path)
    compared = spark.read.schema(compared.schema).parquet(path)
    wrong = compared.where("NOT equal_null(exact_count, streamed_count)").select("day").distinct()
    right = compared.join(wrong, "day", "left_semi").where("exact_count IS NOT NULL")
    if not right.isEmpty():
        write_window_counts(right.withColumnRenamed("exact_count", "event_count"), root)
    streamed = F.coalesce("streamed_count", F.lit(0))
    return compared.where("exact_count IS NOT NULL").select(
        *_KEY, "exact_count", streamed.alias("streamed_count"), (F.col("exact_count") - streamed).alias("missed"))
