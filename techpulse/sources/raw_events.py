"""Raw events as fetched from the public activity API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from techpulse.schemas import RAW_EVENT
from techpulse.sources.tables import read_parquet


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw events (Parquet) with the declared nested schema; every row
    as stored, repeats included."""
    return read_parquet(spark, path, RAW_EVENT)


def read_raw_event_pages(spark: SparkSession, path: str) -> DataFrame:
    """API pages saved as JSON files, each a JSON array of events. A page that
    is not valid JSON gives no rows. Fields outside the declared schema are
    ignored; missing ones read as null."""
    return (spark.read.schema(RAW_EVENT)
            .option("multiLine", True)
            .option("mode", "DROPMALFORMED")
            .json(path))


def stream_raw_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events landed as Parquet files, read as a stream in arrival order."""
    reader = spark.readStream.schema(RAW_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
