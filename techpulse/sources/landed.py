"""Saved flat events for offline replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from techpulse.schemas import FLAT_EVENT
from techpulse.sources.tables import read_parquet


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Saved flat events (Parquet) with the seven-string schema, unchanged."""
    return read_parquet(spark, path, FLAT_EVENT)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved flat events as a JSON array file (optionally with a byte-order
    mark), with the seven-string schema."""
    return spark.read.schema(FLAT_EVENT).option("multiLine", True).json(path)


def stream_landed_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved flat events read as a stream of Parquet files in arrival order."""
    reader = spark.readStream.schema(FLAT_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
