"""Readers for the tables of a data folder, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from techpulse.schemas import TIMELINE_ENTRY, WINDOW_UPDATE
from techpulse.session import path_exists
from techpulse.sources.api_pages import read_api_pages
from techpulse.sources.landed import read_landed_events
from techpulse.sources.messages import decode_messages, read_message_log
from techpulse.sources.raw_events import read_raw_events
from techpulse.sources.tables import read_parquet, table_path
from techpulse.sources.vocabulary import load_terms


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, "repo_events"))


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api_pages(spark, table_path(data_dir, "api_pages"))


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(data_dir, "activity_messages"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events decoded from the message log, with partition and offset."""
    return decode_messages(message_log(spark, data_dir))


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_events(spark, table_path(data_dir, "landed_events"))


def _stored_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stored metrics; before the first write the storage is absent and reads
    as an empty table with the declared columns."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_parquet(spark, path, schema)


def update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update log of the streaming metrics job (empty when absent)."""
    return _stored_or_empty(spark, table_path(data_dir, "window_updates"), WINDOW_UPDATE)


def timeline_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored timeline snapshots (empty when absent)."""
    return _stored_or_empty(spark, table_path(data_dir, "timeline_entries"), TIMELINE_ENTRY)


def vocabulary(spark: SparkSession, data_dir: str, list_name: str = "default") -> list[str]:
    return load_terms(spark, table_path(data_dir, "term_lists"), list_name)
