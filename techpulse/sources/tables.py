"""Locating the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema. Columns or nested fields missing
    from the files read as null."""
    return spark.read.schema(schema).parquet(path)
