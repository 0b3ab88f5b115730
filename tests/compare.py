"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["repo_events", "activity_messages", "landed_events", "window_updates", "timeline_entries", "term_lists"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value):
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, duck_rows: Counter, name: str) -> None:
    if spark_rows == duck_rows:
        return
    only_spark = list((spark_rows - duck_rows).elements())[:5]
    only_duck = list((duck_rows - spark_rows).elements())[:5]
    raise AssertionError(
        f"{name}: {sum(spark_rows.values())} rows vs {sum(duck_rows.values())} in the reference SQL\n"
        f"only in Spark: {only_spark}\nonly in reference: {only_duck}")
