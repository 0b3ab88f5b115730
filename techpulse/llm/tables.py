"""Reading corpus tables and writing intermediate ones to the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from techpulse.session import new_run_folder, remove_own_folder, shared_file
from techpulse.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(table_path(data_dir, name))


def hashed_sample(rows: DataFrame, n: int, total: int, *columns: str) -> DataFrame:
    """The ``n`` of ``total`` rows with the smallest hashes of ``columns``. Only about
    twice as many are looked at together, however many tasks hold the rows."""
    place, share = F.xxhash64(*columns), min(1.0, (2 * n + 100) / max(1, total))
    return rows.where(place <= min(int(share * (1 << 64)) - (1 << 63), (1 << 63) - 1)).orderBy(place, *columns).limit(n)


class Scratch:
    """Tables that one run of a job writes to cut its lineage.

    They lie under ``spark.checkpoint.dir``, so a lost executor costs only its
    unfinished tasks. ``drop`` removes a table the run no longer needs.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder, self.count = spark, new_run_folder(spark, job), 0

    def save(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        saved = self.spark.read.schema(frame.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        remove_own_folder(self.spark, saved.scratch_path)


def write_shared_file(spark: SparkSession, job: str, content: bytes) -> str:
    """Write one file in the shared work folder and return its location."""
    location = f"{new_run_folder(spark, job)}/{uuid.uuid4().hex}"
    system, path = shared_file(location)
    system.create_dir(path.rsplit("/", 1)[0])
    with system.open_output_stream(path) as out:
        out.write(content)
    return location
