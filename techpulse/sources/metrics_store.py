"""Stored metrics: the update log, the timeline, CSV export and key-value publishing.

Layout of a log root::

    <root>/run_id=<r>/batch_id=<b>/part-*.parquet
    <root>/run_id=<r>/batch_id=<b>/_SUCCESS    completion marker

Each micro-batch is written to its own directory with overwrite, so a replay
of the batch replaces the earlier copy. Readers take only directories that
hold the marker, so a batch that is half written is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from techpulse.schemas import WINDOW_UPDATE, WINDOW_UPDATE_CSV
from techpulse.session import glob_paths, path_exists, shared_file, touch_all, work_root

MARKER = "_SUCCESS"
_BATCH = ["run_id", "batch_id"]
_DATA_COLUMNS = ["window_start", "window_end", "matched_keyword", "event_count", "repos"]
_ROWS_AT_ONCE = 10_000


def batch_dir(root: str, run_id: int, batch_id: int) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}/batch_id={batch_id}"


def write_log_batch(updates: DataFrame, root: str, run_id: int, batch_id: int,
                    columns: list[str] | None = None) -> None:
    """Store one micro-batch of window updates in its own directory,
    replacing any earlier copy. The committer writes the completion marker."""
    (updates.select(*(columns or _DATA_COLUMNS))
     .write.mode("overwrite").parquet(batch_dir(root, run_id, batch_id)))


def write_log_bulk(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Store many micro-batches at once (a backfill of an emitted log).

    Exact repeats of a replayed batch are stored once. New batches are written by the
    tasks straight into their directories, each marked once its rows are in place.
    Directories that exist already are replaced (dynamic partition overwrite).
    """
    if path_exists(spark, root):
        stored = stored_batches(spark, root)
        _replace_batches(spark, log.join(stored, _BATCH, "left_semi"), root)
        log = log.join(stored, _BATCH, "left_anti")
    name = uuid.uuid4().hex

    def write(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = shared_file(root.rstrip("/"))
        task = TaskContext.get()
        for (run_id, batch_id), same in groupby(_split_by_batch(rows), itemgetter(0)):
            folder = batch_dir(base, run_id, batch_id)
            system.create_dir(folder)
            # Written under a hidden name: a repeated task never leaves half a file.
            unfinished = f"{folder}/_{name}-{task.taskAttemptId()}"
            _write_file(system, unfinished, (part for _, part in same))
            system.move(unfinished, f"{folder}/part-{task.partitionId():05d}-{name}.parquet")
            system.open_output_stream(f"{folder}/{MARKER}").close()
        yield from ()

    (_distinct_by_batch(spark, log).sortWithinPartitions(*_BATCH).mapInArrow(write, "run_id bigint")
     .write.format("noop").mode("overwrite").save())


def _distinct_by_batch(spark: SparkSession, log: DataFrame) -> DataFrame:
    """The log without repeats, the rows of a micro-batch in one partition."""
    # An explicit number of partitions keeps adaptive execution from merging
    # this narrow table into one writing task.
    return (log.repartition(_tasks(spark), *_BATCH)
            .dropDuplicates([*_BATCH, "window_start", "matched_keyword"]).select(*_BATCH, *_DATA_COLUMNS))


def _replace_batches(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Replace the directories of the batches in ``log``, and mark them as complete
    once all are written."""
    (_distinct_by_batch(spark, log).write.partitionBy(*_BATCH)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root))
    batches = log.select(*_BATCH).distinct().repartition(_tasks(spark))
    touch_all(batches.select(F.format_string(f"{root.rstrip('/')}/run_id=%d/batch_id=%d/{MARKER}", *_BATCH)))


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _split_by_batch(rows: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Cut sorted rows where the run or micro-batch changes."""
    for chunk in rows:
        start = 0
        for batch, same in groupby(zip(*(chunk[c].to_pylist() for c in _BATCH))):
            length = sum(1 for _ in same)
            yield batch, chunk.slice(start, length).select(_DATA_COLUMNS)
            start += length


def _write_file(system: fs.FileSystem, path: str, parts: Iterable[pa.RecordBatch]) -> None:
    left = iter(parts)
    first = next(left)
    with system.open_output_stream(path) as out, pq.ParquetWriter(out, first.schema) as file:
        for part in chain([first], left):
            file.write_batch(part)


# A repository-grain update log: one count per (window, term, repository).
WINDOW_REPO_UPDATE = StructType([
    StructField("run_id", LongType()),
    StructField("batch_id", LongType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("matched_keyword", StringType()),
    StructField("event_count", LongType()),
    StructField("repo_name", StringType()),
])


def stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """Run and batch id of every directory under ``root``, complete or not, as of now:
    directories that come or go later do not change the list."""
    work_root(spark)  # sets a checkpoint folder if there is none
    runs = glob_paths(spark, f"{root.rstrip('/')}/run_id=*")

    def names(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rows:
            for run in chunk["run"].to_pylist():
                system, path = shared_file(run)
                found = [int(f.base_name.split("=")[1]) for f in system.get_file_info(fs.FileSelector(path))
                         if f.base_name.startswith("batch_id=")]
                yield pa.record_batch({"run_id": pa.array([int(run.rsplit("=", 1)[1])] * len(found), pa.int64()),
                                       "batch_id": pa.array(found, pa.int64())})

    found = spark.createDataFrame([(r,) for r in runs], "run string").mapInArrow(names, "run_id bigint, batch_id bigint")
    return found.checkpoint()


def _read_stored(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The complete batch directories under ``root`` with the declared schema
    (the directories supply run and batch ids). The tasks look into the directories:
    there can be too many for the driver to list and plan."""
    columns = to_arrow_schema(schema)

    def read(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = shared_file(root.rstrip("/"))
        parts, size = [], 0
        for part in chain.from_iterable(_read_batch(system, batch_dir(base, r["run_id"], r["batch_id"]), r, columns)
                                        for chunk in rows for r in chunk.to_pylist()):
            parts.append(part)
            size += part.num_rows
            if size >= _ROWS_AT_ONCE:
                yield from pa.Table.from_batches(parts).combine_chunks().to_batches()
                parts, size = [], 0
        yield from pa.Table.from_batches(parts, columns).combine_chunks().to_batches()

    return stored_batches(spark, root).repartition(_tasks(spark), *_BATCH).mapInArrow(read, schema)


def _read_batch(system: fs.FileSystem, folder: str, ids: dict[str, int], columns: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in one directory; none if it lacks the marker."""
    names = {f.base_name for f in system.get_file_info(fs.FileSelector(folder))}
    for name in sorted(names) if MARKER in names else []:
        if name.startswith(("_", ".")):
            continue
        with system.open_input_file(f"{folder}/{name}") as source:
            for part in pq.ParquetFile(source, coerce_int96_timestamp_unit="us").iter_batches(_ROWS_AT_ONCE, use_threads=False):
                yield pa.record_batch([
                    part[c.name].cast(c.type) if c.name in part.schema.names
                    else pa.repeat(pa.scalar(ids.get(c.name), c.type), part.num_rows) for c in columns], schema=columns)


def read_log(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The stored update log with its declared schema, committed batches only;
    an absent or empty root reads as an empty typed table."""
    return _read_stored(spark, root, schema or WINDOW_UPDATE)


def write_timeline_batch(entries: DataFrame, root: str, run_id: int, batch_id: int) -> None:
    """Store the snapshot entry of one micro-batch next to its log batch."""
    entries.select("write_seq", "entry").write.mode("overwrite").parquet(batch_dir(root, run_id, batch_id))


def read_timeline_batch(spark: SparkSession, root: str, run_id: int, batch_id: int) -> DataFrame:
    """The stored snapshot entry of one micro-batch."""
    return spark.read.schema("write_seq bigint, entry string").parquet(batch_dir(root, run_id, batch_id))


def read_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Stored timeline entries (run, write order, JSON text); absent storage
    reads as an empty typed table."""
    schema = StructType([StructField("run_id", LongType()), StructField("write_seq", LongType()),
                         StructField("entry", StringType())])
    return _read_stored(spark, root, schema)


# A term may be empty, begin or end with a blank, or hold quotes, backslashes and line
# breaks. By default, CSV readers and writers drop blanks and confuse empty with null.
_CSV = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "multiLine": "true", "escape": '"',
        "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write flat rows as a folder of CSV files with a header. Timestamps keep
    microseconds and an explicit offset."""
    (rows.write.mode("overwrite")
     .options(**_CSV).csv(path))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV rows back with the declared schema."""
    return (spark.read.schema(WINDOW_UPDATE_CSV)
            .option("mode", "FAILFAST")
            .options(**_CSV).csv(path))


class StoreClient(Protocol):
    """What publishing needs of a key-value store: a context manager around the
    writes of one task. Every write names its ``version``, a micro-batch for one."""

    def __enter__(self) -> StoreClient: ...

    def __exit__(self, *error: object) -> None: ...

    def set(self, run_id: int, store_key: str, member: str, value: int, version: str) -> None:
        """Set a member's value, replacing an earlier one, and the version that wrote it."""

    def add(self, run_id: int, store_key: str, member: str, change: int, version: str) -> None:
        """Add to a member's value. Adding again for the version that wrote last replaces what it added."""

    def push(self, run_id: int, store_key: str, member: str, version: str, keep: int) -> None:
        """Put a member first in a list, whose values are positions, and remove those from
        position ``keep`` on. Pushing again for the version that came last replaces its member."""

    def keep_only(self, version: str) -> None:
        """Remove all members that ``version`` did not write."""


def _write_rows(rows: DataFrame, client: Callable[[], StoreClient], write: Callable[[StoreClient, Row], None]) -> None:
    """Open a client in every task that has rows and write them."""

    def write_partition(partition: Iterable[Row]) -> None:
        left = iter(partition)
        first = next(left, None)
        if first is not None:
            with client() as store:
                for row in chain([first], left):
                    write(store, row)

    rows.foreachPartition(write_partition)


def publish(rows: DataFrame, client: Callable[[], StoreClient]) -> None:
    """Replace the content of a store by ``(run_id, store_key, member, value)`` rows.

    Once all rows are set, members left by an earlier publish are removed: timeline
    entries that dropped out, for one. Values are absolute, so publishing twice, or
    repeating a failed task, leaves the store unchanged.
    """
    version = uuid.uuid4().hex
    _write_rows(rows, client, lambda store, r: store.set(r.run_id, r.store_key, r.member, r.value, version))
    with client() as store:
        store.keep_only(version)


def publish_changes(changes: DataFrame, client: Callable[[], StoreClient], version: str) -> None:
    """Add ``(run_id, store_key, member, change)`` rows to the values in a store, once per ``version``."""
    _write_rows(changes, client, lambda store, r: store.add(r.run_id, r.store_key, r.member, r.change, version))


def publish_entry(entries: DataFrame, client: Callable[[], StoreClient], version: str, keep: int) -> None:
    """Put the ``(run_id, store_key, member)`` row of a micro-batch first in its list of ``keep``."""
    _write_rows(entries, client, lambda store, r: store.push(r.run_id, r.store_key, r.member, version, keep))
