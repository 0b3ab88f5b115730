"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "techpulse", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Times are stored and compared in UTC, adaptive execution coalesces small
    shuffles and splits skewed ones, and the web UI stays off. On a cluster
    (or with ``rocksdb_state=True``) streaming state lives in RocksDB, bundled
    with Spark, which keeps it off the JVM heap and checkpoints it
    incrementally, so window and deduplication state can grow past executor
    memory; in local mode the default in-memory store is faster for small
    state. A checkpoint keeps the provider it started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_rocksdb = rocksdb_state if rocksdb_state is not None else not _is_local(spark)
    if use_rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state in RocksDB, which per-key state needs."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. Where that is unset and Spark
    runs in local mode (tests, a laptop), a fresh temporary folder is set as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to the other executors.
    """
    conf_value = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_value:
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs")
    folder = tempfile.mkdtemp(prefix="techpulse-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """A folder of its own for one run of a job, under the work root."""
    root = work_root(spark)
    return f"{root}/{job_name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(system.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same
    run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.delete(hpath, True)


def remove_own_folders(folders: DataFrame) -> None:
    """Delete the folders in the only column of ``folders`` from the tasks that hold
    the rows. As above, only for what the calling job created in the same run."""
    def remove(rows: Iterable[Row]) -> None:
        for row in rows:
            system, path = shared_file(row[0])
            system.delete_dir(path)

    # Spread out by an explicit number, or a narrow list ends up in one task.
    tasks = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders.repartition(tasks).foreachPartition(remove)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = system.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location that driver and executors share,
    for code in tasks, which has no Hadoop client."""
    return fs.FileSystem.from_uri("/" + uri[5:].lstrip("/") if uri.startswith("file:/") else uri)


def touch_all(files: DataFrame) -> None:
    """Create an empty file at every location in the only column of ``files``,
    from the tasks that hold the rows."""
    def touch(rows: Iterable[Row]) -> None:
        for row in rows:
            system, path = shared_file(row[0])
            system.open_output_stream(path).close()

    files.foreachPartition(touch)


__all__ = ["build_session", "work_root", "new_run_folder", "path_exists", "glob_paths", "touch_all",
           "shared_file", "remove_own_folder", "remove_own_folders", "rocksdb_state",
           "CHECKPOINT_CONF"]
