"""A growing table of events, extended once a day at the cost of the day.

The table lies in one folder per day of ingest. Beside it, an index holds the ids
stored so far, sorted by a hash bucket, so that Parquet's statistics lead to one. A
run reads the ids in the buckets that its own fall into, and no other column of the
table, tells new ids from stored ones, and appends; nothing stored is written again. A day counts once the report of its run is
stored, which is written last; what a broken run left behind is ignored and replaced
when the day is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from techpulse.operators.ingest import FLAT_COLUMNS, ingest_events_with_position
from techpulse.schemas import INGESTED_EVENT
from techpulse.session import glob_paths

#: Buckets of the id index. An id's bucket never changes, so neither may this number once a table exists.
BUCKETS = 256
_DAY = T.StructField("ingest_day", T.DateType())
EVENTS = T.StructType([*INGESTED_EVENT.fields, _DAY])
REPORTS = T.StructType([_DAY, *(T.StructField(n, T.LongType()) for n in ("rows_read", "events_added", "events_known"))])


class EventTable:
    """The events stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def days(self) -> list[str]:
        """The days whose run is complete."""
        return [p.rsplit("/", 2)[1].removeprefix("ingest_day=") for p in glob_paths(self.spark, f"{self.root}/reports/ingest_day=*/_SUCCESS")]

    def events(self) -> DataFrame:
        """All stored events with their ``ingest_day``."""
        return self._read("events", EVENTS)

    def reports(self) -> DataFrame:
        """Per run: rows read, events added and events that were stored already."""
        return self._read("reports", REPORTS)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        days, base = self.days(), f"{self.root}/{table}"
        if not days:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/ingest_day={d}" for d in days])
        return stored.select(*schema.names)

    def _known(self, buckets: list[int], before: list[str]) -> DataFrame:
        """The stored ids in some buckets."""
        base = f"{self.root}/ids"
        return (self.spark.read.schema("event_id string, bucket int, ingest_day date").option("basePath", base)
                .parquet(*[f"{base}/ingest_day={d}" for d in before]).where(F.col("bucket").isin(buckets)).select("event_id"))

    def ingest(self, raw: DataFrame, day: dt.date) -> None:
        """Add the events of ``raw``, the raw rows fetched on ``day``, whose id is not stored yet.

        Of several copies the first in fetch order is taken. Running a complete day
        again adds nothing and keeps its report.
        """
        if day.isoformat() in self.days():
            return
        at = f"ingest_day={day.isoformat()}"
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        read, stored = Observation(), Observation()
        found = ingest_events_with_position(raw.observe(read, F.count("*").alias("n"))).select(*FLAT_COLUMNS).persist()
        try:
            touched, n_found = found.agg(F.collect_set(bucket), F.count("*")).first()  # at most ``buckets`` numbers
            before = self.days()
            new = found.join(self._known(touched, before), "event_id", "left_anti") if before else found
            new.write.mode("overwrite").parquet(f"{self.root}/events/{at}")
        finally:
            found.unpersist()
        added = self.spark.read.schema(INGESTED_EVENT).parquet(f"{self.root}/events/{at}").observe(stored, F.count("*").alias("n"))
        added.select("event_id", bucket).repartition("bucket").sortWithinPartitions("bucket").write.mode("overwrite").parquet(f"{self.root}/ids/{at}")
        n_added = stored.get["n"]
        report = self.spark.createDataFrame([(day, read.get["n"], n_added, n_found - n_added)], REPORTS)
        report.drop("ingest_day").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/reports/{at}")
