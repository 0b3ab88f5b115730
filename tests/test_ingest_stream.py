"""The streaming ingest job on made-up raw events, one file per micro-batch:
first copy in fetch order, one-hour horizon, re-emission after it."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from techpulse.schemas import API_PAGE, RAW_EVENT
from techpulse.session import new_run_folder
from techpulse.sources.api_pages import stream_api_pages
from techpulse.sources.raw_events import stream_raw_events
from techpulse.streaming import ingest_stream as ing
from techpulse.streaming.metrics_stream import run_until_caught_up

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def raw(eid, repo, poll, pos, fetched):
    return (eid, "PushEvent", (1, "u"), (2, repo), "2026-03-02T11:00:00Z", None, poll, pos, fetched)


BATCHES = [
    [raw("a", "later/copy", 0, 5, T0), raw("a", "first/copy", 0, 2, T0), raw("b", "o/b", 0, 3, T0),
     raw("c", "o/c", 0, 4, T0)],
    [raw("b", "o/b", 1, 0, T0 + dt.timedelta(minutes=30))],
    [raw("c", "o/c", 2, 0, T0 + dt.timedelta(hours=2)), raw("d", "o/d", 2, 1, T0 + dt.timedelta(hours=2))],
]


EMITTED = [("a", "first/copy", T0), ("b", "o/b", T0), ("c", "o/c", T0), ("c", "o/c", T0 + dt.timedelta(hours=2)),
           ("d", "o/d", T0 + dt.timedelta(hours=2))]


def ingest(spark, zone="UTC"):
    """Run the ingest and message queries over the made-up batches, each file a micro-batch."""
    folder = new_run_folder(spark, "test_ingest_stream")
    for rows in BATCHES:
        spark.createDataFrame(rows, RAW_EVENT).coalesce(1).write.mode("append").parquet(f"{folder}/source")
    paths = ing.IngestStreamPaths.under(folder)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw_stream = stream_raw_events(spark, f"{folder}/source", max_files_per_trigger=1)
        run_until_caught_up(ing.start_ingest_stream(raw_stream, paths, available_now=True))
        run_until_caught_up(ing.start_message_stream(ing.stream_ingested_events(spark, paths), paths, available_now=True))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return paths


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_horizon_and_first_copy(spark, zone):
    paths = ingest(spark, zone)
    flat = spark.read.parquet(paths.flat).collect()
    assert sorted((r.event_id, r.repo_name, r.collected_at) for r in flat) == EMITTED
    assert spark.read.parquet(paths.messages).count() == len(EMITTED)


def test_a_repeated_micro_batch_is_read_once(spark):
    """Without its commit record, the last micro-batch runs again after a restart."""
    paths = ingest(spark)
    commits = sorted(glob.glob(f"{paths.checkpoint.removeprefix('file:')}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for record in (commits[-1], os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")):
        os.unlink(record)
    source = f"{paths.checkpoint.rsplit('/', 1)[0]}/source"
    run_until_caught_up(ing.start_ingest_stream(stream_raw_events(spark, source, max_files_per_trigger=1), paths, available_now=True))
    run_until_caught_up(ing.start_message_stream(ing.stream_ingested_events(spark, paths), paths, available_now=True))
    assert spark.read.parquet(paths.messages).count() == spark.read.parquet(paths.flat).count() == len(EMITTED)


def test_saved_pages_are_ingested_as_they_arrive(spark):
    """The same made-up events, saved as whole pages, of which one is cut short."""
    folder = new_run_folder(spark, "test_page_stream")
    paths = ing.IngestStreamPaths.under(folder)
    for rows in BATCHES:
        events = [{"id": r[0], "type": r[1], "repo": {"name": r[3][1]}, "actor": {"login": "u"}} for r in sorted(rows, key=lambda r: r[7])]
        pages = [(rows[0][6], rows[0][8], json.dumps(events)), (rows[0][6] + 10, rows[0][8], '[{"id": "z"')]
        spark.createDataFrame(pages, API_PAGE).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        run_until_caught_up(ing.start_ingest_stream(stream_api_pages(spark, f"{folder}/source", 1), paths, available_now=True))
        run_until_caught_up(ing.start_message_stream(ing.stream_ingested_events(spark, paths), paths, available_now=True))
    flat = spark.read.parquet(paths.flat).collect()
    assert sorted((r.event_id, r.repo_name, r.collected_at) for r in flat) == EMITTED
    assert spark.read.parquet(paths.messages).count() == len(EMITTED)
