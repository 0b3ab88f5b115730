"""The growing event table and log compaction, on made-up rows and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from techpulse.functions.times import utc_day
from techpulse.operators import update_log as ul
from techpulse.operators.event_table import EventTable
from techpulse.plans import ingest_jobs, log_jobs
from techpulse.plans.inputs import raw_events, update_log
from techpulse.schemas import WINDOW_UPDATE
from techpulse.session import new_run_folder, remove_own_folders
from techpulse.sources import metrics_store as store
from techpulse.sources.log_compaction import compact_log, read_open, read_whole_log

START = dt.datetime(2026, 3, 2, 0, 0)


def test_daily_runs_equal_one_ingest(spark, odd):
    whole = {r.event_id: tuple(r) for r in ingest_jobs.ingest_raw_events(spark, odd).collect()}
    daily = ingest_jobs.daily_ingest(spark, odd).collect()
    assert {r.event_id: tuple(r)[:-1] for r in daily} == whole and len(daily) == len(whole)
    assert all(r.ingest_day == r.collected_at.date() for r in daily)


def test_repeated_and_broken_runs(spark, odd):
    raw = raw_events(spark, odd)
    first, second = sorted(r.day for r in raw.select(utc_day("fetched_at").alias("day")).distinct().collect())[:2]
    table = EventTable(spark, new_run_folder(spark, "test_events"), buckets=8)
    assert table.events().count() == 0
    rows = raw.where(utc_day("fetched_at") <= second)
    table.ingest(rows.where(utc_day("fetched_at") == first), first)
    # A run that broke off left events, but no report.
    table.events().drop("ingest_day").limit(3).write.parquet(f"{table.root}/events/ingest_day={second}")
    before = table.events().count()
    for _ in range(2):
        table.ingest(rows.where(utc_day("fetched_at") == second), second)
        assert table.events().count() == table.events().select("event_id").distinct().count() == ingest_jobs.ingest.ingest_events_with_position(rows).count()
    reports = {r.ingest_day: r for r in table.reports().collect()}
    assert reports[first].events_added == before and reports[second].events_added == table.events().count() - before
    assert sum(r.rows_read for r in reports.values()) == rows.count()


def updates(spark, batches):
    """Made-up updates: each micro-batch emits its own minute and again the one before."""
    rows = [(0, b, START + dt.timedelta(minutes=m), START + dt.timedelta(minutes=m + 1), "rag", b - m + 1, ["a"] * (b - m + 1))
            for b in batches for m in (b - 1, b) if m >= 0]
    return spark.createDataFrame(rows, WINDOW_UPDATE)


def content(frame):
    return sorted(map(tuple, frame.select(*ul.LOG_COLUMNS).collect()))


def test_a_compaction_changes_no_figure(spark):
    root = f"{new_run_folder(spark, 'test_compaction')}/log"
    store.write_log_bulk(spark, updates(spark, range(6)), root)
    before = content(store.read_log(spark, root))
    done = compact_log(spark, root)
    assert content(read_whole_log(spark, root)) == before
    remove_own_folders(done)
    assert content(read_whole_log(spark, root)) == before
    flags = {(r.window_end - START).seconds // 60: r.compacted for r in read_whole_log(spark, root).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False}
    assert compact_log(spark, root).count() == 0 and content(read_whole_log(spark, root)) == before
    # A replay of a compacted micro-batch, and later ones.
    store.write_log_bulk(spark, updates(spark, [1, *range(6, 9)]), root)
    assert content(read_whole_log(spark, root)) == content(updates(spark, range(9)))
    compact_log(spark, root)
    assert content(read_whole_log(spark, root)) == content(updates(spark, range(9)))
    assert read_open(spark, root).count() < 9


def test_a_compaction_reads_the_log_once(spark, monkeypatch):
    root = f"{new_run_folder(spark, 'test_reads')}/log"
    store.write_log_bulk(spark, updates(spark, range(6)), root)
    stored = store.read_log(spark, root).count()
    read, rows_read = store.read_log, spark.sparkContext.accumulator(0)

    def count(chunks):
        for chunk in chunks:
            rows_read.add(chunk.num_rows)
            yield chunk

    monkeypatch.setattr(store, "read_log", lambda *args: read(*args).mapInArrow(count, WINDOW_UPDATE))
    assert compact_log(spark, root).count() == 3
    assert rows_read.value == stored


def test_a_reader_never_misses_rows_silently(spark):
    root = f"{new_run_folder(spark, 'test_readers')}/log"
    store.write_log_bulk(spark, updates(spark, range(6)), root)
    reader = store.read_log(spark, root)
    remove_own_folders(compact_log(spark, root))
    with pytest.raises(Exception, match="FileNotFoundError"):
        reader.collect()


def test_the_compacted_log_equals_the_stored_one(spark, odd):
    rows = log_jobs.compact_metrics_log(spark, odd).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == content(ul.sorted_repos(ul.distinct_updates(update_log(spark, odd))))
    latest = {}
    for r in rows:
        latest[r.run_id] = max(latest.get(r.run_id, r.window_start), r.window_start)
    assert all(r.compacted == (r.window_end <= latest[r.run_id] - dt.timedelta(minutes=2)) for r in rows)
