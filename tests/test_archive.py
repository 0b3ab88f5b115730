"""The archive of the message log: whole, unchanged, and honest about what the broker lost."""

from __future__ import annotations

import datetime as dt

from techpulse.plans import mention_jobs
from techpulse.plans.inputs import message_log, vocabulary
from techpulse.schemas import MESSAGE
from techpulse.session import new_run_folder
from techpulse.sources.messages import stream_message_log
from techpulse.streaming import archive
from techpulse.streaming.metrics_stream import run_until_caught_up

from tests.compare import rows_of_spark


def archived(spark, source: str, folder: str):
    run_until_caught_up(archive.start_archive_stream(stream_message_log(spark, source, 1), f"{folder}/archive", f"{folder}/checkpoint",
                                                     available_now=True))
    return archive.read_archive(spark, f"{folder}/archive")


def test_damaged_messages_are_kept_and_a_restart_repeats_none(spark):
    """Made-up messages: truncated, empty and null values are archived like any other."""
    noon = dt.datetime(2026, 3, 2, 12)
    rows = [(b"o/r", v, "t", 0, i, noon + dt.timedelta(hours=8 * i), 0) for i, v in enumerate([b'{"event_id": "1"}', b'{"even', b"", None, b"\xff\x00"])]
    folder = new_run_folder(spark, "test_archive")
    spark.createDataFrame(rows[:3], MESSAGE).coalesce(1).write.parquet(f"{folder}/source")
    assert archived(spark, f"{folder}/source", folder).count() == 3
    spark.createDataFrame(rows[3:], MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/source")
    stored = archived(spark, f"{folder}/source", folder)
    assert rows_of_spark(stored.drop("archive_day")) == rows_of_spark(spark.createDataFrame(rows, MESSAGE))
    days = {r.offset: r.archive_day for r in stored.collect()}
    assert days == {r[4]: r[5].date() for r in rows}


def test_lost_messages_are_counted_across_blocks(spark):
    offsets = {0: [3, 4, 9, 10, 11, 40, 41], 1: [0], 2: [5, 95]}
    rows = [(None, None, "t", p, o, None, 0) for p, own in offsets.items() for o in own]
    rows.append(rows[5])  # archived twice
    found = archive.with_lost_messages(spark.createDataFrame(rows, MESSAGE), block=10).collect()
    assert {(r.partition, r.offset): r.lost_before for r in found} == {
        (p, o): o - before - 1 for p, own in offsets.items() for before, o in zip([own[0] - 1, *own], own)}
    assert len(found) == len(rows) - 1


def test_backfill_reads_the_archive(spark, odd):
    folder, log = new_run_folder(spark, "test_archive_backfill"), message_log(spark, odd)
    log.write.parquet(f"{folder}/source")
    found = mention_jobs.backfill_metrics(archived(spark, f"{folder}/source", folder), vocabulary(spark, odd))
    expected = mention_jobs.mention_metrics_backfill(spark, odd)
    key = ["window_start", "matched_keyword", "event_count"]
    assert rows_of_spark(found.select(*key)) == rows_of_spark(expected.select(*key))
