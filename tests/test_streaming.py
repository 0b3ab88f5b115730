"""The streaming metrics job on a tiny made-up stream, one file per micro-batch.

One term, one-minute windows, a two-minute watermark. The per-batch inputs
show cumulative re-emission and late rows: the exact total counts each
window's final value once, the re-summed total adds every emission.
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import functions as F

from techpulse.operators import update_log as ul
from techpulse.schemas import FLAT_EVENT
from techpulse.session import new_run_folder
from techpulse.sources.landed import stream_landed_events
from techpulse.streaming import metrics_stream as ms

# Event times (minute:second after 2026-03-02T00:00:00) of each micro-batch.
BATCHES = [["00:10", "00:20"], ["00:40"], ["10:30"], ["00:50"], ["00:55", "08:10"]]


def land(spark, folder, batches=BATCHES):
    n = 0
    for times in batches:
        rows = []
        for t in times:
            rows.append((f"e{n}", "PushEvent", "o/r", "u", f"2026-03-02T00:{t}Z", None, "rag notes"))
            n += 1
        spark.createDataFrame(rows, FLAT_EVENT).coalesce(1).write.mode("append").parquet(folder)


def run(spark):
    folder = new_run_folder(spark, "test_stream")
    land(spark, f"{folder}/source")
    paths = ms.MetricsStreamPaths.under(folder, with_csv=True)
    events = stream_landed_events(spark, f"{folder}/source", max_files_per_trigger=1)
    query = ms.start_metrics_stream(events, ["rag"], paths, run_id=3, available_now=True)
    ms.run_until_caught_up(query)
    return paths


def test_reemission_and_late_rows(spark):
    paths = run(spark)
    log = ms.stored_updates(spark, paths)
    emitted = sorted((r.batch_id, r.window_start.minute, r.event_count) for r in log.collect())
    by_window = {}
    for _, window, count in emitted:
        by_window.setdefault(window, []).append(count)
    # Counts grow within a window and are re-emitted cumulatively.
    assert all(a <= b for counts in by_window.values() for a, b in zip(counts, counts[1:]))
    assert by_window[0][:2] == [2, 3]
    assert by_window[10] == [1] and by_window[8] == [1]
    exact = ul.keyword_totals(log).first()["count"]
    reemit = ul.keyword_totals_reemit(log).first()["count"]
    assert exact == by_window[0][-1] + 2
    assert reemit == sum(sum(c) for c in by_window.values())
    assert reemit > exact
    # The late-row filter uses the watermark of the batch before: 00:50 is still
    # counted, while 00:55 arrives after the watermark passed its window.
    assert emitted == [(0, 0, 2), (1, 0, 3), (2, 10, 1), (3, 0, 4), (4, 8, 1)]
    assert (exact, reemit) == (6, 11)
    entries = ms.stored_timeline(spark, paths)
    assert entries.count() == log.select("batch_id").distinct().count()
    assert {r.run_id for r in entries.collect()} == {3}


def test_csv_copy_and_progress(spark):
    paths = run(spark)
    progress = ms.batch_progress(ms.stored_updates(spark, paths)).orderBy("batch_id").collect()
    assert [(r.batch_id, r.updated_groups, r.new_mentions) for r in progress] == [(0, 1, 2), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 1)]
    finals = ms.final_window_counts(ms.stored_updates(spark, paths)).collect()
    assert {r.window_start.minute for r in finals} == {0, 8, 10}
    csv = spark.read.option("header", True).csv(f"{paths.csv}/*/*/*")
    assert csv.filter(F.col("repo_name") == "o/r").count() == csv.count() > 0


def test_stream_equals_batch_when_nothing_is_late(spark):
    import random
    from techpulse.operators import mentions as m
    from techpulse.operators import windows
    rng = random.Random(7)
    folder = new_run_folder(spark, "test_stream_batch")
    terms = ["rag", "llm", "gpt"]
    # Made-up events over three hours, arriving out of order in six files.
    texts = ["rag and llm", "storage", "chatgpt", "nothing here", "LLM rag gpt"]
    rows = [(f"e{i}", "PushEvent", f"o/r{rng.randint(0, 4)}", "u",
             f"2026-03-02T{rng.randint(0, 2):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}Z",
             None, rng.choice(texts)) for i in range(300)]
    for k in range(6):
        spark.createDataFrame(rows[k * 50:(k + 1) * 50], FLAT_EVENT).coalesce(1).write.mode("append") \
            .parquet(f"{folder}/source")
    expected = sorted(tuple(r) for r in windows.window_counts(
        m.mentions(spark.createDataFrame(rows, FLAT_EVENT), terms)).collect())
    for per_trigger in (1, 4):
        paths = ms.MetricsStreamPaths.under(f"{folder}/run{per_trigger}")
        events = stream_landed_events(spark, f"{folder}/source", max_files_per_trigger=per_trigger)
        ms.run_until_caught_up(ms.start_metrics_stream(
            events, terms, paths, run_id=0, settings=ms.MetricsStreamSettings(watermark="1 day"),
            available_now=True))
        got = sorted(tuple(r) for r in ms.final_window_counts(ms.stored_updates(spark, paths)).collect())
        assert got == expected


def test_rocksdb_state_gives_the_same_stream(spark):
    from techpulse.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        paths = run(spark)
    finally:
        spark.conf.set(key, previous)
    log = ms.stored_updates(spark, paths)
    emitted = sorted((r.batch_id, r.window_start.minute, r.event_count) for r in log.collect())
    assert emitted == [(0, 0, 2), (1, 0, 3), (2, 10, 1), (3, 0, 4), (4, 8, 1)]


def stream_to_store(spark, folder, batches, client):
    paths = ms.MetricsStreamPaths.under(folder)
    land(spark, f"{folder}/source", batches)
    events = stream_landed_events(spark, f"{folder}/source", max_files_per_trigger=1)
    ms.run_until_caught_up(ms.start_metrics_stream(events, ["rag"], paths, run_id=3, available_now=True, client=client))
    return paths
