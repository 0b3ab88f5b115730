"""Timeline parsing and retention on hand-made snapshot entries (made up)."""

from __future__ import annotations

import datetime as dt

from techpulse.operators import timeline as tl
from techpulse.plans import dashboard_jobs

ENTRIES = [
    (0, 1, '{"timestamp": "2026-03-02T00:00:01Z", "batch_id": 1, "ai_event_count": 5}'),
    (0, 2, '{"timestamp": "2026-03-02T00:00:02+00:00", "ai_event_count": "7"}'),
    (0, 3, '{"timestamp": "2026-03-02T00:00:03Z", "batch_id": 3}'),
    (0, 4, '{"timestamp": "2026-03-02T00:00:04Z", "ai_event_count": null}'),
    (0, 5, '{"timestamp": "2026-03-02T00:00:05Z", "ai_event_count": "abc"}'),
    (0, 6, '{"timestamp": "2026-03-02T00:00:06Z", "ai_event_count": 5.5}'),
    (0, 7, '{"timestamp": "yesterday", "ai_event_count": 1}'),
    (0, 8, '{"ai_event_count": 1}'),
    (0, 9, '[{"timestamp": "2026-03-02T00:00:09Z", "ai_event_count": 1}]'),
    (0, 10, '{"timestamp": "2026-03-02T00:00:10Z", "ai_event_count": 1'),
    (0, 11, '{"timestamp": "2026-03-01T23:59:00.250Z", "ai_event_count": 9, "batch_id": 11}'),
    (1, 1, 'not json'),
]


def entries(spark, rows=ENTRIES):
    return spark.createDataFrame(rows, "run_id bigint, write_seq bigint, entry string")


def test_parse_rules(spark):
    got = {r.write_seq: (r.ai_event_count, r.batch_id) for r in tl.parse_timeline(entries(spark)).collect()}
    assert got == {1: (5, 1), 2: (7, None), 3: (0, 3), 11: (9, 11)}


def test_recent_orders_by_time_and_counts_skipped_slots(spark):
    recent = tl.recent_timeline(entries(spark), n=3).collect()
    # The newest three entries are 9, 10 and 11; only 11 parses.
    assert [(r.run_id, r.position, r.write_seq) for r in recent] == [(0, 1, 11)]
    full = sorted((r.position, r.write_seq) for r in tl.recent_timeline(entries(spark)).collect())
    assert full == [(1, 11), (2, 1), (3, 2), (4, 3)]


def test_latest_and_format(spark):
    latest = {r.run_id: r for r in tl.latest_snapshot(entries(spark)).collect()}
    assert latest[0].latest_count == 0 and latest[0].last_time == dt.datetime(2026, 3, 2, 0, 0, 3)
    assert latest[1].latest_count == 0 and latest[1].last_time is None
    text = {r.run_id: r.last_update for r in tl.format_last_update(tl.latest_snapshot(entries(spark))).collect()}
    assert text == {0: "2026-03-02 00:00:03 UTC", 1: "-"}


def test_retention_keeps_newest(spark):
    rows = [(0, i, "x") for i in range(1, 1101)] + [(1, 1, "y")]
    kept = tl.retain_newest(entries(spark, rows))
    seqs = sorted(r.write_seq for r in kept.filter("run_id = 0").collect())
    assert seqs == list(range(101, 1101))
    assert kept.filter("run_id = 1").count() == 1


def test_kpis_without_data(spark):
    empty_log = spark.createDataFrame([], "run_id bigint, batch_id bigint, window_start timestamp, "
                                          "window_end timestamp, matched_keyword string, event_count bigint, "
                                          "repos array<string>")
    kpi = dashboard_jobs.kpi_figures(empty_log, entries(spark, [(7, 1, "not json")])).collect()
    assert [(r.run_id, r.total, r.latest_count, r.delta, r.top_technology, r.last_update, r.no_data)
            for r in kpi] == [(7, 0, 0, None, "-", "-", True)]
