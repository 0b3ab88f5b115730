"""Overlapping windows count every mention once in each window that contains it."""

from __future__ import annotations

from collections import Counter

import pytest

from techpulse.operators.windows import window_counts, window_repo_counts


@pytest.mark.parametrize("length, slide", [("10 minutes", "5 minutes"), ("1 minute 30 seconds", "1 minute"), ("1 day", "6 hours"),
                                           ("5 minutes", "5 minutes")])
def test_windows_from_panes(spark, length, slide):
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    long, step = (sum(int(n) * units[u.removesuffix("s")] for n, u in zip(s.split()[::2], s.split()[1::2])) for s in (length, slide))
    rows = [(1_772_400_000 + i * i * 7 % 9000, "ab"[i % 2], "r" * (i % 3)) for i in range(300)]
    mentions = spark.createDataFrame(rows, "at long, matched_keyword string, repo_name string").selectExpr(
        "timestamp_seconds(at) AS event_time", "matched_keyword", "repo_name")
    expected = Counter()
    for at, term, repo in rows:
        start = at // step * step
        while start > at - long:
            expected[start, start + long, term, repo] += 1
            start -= step
    times = "unix_seconds(window_start)", "unix_seconds(window_end)", "matched_keyword"
    found = window_repo_counts(mentions, length, slide).selectExpr(*times, "repo_name", "event_count").collect()
    assert {tuple(r)[:4]: r.event_count for r in found} == expected and len(found) == len(expected)
    totals = Counter()
    for (*window, _), n in expected.items():
        totals[tuple(window)] += n
    assert {tuple(r)[:3]: r.event_count for r in window_counts(mentions, length, slide).selectExpr(*times, "event_count").collect()} == totals
