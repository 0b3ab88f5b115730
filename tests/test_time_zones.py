"""Results do not depend on the session time zone: hours, days, formatted
times and parsed instants are UTC."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from techpulse.operators import windows
from techpulse.plans import dashboard_jobs, mention_jobs


def snapshot(spark, data_dir):
    hourly = sorted(tuple(r) for r in mention_jobs.hourly_mention_profile(spark, data_dir).collect())
    daily = sorted(tuple(r) for r in mention_jobs.daily_term_series(spark, data_dir).collect())
    last = sorted(tuple(r) for r in dashboard_jobs.format_last_update(spark, data_dir).collect())
    instants = sorted(r[0] for r in mention_jobs.parse_event_time(spark, data_dir)
                      .select(F.unix_micros("event_time")).collect())
    windows_ = sorted(r[0] for r in mention_jobs.window_keyword_counts(spark, data_dir)
                      .select(F.unix_micros("window_start")).collect())
    return hourly, daily, last, instants, windows_


def test_session_time_zone_does_not_change_results(spark, odd):
    utc = snapshot(spark, odd)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = snapshot(spark, odd)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        india = snapshot(spark, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == pacific == india


EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=1_700_000_000, max_value=1_800_000_000), min_size=1, max_size=30),
       st.sampled_from([(60, None), (600, 300), (3600, None), (900, 300)]))
def test_window_assignment_matches_epoch_arithmetic(spark, seconds, spec):
    length, slide = spec
    step = slide or length
    rows = [(EPOCH + dt.timedelta(seconds=s), "t") for s in seconds]
    df = spark.createDataFrame(rows, "event_time timestamp, matched_keyword string")
    got = {}
    for r in windows.window_counts(df, f"{length} seconds", f"{step} seconds" if slide else None) \
            .select(F.unix_seconds("window_start").alias("s"), "event_count").collect():
        got[r.s] = r.event_count
    expected = {}
    for s in seconds:
        start = s // step * step
        while start > s - length:
            expected[start] = expected.get(start, 0) + 1
            start -= step
    assert got == expected
