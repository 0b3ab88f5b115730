"""Corrections of stored window counts, on a few made-up windows."""

from __future__ import annotations

import datetime as dt
import os

from techpulse.session import new_run_folder
from techpulse.streaming.corrections import correct_window_counts, read_window_counts, write_window_counts

DAYS = [dt.datetime(2026, 3, d, 10, 0) for d in (2, 3, 4)]
SCHEMA = "window_start timestamp, window_end timestamp, matched_keyword string, event_count bigint"


def counts(spark, rows):
    return spark.createDataFrame([(t, t + dt.timedelta(minutes=1), term, n) for t, term, n in rows], SCHEMA)


def files(root):
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for folder, _, names in os.walk(root.removeprefix("file:"))
            for name in names if name.endswith(".parquet")}


def test_only_wrong_days_are_rewritten(spark):
    root = new_run_folder(spark, "test_corrections")
    exact = counts(spark, [(DAYS[0], "rag", 3), (DAYS[0], "llm", 1), (DAYS[1], "rag", 2), (DAYS[2], "gpt", 4)])
    write_window_counts(counts(spark, [(DAYS[0], "rag", 3), (DAYS[0], "llm", 1), (DAYS[1], "rag", 1), (DAYS[1], "old", 9)]), root)
    before = files(root)
    report = {(r.window_start, r.matched_keyword): (r.exact_count, r.streamed_count, r.missed)
              for r in correct_window_counts(exact, root).collect()}
    assert report == {(DAYS[0], "rag"): (3, 3, 0), (DAYS[0], "llm"): (1, 1, 0), (DAYS[1], "rag"): (2, 1, 1), (DAYS[2], "gpt"): (4, 0, 4)}
    assert sorted(map(tuple, read_window_counts(spark, root).collect())) == sorted(map(tuple, exact.collect()))
    after = files(root)
    assert len(before.items() & after.items()) == 1  # the right day's file is untouched
    assert all(r.missed == 0 for r in correct_window_counts(exact, root).collect())
    assert files(root) == after


def test_a_store_that_does_not_exist_is_filled(spark):
    root = new_run_folder(spark, "test_corrections")
    exact = counts(spark, [(DAYS[0], "rag", 3)])
    assert correct_window_counts(exact, root).first().missed == 3
    assert read_window_counts(spark, root).count() == 1
    assert correct_window_counts(exact.where("false"), f"{root}/none").count() == 0
