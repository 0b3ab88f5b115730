"""Update-log views: replays, the split law of the state merge, the two
total policies and the store layout. The emitted rows are made up."""

from __future__ import annotations

import datetime as dt
import sqlite3
from pathlib import Path

from techpulse.operators import update_log as ul
from techpulse.plans import dashboard_jobs, log_jobs
from techpulse.schemas import WINDOW_UPDATE
from techpulse.session import new_run_folder
from techpulse.sources import metrics_store as store

W0 = dt.datetime(2026, 3, 2, 0, 0)
W1 = dt.datetime(2026, 3, 2, 0, 1)
W2 = dt.datetime(2026, 3, 2, 0, 2)

ROWS = [
    (0, 0, W0, W1, "rag", 2, ["b", "a"]),
    (0, 1, W0, W1, "rag", 3, ["a", "b", "c"]),
    (0, 1, W0, W1, "rag", 3, ["a", "b", "c"]),   # the batch stored twice
    (0, 1, W1, W2, "llm", 1, ["a"]),
    (0, 3, W1, W2, "llm", 2, ["a", "A"]),
    (1, 0, W0, W1, "rag", 1, ["z"]),
]


def log(spark, rows=ROWS):
    return spark.createDataFrame(rows, WINDOW_UPDATE)


def test_totals_and_policies(spark):
    df = log(spark)
    assert {r.keyword: r["count"] for r in ul.keyword_totals(df).collect()} == {"rag": 4, "llm": 2}
    assert {r.keyword: r["count"] for r in ul.keyword_totals_reemit(df).collect()} == {"rag": 6, "llm": 3}
    repos = {r.repository: r["count"] for r in ul.repo_totals(df).collect()}
    assert repos == {"a": 2, "b": 1, "c": 1, "A": 1, "z": 1}
    assert ul.grand_total(df).first().total == 6
    assert ul.grand_total(log(spark, [])).first().total == 0
    audit = {r.run_id * 10 + r.batch_id: r.extra_rows for r in ul.replayed_batches(df).collect()}
    assert audit == {1: 1}


def test_merge_in_any_split_gives_the_same_state(spark):
    df = log(spark)
    whole = ul.merge_state(None, df)
    first = ul.merge_state(None, df.filter("batch_id <= 1"))
    split = ul.merge_state(first, df.filter("batch_id > 1"))
    replayed = ul.merge_state(split, df.filter("batch_id = 1"))
    def rows(x):
        return sorted(tuple(r) for r in x.collect())
    assert rows(whole) == rows(split) == rows(replayed)
    assert {(r.matched_keyword, r.run_id): r.last_batch_id for r in whole.collect()} == {
        ("rag", 0): 1, ("llm", 0): 3, ("rag", 1): 0}


def test_upsert_state_versions(spark):
    root = new_run_folder(spark, "test_state") + "/state"
    df = log(spark)
    log_jobs.upsert_state(spark, root, df.filter("batch_id <= 1"))
    state = log_jobs.upsert_state(spark, root, df.filter("batch_id > 1"))
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in ul.merge_state(None, df).collect())


def test_store_replaces_a_replayed_batch(spark):
    root = new_run_folder(spark, "test_store") + "/log"
    assert store.read_log(spark, root).count() == 0
    df = log(spark)
    store.write_log_bulk(spark, df, root)
    first = sorted(tuple(r) for r in ul.sorted_repos(store.read_log(spark, root)).collect())
    store.write_log_bulk(spark, df.filter("batch_id = 1"), root)
    second = sorted(tuple(r) for r in ul.sorted_repos(store.read_log(spark, root)).collect())
    assert first == second
    assert len(first) == 5


def test_half_written_batch_stays_hidden(spark):
    """A directory without the marker, as a crash leaves it, is skipped, and
    storing other batches later does not bring it to light."""
    root = new_run_folder(spark, "test_uncommitted") + "/log"
    df = log(spark)
    store.write_log_batch(df.filter("run_id = 1"), root, 1, 0)
    columns = ["window_start", "window_end", "matched_keyword", "event_count", "repos"]
    (df.filter("run_id = 0 AND batch_id = 3").select(*columns).write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.batch_dir(root, 0, 3)))
    assert [(r.run_id, r.batch_id) for r in store.read_log(spark, root).collect()] == [(1, 0)]
    store.write_log_bulk(spark, df.filter("run_id = 0 AND batch_id = 1"), root)
    assert {(r.run_id, r.batch_id) for r in store.read_log(spark, root).collect()} == {(1, 0), (0, 1)}


def test_bulk_write_uses_several_tasks(spark):
    import glob
    root = new_run_folder(spark, "test_tasks") + "/log"
    rows = [(0, b, ROWS[0][2], ROWS[0][3], "rag", 1, ["a"]) for b in range(60)]
    store.write_log_bulk(spark, log(spark, rows), root)
    files = glob.glob(f"{root.removeprefix('file:')}/run_id=0/batch_id=*/part-*.parquet")
    assert len(files) == 60 and len({f.rsplit("part-", 1)[1].split("-")[0] for f in files}) > 3


def test_a_new_batch_is_one_file_and_its_marker(spark):
    """Nothing else is created for a micro-batch, and Spark reads the files as well."""
    root = new_run_folder(spark, "test_files") + "/log"
    df = log(spark)
    store.write_log_bulk(spark, df, root)
    folders = list(Path(root.removeprefix("file:")).glob("run_id=*/batch_id=*"))
    assert len(folders) == df.select("run_id", "batch_id").distinct().count()
    for folder in folders:
        marker, part = sorted(p.name for p in folder.iterdir())
        assert marker == store.MARKER and part.startswith("part-")
    plain = spark.read.schema(df.schema).parquet(root).select(*ul.LOG_COLUMNS)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, store.read_log(spark, root).select(*ul.LOG_COLUMNS).collect()))


def test_csv_round_trip(spark, tmp_path):
    df = log(spark)
    path = str(tmp_path / "csv")
    store.write_csv(ul.to_csv_rows(df), path)
    back = ul.from_csv_rows(store.read_csv(spark, path))
    expected = sorted(tuple(r) for r in ul.sorted_repos(ul.distinct_updates(df)).select(*ul.LOG_COLUMNS).collect())
    assert sorted(tuple(r) for r in back.select(*ul.LOG_COLUMNS).collect()) == expected


def test_csv_keeps_any_term(spark, tmp_path):
    # Made-up terms with everything that CSV gives a meaning to.
    terms = ["", " ", " rag ", "a\nb", "a\r\nb", 'say "hi"', '"', "back\\slash\\", "\\n", "a,b;c", "#x", "null", "é\t"]
    rows = [(0, i, ROWS[0][2], ROWS[0][3], t, 1, [t, "o/r"]) for i, t in enumerate(terms)]
    store.write_csv(ul.to_csv_rows(log(spark, rows)), str(tmp_path / "csv"))
    back = {r.batch_id: r for r in ul.from_csv_rows(store.read_csv(spark, str(tmp_path / "csv"))).collect()}
    assert {i: r.matched_keyword for i, r in back.items()} == dict(enumerate(terms))
    assert {i: sorted(r.repos) for i, r in back.items()} == {i: sorted([t, "o/r"]) for i, t in enumerate(terms)}


def test_views_read_a_log_by_repository(spark):
    """Five repositories in one window give a snapshot and totals of 5."""
    start, end = ROWS[0][2], ROWS[0][3]
    rows = [(0, 0, start, end, "rag", 1, f"o/r{i}") for i in range(5)] + [(0, 1, start, end, "rag", 2, "o/r0")]
    df = spark.createDataFrame(rows, store.WINDOW_REPO_UPDATE)
    assert [r.ai_event_count for r in ul.batch_snapshots(df).orderBy("batch_id").collect()] == [5, 2]
    assert ul.keyword_totals(df).first()["count"] == 6
    assert {r.repository: r["count"] for r in ul.repo_totals(df).collect()} == {"o/r0": 2} | {f"o/r{i}": 1 for i in range(1, 5)}


def test_upsert_rewrites_only_touched_days(spark):
    import glob
    d1 = dt.datetime(2026, 3, 3, 0, 0)
    rows = ROWS + [(0, 4, d1, d1 + dt.timedelta(minutes=1), "rag", 1, ["q"])]
    df = log(spark, rows)
    root = new_run_folder(spark, "test_state_days") + "/state"
    log_jobs.upsert_state(spark, root, df.filter("batch_id < 4"))
    local = root[len("file:"):] if root.startswith("file:") else root
    first_day = sorted(glob.glob(f"{local}/window_day=2026-03-02/*.parquet"))
    state = log_jobs.upsert_state(spark, root, df.filter("batch_id = 4"))
    assert sorted(glob.glob(f"{local}/window_day=2026-03-02/*.parquet")) == first_day
    assert glob.glob(f"{local}/window_day=2026-03-03/*.parquet")
    assert sorted(tuple(r) for r in state.collect()) == sorted(tuple(r) for r in ul.merge_state(None, df).collect())


def test_absent_storage_reads_empty(spark, tmp_path):
    empty_dir = str(tmp_path)
    scanned = log_jobs.metrics_scan(spark, empty_dir)
    assert scanned.count() == 0 and scanned.schema == WINDOW_UPDATE
    assert log_jobs.running_total(spark, empty_dir).first().total == 0
    assert dashboard_jobs.top_technology(spark, empty_dir).first().top_technology == "-"
    assert dashboard_jobs.kpi_summary(spark, empty_dir).count() == 0
