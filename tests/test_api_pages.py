"""Saved API pages, compared with a plain reading of the same JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from techpulse.functions.text import TRACKED_EVENT_TYPES
from techpulse.plans import page_jobs
from techpulse.plans.inputs import api_pages
from techpulse.schemas import API_PAGE
from techpulse.session import new_run_folder


def plain_pages(rows) -> list[tuple]:
    """(fetched_at, poll_id, events) of every body that is a JSON array, in fetch order."""
    found = []
    for r in rows:
        try:
            body = json.loads(r.body or "null")
        except ValueError:
            continue
        if isinstance(body, list):
            found.append((r.fetched_at, r.poll_id, body))
    return sorted(found, key=lambda p: p[:2])


def nested(event: dict, parent: str, field: str) -> str | None:
    return event[parent][field] if event.get(parent) and field in event[parent] else ""


def text(event: dict) -> str:
    payload, kind = event.get("payload") or {}, event["type"]
    parts = [(event.get("repo") or {}).get("name")]
    if kind == "PushEvent":
        parts += [(c or {}).get("message") for c in payload.get("commits") or []]
    elif kind == "CreateEvent":
        parts.append(payload.get("description"))
    elif kind == "PullRequestEvent":
        parts += [(payload.get("pull_request") or {}).get(k) for k in ("title", "body")]
    return " ".join(p for p in parts if p)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_equals_plain_reading(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = {}
    for fetched, poll, events in plain_pages(api_pages(spark, folder).collect()):
        for pos, e in enumerate(events):
            if e.get("type") in TRACKED_EVENT_TYPES and e.get("id") and e["id"] not in expected:
                expected[e["id"]] = (e["id"], e["type"], nested(e, "repo", "name"), nested(e, "actor", "login"), e.get("created_at"),
                                     fetched, text(e), poll, pos)
    assert sorted(tuple(r) for r in page_jobs.ingest_saved_pages(spark, folder).collect()) == sorted(expected.values())


def test_missed_events_equal_plain_reading(spark, sf001):
    expected, seen, before = [], set(), None
    for fetched, poll, events in plain_pages(api_pages(spark, sf001).collect()):
        ids = {e["id"] for e in events if e.get("id")}
        if ids:
            expected.append((poll, fetched, before, len(ids), len(ids & seen), before is not None and not ids & seen))
            seen, before = seen | ids, fetched
    assert sorted(tuple(r) for r in page_jobs.missed_events_audit(spark, sf001).collect()) == expected


def event_time(value) -> dt.datetime | None:
    try:
        found = dt.datetime.fromisoformat(value or "")
    except ValueError:
        return None
    return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found


def plain_gaps(rows) -> list[tuple]:
    expected, seen, before, newest = [], set(), None, None
    for fetched, poll, events in plain_pages(rows):
        first = {}
        for e in events:
            if e.get("id"):
                first.setdefault(e["id"], event_time(e.get("created_at")))
        if not first:
            continue
        times = sorted((t for t in first.values() if t), reverse=True)
        half = times[:-(-len(times) // 2)]
        own = (len(half), max(1.0, (half[0] - half[-1]).total_seconds()) if half else 0.0)
        if before and not first.keys() & seen:
            seconds = own[1] + before[1][1]
            rate = (own[0] + before[1][0]) / seconds if seconds else None
            missed = rate * (times[0] - newest).total_seconds() - len(first) if times and newest else None
            expected.append((poll, fetched, before[0], len(first), rate, missed if missed is None or missed >= 0.001 else 0.0))
        seen |= first.keys()
        before, newest = (fetched, own), max([*times[:1], *([newest] if newest else [])], default=None)
    return expected


def test_estimated_gaps_equal_plain_reading(spark, sf001):
    expected = plain_gaps(api_pages(spark, sf001).collect())
    found = sorted(tuple(r) for r in page_jobs.poll_gap_estimate(spark, sf001).collect())
    assert len(expected) > 5 and [r[:4] for r in found] == [r[:4] for r in sorted(expected)]
    for got, want in zip(found, sorted(expected)):
        assert got[4:] == pytest.approx(want[4:], rel=1e-9)


def test_gap_between_pages_without_times(spark, tmp_path):
    """Made-up pages that share no event, over three days, some without any event time."""
    def page(name: str, *times: str | None) -> str:
        return json.dumps([{"id": f"{name}{i}", "type": "WatchEvent", "created_at": t} for i, t in enumerate(times)])

    day = dt.datetime(2026, 3, 2, 12)
    bodies = [page("a", None), page("b", "never"), page("c", "2026-03-03T10:00:10Z", "2026-03-03T10:00:00Z", None),
              page("d", "2026-03-03T10:01:40Z"), page("e", None), page("f", "2026-03-03T10:00:00Z")]
    rows = [(i, day + dt.timedelta(hours=12 * i), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, API_PAGE).write.parquet(str(tmp_path / "api_pages.parquet"))
    found = {r.poll_id: (r.events_per_second, r.missed_events) for r in page_jobs.poll_gap_estimate(spark, str(tmp_path)).collect()}
    # Newer halves: one event in at least one second, on either page.
    assert found == {1: (None, None), 2: (1.0, None), 3: (1.0, 89.0), 4: (1.0, None), 5: (1.0, 0.0)}


def test_two_pages_that_share_an_event(spark):
    """Made-up pages: the copy fetched first is kept, and unreadable bodies count no new events."""
    start = dt.datetime(2026, 3, 2)
    event = {"id": "1", "type": "WatchEvent", "repo": {"name": "o/r"}, "created_at": None}
    bodies = [json.dumps([event]), json.dumps([event | {"repo": {"name": "o/renamed"}}, event | {"id": "2"}], indent=2), '[{"id": "3"', None, "{}"]
    pages = spark.createDataFrame([(i, start + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)], API_PAGE)
    paths = page_jobs.ingest_pages(spark, pages, new_run_folder(spark, "test_pages"))
    flat = {r.event_id: (r.poll_id, r.page_pos, r.repo_name) for r in spark.read.parquet(paths["flat_events"]).collect()}
    assert flat == {"1": (0, 0, "o/r"), "2": (1, 1, "o/r")}
    counts = sorted(tuple(r) for r in spark.read.parquet(paths["poll_counts"]).collect())
    assert counts == [(0, True, 1), (1, True, 1), (2, False, 0), (3, False, 0), (4, False, 0)]
    assert spark.read.parquet(paths["messages"]).count() == 2
