"""The merged history holds every event once, from the first source that has it."""

from __future__ import annotations

from collections import defaultdict

import pytest

from techpulse.plans import history_jobs as jobs
from techpulse.plans.ingest_jobs import ingest_raw_events
from techpulse.plans.inputs import decoded_messages, landed_events
from techpulse.plans.page_jobs import ingest_saved_pages
from techpulse.session import new_run_folder

COPIED = ["event_type", "repo_name", "actor_login", "created_at", "text_content"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_event_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    nulls_first = lambda r: [(r[c] is not None, r[c] or "") for c in COPIED]
    sources = {"repo_events": ingest_raw_events(spark, folder).collect(), "api_pages": ingest_saved_pages(spark, folder).collect(),
               "activity_messages": sorted(decoded_messages(spark, folder).collect(), key=lambda r: (r.partition, r.offset)),
               "landed_events": sorted(landed_events(spark, folder).collect(), key=nulls_first)}
    copies, seen = {}, defaultdict(set)
    for name, rows in sources.items():
        for r in rows:
            if r.event_id:
                copies.setdefault(r.event_id, tuple(r[c] for c in COPIED))
                seen[r.event_id].add(name)
    paths = jobs.write_event_history(spark, folder, new_run_folder(spark, "test_history"))
    history = spark.read.parquet(paths["history"]).collect()
    assert len(history) == len(copies)
    assert {r.event_id: tuple(r)[1:] for r in history} == {i: (*copy, sorted(seen[i])) for i, copy in copies.items()}
    coverage = {r.source: (r.events, r.only_here) for r in spark.read.parquet(paths["coverage"]).collect()}
    assert coverage == {name: (sum(name in s for s in seen.values()), sum(s == {name} for s in seen.values()))
                        for name in set().union(*seen.values())}
