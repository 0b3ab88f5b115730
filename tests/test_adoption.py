"""Spread and replacement of technologies, compared with plain Python over the same mentions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from techpulse.plans import adoption_jobs as jobs
from techpulse.plans.mention_jobs import message_mentions


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(spark, request):
    folder = request.getfixturevalue(request.param)
    columns = "partition", "offset", "repo_name", "matched_keyword", "event_time", "actor_login"
    return folder, message_mentions(spark, folder).select(*columns).collect()


def test_technology_spread(spark, case):
    folder, mentions = case
    first, known = {}, defaultdict(list)
    for r in mentions:
        key, copy = (r.matched_keyword, r.repo_name), (r.event_time, r.partition, r.offset, r.actor_login or "")
        first[key] = min(first.get(key, copy), copy)
        known[r.matched_keyword, r.actor_login].append((r.event_time, r.repo_name))
    repos, carriers = Counter(term for term, _ in first), defaultdict(list)
    for (term, repo), (time, _, _, actor) in first.items():
        if actor and any(t < time and other != repo for t, other in known[term, actor]):
            carriers[term].append(actor)
    expected = {term: (n, len(carriers[term]), len(set(carriers[term])), len(carriers[term]) / n) for term, n in repos.items()}
    assert {r.matched_keyword: tuple(r)[1:] for r in jobs.technology_spread(spark, folder).collect()} == expected


def test_technology_switches(spark, case):
    folder, mentions = case
    terms, week = defaultdict(set), timedelta(7)
    for r in mentions:
        day = r.event_time.date()
        terms[r.repo_name, day - timedelta(day.weekday())].add(r.matched_keyword)
    switches, audience = Counter(), Counter()
    for (repo, monday), old in terms.items():
        audience.update((monday + week, term) for term in old)
        new = terms.get((repo, monday + week), set())
        switches.update((monday + week, a, b) for a in old - new for b in new - old)
    expected = {(w, a, b): (n, switches[w, b, a], audience[w, a]) for (w, a, b), n in list(switches.items())}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.technology_switches(spark, folder).collect()} == expected
