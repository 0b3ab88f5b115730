"""Analyses of the mention table, compared with plain Python over the same mentions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from techpulse.operators.mentions import explode_mentions
from techpulse.plans import mention_jobs as jobs
from techpulse.plans.inputs import vocabulary


@pytest.fixture(scope="module")
def mentions(spark, sf001):
    return jobs.message_mentions(spark, sf001).select("partition", "offset", "repo_name", "matched_keyword", "event_time", "combined",
                                                      "actor_login", "event_type").collect()


def test_technology_pairs(spark, sf001, mentions):
    repos, messages = defaultdict(set), defaultdict(set)
    for r in mentions:
        repos[r.matched_keyword].add(r.repo_name)
        messages[r.matched_keyword].add((r.partition, r.offset))
    expected = {(a, b): (len(repos[a] & repos[b]), len(messages[a] & messages[b]), len(repos[a] & repos[b]) / len(repos[a] | repos[b]))
                for a, b in combinations(sorted(repos), 2) if repos[a] & repos[b]}
    assert {(r.term_a, r.term_b): tuple(r)[2:] for r in jobs.technology_pairs(spark, sf001).collect()} == expected


def test_adoption_retention(spark, sf001, mentions):
    days = defaultdict(set)
    for r in mentions:
        days[r.matched_keyword, r.repo_name].add(r.event_time.date())
    cells = Counter((term, min(d), (day - min(d)).days) for (term, _), d in days.items() for day in d)
    expected = sorted((*k, cells[k[0], k[1], 0], n, n / cells[k[0], k[1], 0]) for k, n in cells.items())
    assert sorted(tuple(r) for r in jobs.adoption_retention(spark, sf001).collect()) == expected


def test_matched_words(spark, sf001, mentions):
    expected = Counter()
    for r in mentions:
        words = set()
        for m in re.finditer(f"(?={re.escape(r.matched_keyword)})", r.combined):
            end = m.start() + len(r.matched_keyword)
            before, after = re.search(r"[a-z0-9]*\Z", r.combined[:m.start()])[0], re.match("[a-z0-9]*", r.combined[end:])[0]
            words.add(before + r.matched_keyword + after)
        expected.update((r.matched_keyword, w) for w in words)
    found = jobs.matched_words_audit(spark, sf001).collect()
    assert {(r.matched_keyword, r.word): r.messages for r in found} == expected
    assert all(r.whole_word == (r.word == r.matched_keyword) for r in found)


def test_texts_are_cleaned_once_not_for_every_term(spark, sf001):
    exploded = explode_mentions(jobs.matched_events(spark, sf001)).select("combined", "matched_keyword")
    key = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        for frame in (exploded, jobs.matched_words_audit(spark, sf001)):
            plan = frame._jdf.queryExecution().optimizedPlan().toString()
            assert plan.count("regexp_replace(") == 2  # the text and the repository name
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_message_is_kept_or_set_aside(spark, request, folder):
    folder = request.getfixturevalue(folder)
    aside = jobs.quarantine_messages(spark, folder).collect()
    kept = jobs.parse_event_time(spark, folder).select("partition", "offset").collect()
    stored = spark.read.parquet(f"{folder}/activity_messages.parquet").select("partition", "offset", "key", "value").collect()
    assert Counter((r.partition, r.offset) for r in [*aside, *kept]) == Counter((r.partition, r.offset) for r in stored)
    assert {(r.partition, r.offset, r.key, r.value) for r in aside} <= {tuple(r) for r in stored}
    assert {r.reason for r in aside} <= {"unreadable", "no_event_id", "no_repo_name", "bad_time"}


def test_vocabulary_candidates(spark, sf001):
    terms = vocabulary(spark, sf001)
    parts = {w for t in terms for w in re.findall("[a-z0-9]+", t)}
    rows = jobs.matched_events(spark, sf001).select("repo_name", "text_clean", "matched_terms").collect()
    messages, matching, repos = Counter(), Counter(), defaultdict(set)
    for r in rows:
        for w in {w for w in re.findall("[a-z0-9]+", r.text_clean or "") if re.search("[a-z]", w)} - parts:
            if not any(t in w for t in terms):
                messages[w] += 1
                if r.matched_terms:
                    matching[w] += 1
                    repos[w].add(r.repo_name)
    rate = sum(bool(r.matched_terms) for r in rows) / len(rows)
    found = {r.word: r for r in jobs.vocabulary_candidates(spark, sf001).collect()}
    assert {w: (r.messages, r.matching_messages, r.repositories) for w, r in found.items()} == {
        w: (messages[w], n, len(repos[w])) for w, n in matching.items()}
    assert all(abs(r.lift - matching[w] / messages[w] / rate) < 1e-9 for w, r in found.items())


def test_trends(spark, sf001, mentions):
    """Only growing terms are rising, none in the first week; a fall to 0 shows in the daily change."""
    daily, weekly = Counter(), Counter()
    for r in mentions:
        day = r.event_time.date()
        daily[r.matched_keyword, day.toordinal()] += 1
        weekly[r.matched_keyword, day.toordinal() - day.weekday()] += 1
    last, first_week = max(d for _, d in daily), min(w for _, w in weekly)
    change = {(t, d + i): (daily[t, d + i], daily[t, d + i - 1]) for t, d in list(daily) for i in (0, 1) if d + i <= last}
    found = jobs.term_daily_change(spark, sf001).collect()
    assert {(r.matched_keyword, r.day.toordinal()): (r.mentions, r.previous_mentions) for r in found} == change
    assert all(r.change == r.mentions - r.previous_mentions for r in found)
    rising = defaultdict(list)
    for (t, w), n in list(weekly.items()):
        if w > first_week and n >= 5 and n > weekly[t, w - 7]:
            rising[w].append((n - weekly[t, w - 7], t))
    assert {(r.week_start.toordinal(), r.rank): (r.growth, r.matched_keyword) for r in jobs.weekly_rising_terms(spark, sf001).collect()} == {
        (w, i + 1): g for w, all_ in rising.items() for i, g in enumerate(sorted(all_, reverse=True)[:5])}


def test_reach_breadth_and_first_mentions(spark, sf001, mentions):
    actors, terms, times = defaultdict(set), defaultdict(Counter), defaultdict(list)
    for r in mentions:
        actors[r.event_time.date(), r.matched_keyword] |= {r.actor_login} - {None, ""}
        terms[r.repo_name][r.matched_keyword] += 1
        times[r.repo_name, r.matched_keyword].append(r.event_time)
    assert {(r.day, r.matched_keyword): r.actors for r in jobs.term_actor_reach(spark, sf001).collect()} == {k: len(a) for k, a in actors.items()}
    assert {r.repository: (r.terms, r.mentions) for r in jobs.repo_term_breadth(spark, sf001).collect()} == {
        repo: (len(c), sum(c.values())) for repo, c in terms.items()}
    assert {(r.repository, r.matched_keyword): (r.first_seen, r.last_seen, r.mentions) for r in jobs.repo_first_mentions(spark, sf001).collect()} == {
        k: (min(t), max(t), len(t)) for k, t in times.items()}
    kinds = Counter(r.event_type for r in mentions)
    found = Counter()
    for r in jobs.event_type_mix(spark, sf001).collect():
        found[r.event_type] += r.mentions
    assert +found == kinds
