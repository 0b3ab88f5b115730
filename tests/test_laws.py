"""Laws that tie the jobs together, checked on the stored test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from techpulse.operators import sketches
from techpulse.plans import dashboard_jobs, ingest_jobs, log_jobs, mention_jobs
from tests.compare import norm


def total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_mention_sums(spark, odd):
    mentions = mention_jobs.explode_mentions(spark, odd).count()
    assert total(mention_jobs.term_mention_totals(spark, odd), "mentions") == mentions
    assert total(mention_jobs.window_keyword_counts(spark, odd), "event_count") == mentions
    assert total(mention_jobs.sliding_window_counts(spark, odd), "event_count") == 2 * mentions
    assert total(mention_jobs.daily_term_series(spark, odd), "mentions") == mentions
    backfill = mention_jobs.mention_metrics_backfill(spark, odd)
    assert backfill.filter(F.size("repos") != F.col("event_count")).count() == 0
    counts = mention_jobs.matching_event_count(spark, odd).first()
    assert counts.mentions == mentions
    assert counts.matching_events <= counts.kept_events and counts.matching_events <= counts.mentions


def test_custom_vocabulary_agrees_on_default_terms(spark, sf001):
    default = {r.matched_keyword: r.mentions for r in mention_jobs.term_mention_totals(spark, sf001).collect()}
    extended = {r.term: r.mentions for r in mention_jobs.custom_vocabulary_counts(spark, sf001).collect()}
    assert "LoRA" not in extended
    assert {t: extended[t] for t in default} == default


def test_approximations_are_close(spark, odd):
    mentions = mention_jobs.explode_mentions(spark, odd)
    exact = {r.matched_keyword: r.n for r in
             mentions.groupBy("matched_keyword").agg(F.countDistinct("repo_name").alias("n")).collect()}
    for r in mention_jobs.approx_distinct_repos_per_term(spark, odd).collect():
        assert abs(r.distinct_repos_estimate - exact[r.matched_keyword]) <= 0.05 * exact[r.matched_keyword]
    n = mentions.count()
    per_repo = {r.repo_name: r["count"] for r in mentions.groupBy("repo_name").count().collect()}
    heavy = {r.repository for r in mention_jobs.approx_top_repos(spark, odd).collect()}
    assert {k for k, c in per_repo.items() if c * 100 >= n} <= heavy
    assert all(per_repo[k] * 200 >= n for k in heavy)


def test_heavy_repositories_among_many_names(spark):
    """Far more names than the summaries hold; two are just above and just below one percent."""
    n = 400_000
    name = F.when(F.col("id") < 4_100, "above").when(F.col("id") < 7_900, "below").when(F.col("id") < 60_000, "hot").otherwise(F.col("id").cast("string"))
    rows = spark.range(n, numPartitions=6).orderBy(F.xxhash64("id")).select(name.alias("repo_name"))
    found = {r.repository: r.estimated_mentions for r in sketches.heavy_repositories(rows).collect()}
    assert set(found) == {"above", "hot"}
    assert 4_100 <= found["above"] <= 4_100 * 1.02 and 52_100 <= found["hot"] <= 52_100 * 1.02
    assert sketches.heavy_repositories(rows.where("false")).count() == 0


def test_log_invariants(spark, odd):
    keywords = total(log_jobs.running_keyword_totals(spark, odd), "count")
    assert total(log_jobs.running_repo_totals(spark, odd), "count") == keywords
    assert log_jobs.running_total(spark, odd).first().total == keywords
    audit = log_jobs.overcount_audit(spark, odd)
    assert audit.filter("overcount < 0").count() == 0
    snaps = log_jobs.batch_snapshots(spark, odd)
    bad = snaps.filter(F.aggregate(F.map_values("top_keywords_in_batch"), F.lit(0).cast("long"),
                                   lambda a, x: a + x) != F.col("ai_event_count"))
    assert bad.count() == 0


def test_encoded_snapshots_parse_back(spark, odd):
    from techpulse.operators import timeline as tl
    encoded = log_jobs.encode_snapshot(spark, odd)
    entries = encoded.select("run_id", F.col("batch_id").alias("write_seq"), "entry")
    parsed = tl.parse_timeline(entries)
    assert parsed.count() == encoded.count()
    totals = {(r.run_id, r.batch_id): r.ai_event_count for r in log_jobs.batch_total(spark, odd).collect()}
    assert {(r.run_id, r.batch_id): r.ai_event_count for r in parsed.collect()} == totals


def test_ingest_laws(spark, odd):
    dedup = ingest_jobs.dedup_events(spark, odd)
    assert total(ingest_jobs.ingest_counts(spark, odd), "new_events") == dedup.count()
    flat = ingest_jobs.ingest_raw_events(spark, odd)
    assert flat.count() == flat.select("event_id").distinct().count() == dedup.count()


def test_leaderboards(spark, odd):
    top = dashboard_jobs.top_keywords(spark, odd).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all((a["count"], a.keyword) > (b["count"], b.keyword) for a, b in zip(top, top[1:]))
    tech = dashboard_jobs.top_technology(spark, odd).first().top_technology
    assert tech == (top[0].keyword if top else "-")
    links = dashboard_jobs.repo_links(spark, odd).collect()
    assert all(r.url == "https://github.com/" + r.repository for r in links)


def test_arrival_lag_profile_against_exact_values(spark, odd):
    from techpulse.functions.times import parse_iso_timestamp, utc_day
    from techpulse.operators import mentions as m
    from techpulse.plans.inputs import decoded_messages
    kept = m.with_event_time(m.drop_incomplete(decoded_messages(spark, odd)))
    lag = (F.unix_micros(parse_iso_timestamp("collected_at")) - F.unix_micros("event_time")) / 1_000_000
    exact = {}
    for r in kept.select(utc_day("event_time").alias("day"), "event_type", lag.alias("lag")).collect():
        exact.setdefault((r.day, r.event_type), []).append(r.lag)
    got = mention_jobs.arrival_lag_profile(spark, odd).collect()
    assert {(r.day, r.event_type) for r in got} == set(exact)
    for r in got:
        values = exact[(r.day, r.event_type)]
        present = sorted(v for v in values if v is not None)
        assert r.events == len(values) and r.with_collection_time == len(present)
        if present:
            assert r.max_lag_s == present[-1]
            assert r.p50_lag_s in present and r.p50_lag_s <= r.p90_lag_s <= r.p99_lag_s <= r.max_lag_s


def test_messages_round_trip_on_the_table(spark, odd):
    from techpulse.sources.messages import decode_messages
    landed = ingest_jobs.replay_scan(spark, odd)
    encoded = ingest_jobs.encode_messages(spark, odd)
    assert encoded.filter(F.col("key").isNull()).count() == landed.filter(
        F.col("repo_name").isNull() | (F.col("repo_name") == "")).count()
    decoded = decode_messages(encoded, keep=())
    assert Counter(tuple(r) for r in decoded.collect()) == Counter(tuple(r) for r in landed.collect())


def test_csv_export_round_trip_on_the_table(spark, odd):
    from techpulse.operators import update_log as ul
    exported = ul.from_csv_rows(log_jobs.metrics_csv_export(spark, odd)).select(*ul.LOG_COLUMNS)
    expected = ul.sorted_repos(ul.distinct_updates(log_jobs.metrics_scan(spark, odd))).select(*ul.LOG_COLUMNS)
    assert Counter(map(norm, exported.collect())) == Counter(map(norm, expected.collect()))


def test_watermark_sweep_against_a_sequential_scan(spark, odd):
    from techpulse.plans.inputs import vocabulary
    from techpulse.operators import mentions as m
    delays = (60, 600, 3600)
    got = {r.delay_seconds: (r.mentions, r.late_mentions)
           for r in mention_jobs.watermark_sweep(spark, odd, delays).collect()}
    rows = m.mentions(mention_jobs.decode_messages_with_arrival(spark, odd), vocabulary(spark, odd)).select(
        "timestamp", "partition", "offset", F.unix_seconds("event_time").alias("e"),
        F.unix_seconds(F.window("event_time", "60 seconds").end).alias("end")).collect()
    # The same rule as a plain sequential scan over arrival order.
    ordered = sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))
    late = {d: 0 for d in delays}
    latest = None
    for r in ordered:
        if latest is not None:
            for d in delays:
                late[d] += latest - r.end >= d
        latest = r.e if latest is None else max(latest, r.e)
    assert got == {d: (len(rows), late[d]) for d in delays}


def test_term_burstiness_against_exact_values(spark, odd):
    minutes = {}
    for r in mention_jobs.window_keyword_counts(spark, odd).collect():
        minutes.setdefault(r.matched_keyword, []).append(r.event_count)
    for r in mention_jobs.term_burstiness(spark, odd).collect():
        values = sorted(minutes[r.matched_keyword])
        assert r.active_minutes == len(values) and r.max_per_minute == values[-1]
        assert r.p50_per_minute in values and r.p50_per_minute <= r.p90_per_minute <= r.p99_per_minute
        assert r.p99_per_minute <= r.max_per_minute


def test_dashboard_refresh_sections(spark, sf001):
    panel = dashboard_jobs.dashboard_refresh(spark, sf001).collect()
    sections = {}
    for r in panel:
        sections.setdefault(r.section, []).append(r)
    assert set(sections) == {"top_keywords", "selected_keywords", "top_repos", "kpi", "activity"}
    top = dashboard_jobs.top_keywords(spark, sf001).collect()
    assert sorted((r.position, r.label, r.value) for r in sections["top_keywords"]) == \
        sorted((r.rank, r.keyword, r["count"]) for r in top)
    assert all(r.url == "https://github.com/" + r.label for r in sections["top_repos"])
    assert len(sections["activity"]) == dashboard_jobs.activity_series(spark, sf001).count()
    totals = [r.value for r in sections["kpi"] if r.label == "total"]
    assert totals == [log_jobs.running_total(spark, sf001).first().total]
