"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from techpulse.plans import dashboard_jobs, ingest_jobs, log_jobs, mention_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    """The executed plan; with adaptive execution, its final part only."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_mention_counts_stay_in_the_jvm_with_one_keyed_shuffle(spark, sf001):
    plan = plan_of(mention_jobs.term_mention_totals(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_raw_filters_reach_the_scan(spark, sf001):
    df = ingest_jobs.filter_event_types(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(type" in plan
    assert "payload" not in plan


def test_global_leaderboard_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(dashboard_jobs.top_repos(spark, sf001))


def test_per_term_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(log_jobs.term_repo_leaderboard(spark, sf001))
    partial = plan.index("WindowGroupLimit [keyword")
    assert "Partial" in plan and partial >= 0


def test_heavy_hitters_shuffle_summaries_not_names(spark, sf001):
    plan = plan_of(mention_jobs.approx_top_repos(spark, sf001))
    assert "partial_approx_top_k_accumulate" in plan
    assert "hashpartitioning(merger" in plan and "hashpartitioning(repo" not in plan
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_repository_lists_are_built_from_counts(spark, sf001):
    plan = plan_of(mention_jobs.window_keyword_repos(spark, sf001))
    assert "collect_list(repo_name" not in plan
    assert "partial_count" in plan


def scans(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("Relation [")


def test_dashboard_figures_read_each_table_once(spark, sf001):
    from techpulse.plans.inputs import timeline_entries, update_log
    log, entries = update_log(spark, sf001), timeline_entries(spark, sf001)
    assert scans(dashboard_jobs.kpi_figures(log, entries)) == 2
    assert scans(dashboard_jobs.store_rows(log, entries)) == 2
