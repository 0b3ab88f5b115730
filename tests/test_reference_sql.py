"""Every batch job equals its reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from techpulse.plans import dashboard_jobs, ingest_jobs, log_jobs, mention_jobs
from techpulse.plans.reference_sql import by_query
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

MODULES = [ingest_jobs, mention_jobs, log_jobs, dashboard_jobs]


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(by_query()))
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    result = job(name)(spark, data_dir)
    assert_same(rows_of_spark(result), rows_of_duck(duck(data_dir), by_query()[name]), name)
