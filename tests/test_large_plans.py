"""Test jobs with large-input query plans: salted joins, many tasks and no auto-broadcast."""

from concurrent.futures import wait

import pytest

from edgeloom.jobs.registry import JOBS
from tests.job_runs import start_jobs_concurrently, get_reference_sql
from tests.support import assert_same_rows, large_input_plans, run_sql


@pytest.fixture(scope="module")
def small_plan_results(request, session, tables):
    futures = start_jobs_concurrently(request, session, tables)
    wait(futures.values())
    return futures


@pytest.fixture(scope="module")
def large_plan_results(request, session, tables):
    with large_input_plans(session):
        futures = start_jobs_concurrently(request, session, tables)
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql_with_large_input_plans(
    large_plan_results, tables, name
):
    _, rows, plan = large_plan_results[name].result()
    assert_same_rows(rows, run_sql(tables, get_reference_sql(name))[1])
    assert "CartesianProduct" not in plan
