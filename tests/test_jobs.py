"""Test every registered job on empty input tables."""

import pytest

from edgeloom.jobs.registry import JOBS
from tests.job_runs import start_jobs_concurrently

# Reports that return a fixed number of zero-filled rows on empty input.
FIXED_ROW_COUNTS = {
    "approx_hop_distribution": 10,
    "approx_triangle_total": 1,
    "graph_summary": 2,
    "graph_validation_report": 14,
    "prerequisite_pattern_audit": 8,
}


@pytest.fixture(scope="module")
def results(request, session, tables):
    return start_jobs_concurrently(request, session, tables)


@pytest.fixture(scope="module")
def empty_results(request, session, empty_tables):
    return start_jobs_concurrently(request, session, empty_tables)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty_results, name):
    _, rows, _ = empty_results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    assert all(row[-1] == 0 for row in rows)
