"""Helpers for running a test module's jobs and looking up their reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

from edgeloom.jobs.registry import JOBS
from edgeloom.plans.workspace import scratch_scope
from tests.support import get_executed_plan


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


def run_job(spark, name, folder):
    with scratch_scope():
        result = JOBS[name](spark, folder)
        return result.columns, result.collect(), get_executed_plan(result)


def start_jobs_concurrently(request, spark, folder):
    """Start the selected tests' jobs concurrently, since one small job leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {name: pool.submit(run_job, spark, name, folder) for name in job_names}
