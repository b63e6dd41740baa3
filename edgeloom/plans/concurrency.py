"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in parallel threads to use cores that would otherwise be idle.

    Results are returned in input order. The Spark jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
