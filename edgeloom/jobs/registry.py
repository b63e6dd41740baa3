"""Registry mapping job names to their functions."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from edgeloom.jobs import (
    chains,
    connectivity,
    loading,
    patterns,
    predictions,
    profiling,
    routes,
    streams,
    visits,
)

_MODULES = (
    loading,
    profiling,
    patterns,
    connectivity,
    routes,
    chains,
    visits,
    predictions,
    streams,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_MODULES)
