"""Command-line interface for running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from edgeloom.jobs.registry import JOBS, Jobs
from edgeloom.plans.workspace import scratch_scope
from edgeloom.session import build_session
from edgeloom.sources.store import TableStore


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the requested job, or list all jobs if none is specified."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:30} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return

    job = jobs[args.job]
    try:
        options = _parse_job_options(job, args.option, args.output)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig()
    logging.getLogger("edgeloom").setLevel(logging.INFO)
    spark = build_session(f"edgeloom {args.job}")
    with scratch_scope():
        result = job(spark, args.tables, **options)
        if args.output:
            store = TableStore(spark, args.output)
            store.write(args.job, result)
            print(store.location(args.job))
        else:
            result.show()


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Run a ready-made job."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="omit to list the jobs"
    )
    parser.add_argument(
        "--tables", help="folder of <table>.parquet; default: the Spark catalog"
    )
    parser.add_argument(
        "--output", help="folder for results and progress; default: show some rows"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; give numbers and lists as JSON",
    )
    return parser


def _parse_job_options(
    job: Callable, raw_options: Sequence[str], output: str | None
) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    valid_names = [
        name for name in parameters if name not in ("spark", "source", "output")
    ]
    options: dict[str, Any] = {"output": output} if "output" in parameters else {}
    for raw_option in raw_options:
        name, _, value = raw_option.partition("=")
        if name not in valid_names:
            raise ValueError(
                f"unknown option {name!r}; this job has {valid_names or 'none'}"
            )
        options[name] = (
            value if isinstance(parameters[name].default, str) else json.loads(value)
        )
    return options
