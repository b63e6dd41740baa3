"""``python -m edgeloom.llm`` runs the corpus jobs from the command line."""

from edgeloom.cli import main
from edgeloom.jobs.registry import discover_jobs
from edgeloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
