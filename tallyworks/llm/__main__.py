"""Command-line entry point for the training-data jobs: ``python -m tallyworks.llm``."""

from tallyworks import cli
from tallyworks.llm import jobs

if __name__ == "__main__":
    cli.main(
        jobs=[*cli.discover_jobs(jobs), jobs.verify_dataset, jobs.dataset_differences]
    )
