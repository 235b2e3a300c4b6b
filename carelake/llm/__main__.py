"""CLI entry point for the corpus jobs: ``python -m carelake.llm <job> <corpus folder> [options]``."""

import inspect

from carelake.catalog import is_job
from carelake.cli import main
from carelake.llm import queries

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if is_job(function)
}

if __name__ == "__main__":
    main(offered=JOBS)
