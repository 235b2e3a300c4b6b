"""Job discovery and lookup of each job's equivalent SQL.

A *job* is a function that takes a Spark session and a data directory (or stream source) and returns a DataFrame.
All other parameters are optional and keyword-only.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "quality",
    "streaming",
    "analytics",
    "notes",
    "governance",
    "prep",
    "ml",
    "synthetic",
)


def is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    positional_params = [
        name
        for name, param in signature.parameters.items()
        if param.kind != param.KEYWORD_ONLY
    ]
    is_public = not func.__name__.startswith(("_", "read_"))
    has_job_params = positional_params in (["spark", "data_dir"], ["spark", "source"])
    return is_public and has_job_params and signature.return_annotation is DataFrame


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name and in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"carelake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            module_funcs = (
                obj
                for obj in members
                if inspect.isfunction(obj) and obj.__module__ == module_info.name
            )
            jobs |= {func.__name__: func for func in module_funcs if is_job(func)}
    return jobs


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL equivalent to running a job with its default arguments.

    Reads ``sql/<job>.sql`` next to the job's module and returns None if the file does not exist.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
