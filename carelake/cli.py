"""CLI entry point: ``python -m carelake <job> <data_dir> [options]``. A job's keyword parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from carelake.catalog import Job, discover_jobs
from carelake.plans.nightly import QualityGateError, ReconciliationError
from carelake.session import build_session
from carelake.sources.tables import FORMATS, MissingTableError, write_table

# Secrets don't belong on a command line; jobs read them from the Spark configuration.
_EXCLUDED_PARAMETERS = ("key",)


def _get_argument_kwargs(annotation: type) -> dict:
    if isinstance(annotation, UnionType):
        annotation = next(arg for arg in get_args(annotation) if arg is not NoneType)
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *keyword_params = inspect.signature(job).parameters.values()
    parser.add_argument("source", metavar=source_param.name)
    for param in keyword_params:
        if param.name not in _EXCLUDED_PARAMETERS:
            flag = f"--{param.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **_get_argument_kwargs(param.annotation),
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the job's result here instead of showing it",
    )
    parser.add_argument("--save-format", choices=FORMATS, default="parquet")
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="default: %(default)s"
    )
    parser.set_defaults(job=job)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carelake", description="Run a job of the hospital data platform on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job, source, save_path, save_format, num_rows = map(
        options.pop, ("job", "source", "save", "save_format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)

    try:
        result = job(build_session(f"carelake {job.__name__}"), source, **options)
    except (
        MissingTableError,
        QualityGateError,
        ReconciliationError,
        PermissionError,
    ) as exc:
        raise SystemExit(f"{job.__name__} stopped: {exc}") from exc
    if save_path:
        write_table(result, save_path, save_format, mode="errorifexists")
    else:
        result.orderBy(result.columns).show(num_rows, truncate=60)
