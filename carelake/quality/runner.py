"""Run check suites and persist the results of each run."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from carelake.operators.reporting import top_rows
from carelake.quality.checks import ERROR, FAIL, Check, ValueSet
from carelake.quality.suites import SUITES
from carelake.session import run_concurrently, map_concurrently
from carelake.sources import files
from carelake.sources.tables import (
    MissingTableError,
    find_table,
    read_spread,
    read_table,
)
from carelake.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

MAX_INVALID_VALUE_SAMPLES = 5

_RESULT_SCHEMA = "table_name string, check_name string, observed double, status string, threshold double, details string"


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check_name: str
    observed: float | None
    status: str
    threshold: float | None
    details: dict


def run_checks(df: DataFrame, table: str, checks: Sequence[Check]) -> list[CheckResult]:
    """Evaluate shuffle-free checks in one scan. Uniqueness checks run concurrently and shuffle only their columns."""
    scan_metrics, shuffle_metrics = run_concurrently(
        df.sparkSession,
        lambda: _compute_metrics(
            df, [check for check in checks if not check.needs_shuffle]
        ),
        lambda: _compute_metrics(
            df, [check for check in checks if check.needs_shuffle]
        ),
    )
    metrics = scan_metrics | shuffle_metrics
    return [_build_check_result(df, table, check, metrics[check]) for check in checks]


def _compute_metrics(df: DataFrame, checks: Sequence[Check]) -> dict[Check, Row]:
    def build_metrics_struct(check: Check) -> Column:
        details = (expr.alias(name) for name, expr in check.details().items())
        return struct(check.observed().cast("double").alias("observed"), *details)

    return (
        dict(zip(checks, df.agg(*map(build_metrics_struct, checks)).first()))
        if checks
        else {}
    )


def _build_check_result(
    df: DataFrame, table: str, check: Check, metrics: Row
) -> CheckResult:
    status = check.status(metrics.observed)
    details = {
        name: value
        for name, value in (asdict(check) | metrics.asDict()).items()
        if name != "observed"
    }
    if isinstance(check, ValueSet) and status == FAIL:
        violations = (
            df.filter(check.offends()).groupBy(col(check.column).alias("value")).count()
        )
        details["commonest_invalid"] = dict(
            top_rows(violations, MAX_INVALID_VALUE_SAMPLES, "count", "value").collect()
        )
    return CheckResult(
        table,
        check.name,
        metrics.observed,
        status,
        float(details.pop("limit", check.limit)),
        details,
    )


def run_suite(
    spark: SparkSession, data_dir: str, table: str, as_of: date
) -> list[CheckResult]:
    """Run the suite for one raw table. A column missing from its files fails only the checks that depend on it."""
    suite = SUITES[table]
    df = (read_spread if suite.parses_payloads else read_table)(spark, data_dir, table)
    stored_cols = set(find_table(spark, data_dir, table).stored_schema(spark).names)
    missing_cols = {
        check: sorted(set(suite.raw_columns(check)) - stored_cols)
        for check in suite.checks
    }
    results = run_checks(
        suite.derive(df, as_of),
        table,
        [check for check in suite.checks if not missing_cols[check]],
    )
    return results + [
        CheckResult(
            table,
            check.name,
            None,
            FAIL,
            float(check.limit),
            {"missing_columns": columns},
        )
        for check, columns in missing_cols.items()
        if columns
    ]


def run_suites(
    spark: SparkSession, data_dir: str, tables: Sequence[str], as_of: date
) -> list[CheckResult]:
    """Run several suites concurrently. Missing tables are skipped, and a suite that raises is recorded as ERROR."""

    def try_run_suite(table: str) -> list[CheckResult]:
        try:
            return run_suite(spark, data_dir, table, as_of)
        except MissingTableError as error:
            log.warning("Skipping quality checks: %s", error)
            return []
        except Exception as error:
            log.exception("The quality checks of %s broke", table)
            return [
                CheckResult(
                    table,
                    "suite",
                    None,
                    ERROR,
                    None,
                    {"error": str(error).partition("\n")[0]},
                )
            ]

    return [
        result
        for results in map_concurrently(spark, try_run_suite, tables)
        for result in results
    ]


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Return one row per check, with its details serialised as a JSON string."""
    records = (
        {**asdict(result), "details": json.dumps(result.details)}.values()
        for result in results
    )
    return create_small_dataframe(spark, records, _RESULT_SCHEMA)


def save_run(
    spark: SparkSession, output_dir: str, results: Sequence[CheckResult]
) -> None:
    """Save results as a new timestamped JSON file under ``quality_runs``."""
    files.publish_timestamped_json(
        spark, f"{output_dir}/quality_runs", [asdict(result) for result in results]
    )


def load_latest_run(spark: SparkSession, output_dir: str) -> list[CheckResult] | None:
    """Load the results of the latest saved run, or return None if there is none."""
    records = files.read_latest_json(spark, f"{output_dir}/quality_runs")
    return None if records is None else [CheckResult(**record) for record in records]
