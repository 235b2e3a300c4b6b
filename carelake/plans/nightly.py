"""Scheduler-agnostic nightly batch job that promotes raw tables to the processed layer."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from carelake.operators.joins import align_summaries, union_all
from carelake.plans.cleaning import (
    clean_admissions,
    clean_lab_results,
    clean_patients,
    write_patients,
)
from carelake.quality.checks import ERROR, FAIL
from carelake.quality.runner import run_suites, save_run
from carelake.quality.suites import CORE_TABLES
from carelake.session import map_concurrently
from carelake.settings import AS_OF
from carelake.sources import files
from carelake.sources.schemas import key_column
from carelake.sources.tables import (
    has_table,
    read_raw,
    read_table,
    require_tables,
    store,
    write_table,
)
from carelake.sources.workspace import output_folder, create_small_dataframe

log = logging.getLogger(__name__)

# Load stages in dependency order: each table is written after the tables it references.
LOAD_STAGE_BY_TABLE = {
    **dict.fromkeys(["patients", "hospitals", "departments", "doctors"], 1),
    **dict.fromkeys(
        ["admissions", "appointments", "insurance_claims", "emergency_visits"], 2
    ),
    **dict.fromkeys(
        [
            "diagnoses",
            "lab_results",
            "prescriptions",
            "billing",
            "clinical_notes",
            "icu_vitals",
        ],
        3,
    ),
}

CLEANERS = {
    "patients": clean_patients,
    "admissions": lambda df, as_of: clean_admissions(df),
    "lab_results": lambda df, as_of: clean_lab_results(df),
}

STATUS_FILE = "_nightly_status.json"


class QualityGateError(RuntimeError):
    """Raised when data quality checks fail and ``fail_on_error`` is set."""


class ReconciliationError(RuntimeError):
    """Raised when a processed table's row count differs from its source row count."""


class _TableLoad(NamedTuple):
    table: str
    rows_read: int
    stored: DataFrame


def daily_batch_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "all",
    as_of: date = AS_OF,
    fail_on_error: bool = False,
) -> DataFrame:
    """Check source availability and data quality, clean or copy each table, and reconcile row counts.

    Tables in the same stage are written concurrently. Every write overwrites its table, so an interrupted run
    is safe to retry. Downstream jobs can use ``is_complete`` as a readiness check.
    """
    folder = output_folder(spark, output_dir, apart_from=data_dir)
    tables = _tables_to_load(spark, data_dir, table)
    _check_quality(spark, data_dir, folder, as_of, fail_on_error)

    status = {"as_of": as_of, "tables": tables}
    files.write_json(spark, f"{folder}/{STATUS_FILE}", {**status, "state": "running"})
    loads = []
    for stage in sorted(set(LOAD_STAGE_BY_TABLE.values())):
        stage_tables = [name for name in tables if LOAD_STAGE_BY_TABLE[name] == stage]
        loads += map_concurrently(
            spark,
            lambda name: _load_processed_table(spark, data_dir, folder, name, as_of),
            stage_tables,
        )
    if "clinical_notes" in tables and has_table(spark, data_dir, "clinical_terms"):
        # Downstream clinical note jobs expect the vocabulary table in the same directory as the notes.
        write_table(
            read_raw(spark, data_dir, "clinical_terms"), f"{folder}/clinical_terms"
        )
    reconciliation = _reconcile_row_counts(spark, loads)
    counts = reconciliation.collect()
    if mismatched := [
        row.table_name for row in counts if row.rows_read != row.rows_written
    ]:
        raise ReconciliationError(
            f"The rows written differ from the rows read for {', '.join(sorted(mismatched))}"
        )
    files.write_json(spark, f"{folder}/{STATUS_FILE}", {**status, "state": "complete"})
    return create_small_dataframe(spark, counts, reconciliation.schema)


def is_complete(
    spark: SparkSession,
    output_dir: str,
    as_of: date,
    tables: Sequence[str] = CORE_TABLES,
) -> bool:
    """Return whether the latest run in ``output_dir`` completed for ``as_of`` and loaded all of ``tables``."""
    path = f"{output_dir}/{STATUS_FILE}"
    if not files.exists(spark, path):
        return False
    status = files.read_json(spark, path)
    is_done = status["state"] == "complete" and status["as_of"] == as_of.isoformat()
    return is_done and set(tables) <= set(status["tables"])


def _tables_to_load(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    if table != "all":
        if table not in LOAD_STAGE_BY_TABLE:
            raise ValueError(
                f"The nightly run has no table {table}; choose from {', '.join(LOAD_STAGE_BY_TABLE)} or all"
            )
        require_tables(spark, data_dir, list(dict.fromkeys([*CORE_TABLES, table])))
        return [table]
    require_tables(spark, data_dir, CORE_TABLES)
    available_tables = [
        name for name in LOAD_STAGE_BY_TABLE if has_table(spark, data_dir, name)
    ]
    if missing_tables := [
        name for name in LOAD_STAGE_BY_TABLE if name not in available_tables
    ]:
        log.info("Not in %s, so not loaded: %s", data_dir, ", ".join(missing_tables))
    return available_tables


def _check_quality(
    spark: SparkSession, data_dir: str, folder: str, as_of: date, fail_on_error: bool
) -> None:
    results = run_suites(spark, data_dir, CORE_TABLES, as_of)
    save_run(spark, folder, results)
    failed = ", ".join(
        f"{check.table_name}.{check.check_name}"
        for check in results
        if check.status in (FAIL, ERROR)
    )
    if failed and fail_on_error:
        log.error("The nightly run is halted by failed quality checks: %s", failed)
        raise QualityGateError(f"Failed quality checks: {failed}")
    if failed:
        log.warning("Loading despite failed quality checks: %s", failed)


def _load_processed_table(
    spark: SparkSession, data_dir: str, folder: str, table: str, as_of: date
) -> _TableLoad:
    """Write one processed table, counting the source rows in the same pass."""
    observation = Observation()
    df = (read_table if table in CLEANERS else read_raw)(
        spark, data_dir, table, keep_others=True
    )
    df = df.observe(observation, count("*").alias("rows"))
    if table in CLEANERS:
        df = CLEANERS[table](df, as_of)
    stored = (
        write_patients(df, folder)
        if table == "patients"
        else store(df, f"{folder}/{table}")
    )
    return _TableLoad(table, observation.get["rows"], stored)


def _reconcile_row_counts(
    spark: SparkSession, loads: Sequence[_TableLoad]
) -> DataFrame:
    """Return each table's source row count alongside its written row count and distinct ID count."""
    source_counts = create_small_dataframe(
        spark,
        [
            (
                load.table,
                load.table in CLEANERS,
                LOAD_STAGE_BY_TABLE[load.table],
                load.rows_read,
            )
            for load in loads
        ],
        "table_name string, cleaned boolean, stage int, rows_read bigint",
    )
    ids = union_all(
        load.stored.select(
            lit(load.table), col(key_column(load.table)).cast("string")
        ).toDF("table_name", "id")
        for load in loads
    )
    target_counts = ids.groupBy("table_name").agg(
        count("*").alias("rows_written"), count_distinct("id").alias("distinct_ids")
    )
    return align_summaries([source_counts, target_counts], "table_name").fillna(0)
