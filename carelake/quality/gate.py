"""Data quality jobs: run a single suite, or all suites as the quality gate for the nightly load.

Every job saves its results, with thresholds and details, as JSON under ``quality_runs`` in the output folder.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    when,
)

from carelake.functions.numeric import case_when, percent
from carelake.quality.checks import ERROR, FAIL, PASS, WARN
from carelake.quality.runner import (
    results_to_dataframe,
    load_latest_run,
    run_suite,
    run_suites,
    save_run,
)
from carelake.quality.suites import CORE_TABLES, SUITES
from carelake.settings import AS_OF
from carelake.sources.workspace import output_folder


def summarise(results: DataFrame) -> DataFrame:
    """Score each table from its check results. ``proceed`` indicates whether all core tables passed."""

    def count_status(status: str) -> Column:
        return count_if(col("status") == status)

    total_checks = count("*") - count_status(ERROR)
    failed_names = sort_array(
        collect_list(when(col("status") == FAIL, col("check_name")))
    )
    scores = results.groupBy("table_name").agg(
        total_checks.alias("total_checks"),
        count_status(PASS).alias("passed"),
        count_status(WARN).alias("warned"),
        count_status(FAIL).alias("failed"),
        percent(count_status(PASS), total_checks).alias("quality_score"),
        case_when(
            [(count_status(ERROR) > 0, ERROR), (count_status(FAIL) > 0, FAIL)], PASS
        ).alias("status"),
        array_join(failed_names, ",").alias("failed_checks"),
    )
    core_pass_count = count_if(
        col("table_name").isin(*CORE_TABLES) & (col("status") == PASS)
    )
    return scores.withColumn(
        "proceed", core_pass_count.over(Window.partitionBy()) == len(CORE_TABLES)
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "all",
    as_of: date = AS_OF,
) -> DataFrame:
    """Run one table's suite or all suites, score each table and decide whether the nightly load can proceed."""
    if table != "all" and table not in SUITES:
        raise ValueError(
            f"No quality suite for {table}; choose from {', '.join(SUITES)} or all"
        )
    results = run_suites(
        spark, data_dir, list(SUITES) if table == "all" else [table], as_of
    )
    save_run(spark, output_folder(spark, output_dir), results)
    return summarise(results_to_dataframe(spark, results))


def quality_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return failed checks and suite errors from the latest saved run, running all suites first if there is none."""
    folder = output_folder(spark, output_dir)
    results = load_latest_run(spark, folder)
    if results is None:
        results = run_suites(spark, data_dir, list(SUITES), as_of)
        save_run(spark, folder, results)
    return results_to_dataframe(spark, results).filter(col("status").isin(FAIL, ERROR))


def _check_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None, as_of: date
) -> DataFrame:
    results = run_suite(spark, data_dir, table, as_of)
    save_run(spark, output_folder(spark, output_dir), results)
    return results_to_dataframe(spark, results).select(
        "check_name", "observed", "status"
    )


def quality_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check raw patients for unique ids, required fields, valid codes, parseable dates and plausible ages."""
    return _check_table(spark, data_dir, "patients", output_dir, as_of)


def quality_admissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check raw admissions for unique ids, required fields, and plausible lengths of stay and readmission rate."""
    return _check_table(spark, data_dir, "admissions", output_dir, AS_OF)


def quality_lab_results(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check raw lab results for unique ids, required fields, parseable timestamps and valid flags and statuses."""
    return _check_table(spark, data_dir, "lab_results", output_dir, AS_OF)


def quality_diagnoses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check raw diagnoses for unique ids, required fields, valid types and severities, and well-formed codes."""
    return _check_table(spark, data_dir, "diagnoses", output_dir, AS_OF)


def quality_icu_vitals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check bedside monitor readings for a patient id, a timestamp and physiologically possible values."""
    return _check_table(spark, data_dir, "icu_vitals", output_dir, AS_OF)
