from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.catalog import load_equivalent_sql, discover_jobs
from carelake.quality.checks import (
    DateFormat,
    InRange,
    MeanNear,
    NotNull,
    Pattern,
    Unique,
    ValueSet,
)
from carelake.quality.gate import quality_failures, quality_gate, summarise
from carelake.quality.runner import (
    CheckResult,
    results_to_dataframe,
    run_checks,
    run_suite,
)
from carelake.quality.suites import CORE_TABLES, SUITES
from carelake.settings import AS_OF
from carelake.sources.workspace import create_small_dataframe
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.mark.parametrize(
    ("check", "statuses"),
    [
        (NotNull("x"), {0: "PASS", 0.001: "FAIL", None: "FAIL"}),
        (
            NotNull("x", limit=0.5),
            {0.5: "PASS", 0.51: "WARN", 1.5: "WARN", 1.51: "FAIL"},
        ),
        (ValueSet("x", allowed=()), {1: "PASS", 1.01: "FAIL"}),
        (DateFormat("x"), {0.99: "PASS", 1: "FAIL"}),
        (
            MeanNear("x", expected=5, limit=50),
            {2.5: "PASS", 7.5: "PASS", 7.6: "WARN", None: "WARN"},
        ),
    ],
)
def test_check_status_at_thresholds(check, statuses):
    assert {observed: check.status(observed) for observed in statuses} == statuses


def test_checks_report_observed_values_and_details(spark):
    codes = ["E11.9", "E11.9\n", None, "", *"aaabbcdef", "I10", "I10", "I10"]
    df = create_small_dataframe(
        spark, zip(codes, [-1, 0, 10, 11] + [None] * 12), "code string, number int"
    )
    unique, value_set, pattern, in_range = run_checks(
        df,
        "table",
        [
            Unique("code"),
            ValueSet("code", allowed=("I10",)),
            Pattern("code", label="icd", regex=r"[A-Z]\d\d(\.\d)?"),
            InRange("number", low=0, high=10),
        ],
    )
    assert (
        unique.observed,
        value_set.observed,
        pattern.observed,
        in_range.observed,
    ) == (6, 75, 75, 50)
    assert value_set.details["commonest_invalid"] == {
        "a": 3,
        "b": 2,
        "": 1,
        "E11.9": 1,
        "E11.9\n": 1,
    }
    assert in_range.details == {
        "column": "number",
        "low": 0,
        "high": 10,
        "minimum": -1,
        "maximum": 11,
        "mean": 5,
    }


def test_missing_column_fails_only_dependent_checks(spark, tmp_path):
    pq.write_table(
        pa.table({"patient_id": ["P1"], "gender": ["F"]}), tmp_path / "patients.parquet"
    )
    results = {
        result.check_name: result
        for result in run_suite(spark, str(tmp_path), "patients", AS_OF)
    }
    assert Counter(result.status for result in results.values()) == {
        "PASS": 4,
        "FAIL": 8,
    }
    assert results["range__age"].details == {"missing_columns": ["dob"]}


def test_quality_gate_summary_matches_sql_check_results(spark, rough_data):
    expected = []
    for table in SUITES:
        _, checks = run_sql(
            rough_data, load_equivalent_sql(discover_jobs()[f"quality_{table}"])
        )
        counts = Counter(status for _, _, status in checks)
        failed_checks = ",".join(
            sorted(name for name, _, status in checks if status == "FAIL")
        )
        score, status = 100 * counts["PASS"] / len(checks), (
            "FAIL" if failed_checks else "PASS"
        )
        expected.append(
            (
                table,
                len(checks),
                counts["PASS"],
                counts["WARN"],
                counts["FAIL"],
                score,
                status,
                failed_checks,
                False,
            )
        )
    assert_same_rows(quality_gate(spark, rough_data), expected)


def test_quality_gate_depends_only_on_core_tables_and_allows_warnings(spark):
    def get_proceed_flags(statuses):
        results = [
            CheckResult(table, "check", 0.0, status, 0.0, {})
            for table, status in statuses.items()
        ]
        return {
            row.proceed
            for row in summarise(results_to_dataframe(spark, results)).collect()
        }

    assert get_proceed_flags(
        dict.fromkeys(CORE_TABLES, "WARN") | {"icu_vitals": "FAIL"}
    ) == {True}
    assert get_proceed_flags(dict.fromkeys(CORE_TABLES[1:], "PASS")) == {False}


def test_quality_gate_reports_corrupt_tables_skips_missing_tables_and_keeps_run_history(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "raw", diagnoses=[{"diagnosis_id": "D"}])
    output_dir = str(tmp_path / "out")
    # Deliberately corrupted for the test.
    (tmp_path / "raw" / "patients.parquet").write_text("not a Parquet file")

    summary_df = quality_gate(spark, data_dir, output_dir=output_dir)
    assert dict(summary_df.select("table_name", "status").collect()) == {
        "patients": "ERROR",
        "diagnoses": "FAIL",
    }
    assert "No table admissions" in caplog.text

    quality_gate(spark, data_dir, output_dir=output_dir, table="diagnoses")
    assert len(list((tmp_path / "out" / "quality_runs").glob("*.json"))) == 2
    failures = quality_failures(spark, data_dir, output_dir=output_dir).collect()
    assert {(row.table_name, row.status) for row in failures} == {("diagnoses", "FAIL")}
