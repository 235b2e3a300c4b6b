from datetime import date
from itertools import permutations
from pathlib import Path
from shutil import copy

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from carelake.analytics.capacity import ward_census
from carelake.plans import nightly
from carelake.plans.cleaning import (
    clean_admissions,
    clean_lab_results,
    clean_patients,
    etl_admissions,
    etl_patients,
)
from carelake.plans.code_tables import warehouse_code_tables
from carelake.plans.history import HistoryTable
from carelake.plans.nightly import (
    QualityGateError,
    ReconciliationError,
    daily_batch_run,
    is_complete,
)
from carelake.plans.star_schema import warehouse_star_schema
from carelake.plans.warehouse import warehouse_fact_load, warehouse_lab_upsert
from carelake.quality.suites import CORE_TABLES
from carelake.settings import AS_OF
from carelake.sources.tables import MissingTableError, read_raw
from carelake.sources.workspace import create_small_dataframe
from tests.support import assert_same_rows, make_dataframe, read_json, write_tables


def test_clean_patients_standardizes_codes_and_does_not_leak_erased_initials(spark):
    # The patient records are synthetic test data.
    raw_df = make_dataframe(
        spark,
        "patients",
        [
            {
                "first_name": "Émile",
                "gender": "MALE",
                "dob": "1899-12-31",
                "blood_group": " ab- ",
                "address_state": " éAST o'HARE ",
            },
            {
                "first_name": "Ada",
                "gender": "female",
                "dob": "2025-01-01",
                "gdpr_erasure_flag": True,
            },
            {"first_name": "", "gender": "f", "dob": "2024-12-31"},
            {"dob": "2021-02-30"},
        ],
    )
    columns = [
        "first_name_masked",
        "last_name",
        "gender",
        "age",
        "age_valid_flag",
        "blood_group",
        "address_state",
    ]
    assert_same_rows(
        clean_patients(raw_df).select(columns),
        [
            ("É***", None, "M", 124, False, "AB-", "Éast O'hare"),
            ("E***", "ERASED", "O", -1, False, None, None),
            ("***", None, "F", 0, True, None, None),
            (None, None, "O", None, None, None, None),
        ],
    )
    assert clean_patients(raw_df, mask_names=False).first().first_name_masked == "Émile"


def test_length_of_stay_uses_calendar_days(spark):
    raw_rows = [
        {
            "admit_date": "2024-01-01T23:59:00",
            "discharge_date": "2024-02-01 00:01:00",
            "discharge_status": "Dead",
        },
        {
            "admit_date": "2024-01-02T00:00:00",
            "discharge_date": "2024-01-01T23:00:00",
            "discharge_status": "dead",
        },
        {"admit_date": "pending", "discharge_status": "Against Medical Advice"},
    ]
    cleaned_df = clean_admissions(make_dataframe(spark, "admissions", raw_rows)).select(
        "length_of_stay", "long_stay_flag", "discharge_status"
    )
    assert_same_rows(
        cleaned_df, [(31, True, "Expired"), (-1, False, "dead"), (None, None, "AMA")]
    )


def test_lab_turnaround_rounds_half_away_from_zero_and_first_quality_issue_is_flagged(
    spark,
):
    cases = {
        ("2024-01-01T12:00:18.1", 1.0): (0.01, "OK"),
        ("2024-01-01T11:59:42", 100_000.0): (-0.01, "OK"),
        ("2024-01-08T12:00:17", None): (168.0, "OK"),
        ("2024-01-08T12:00:18", None): (168.01, "DELAYED_RESULT"),
        ("2024-02-01T12:00:00", -1.0): (744.0, "NEGATIVE_VALUE"),
        ("", 100_001.0): (None, "IMPLAUSIBLE_HIGH"),
    }
    raw_rows = [
        {
            "collection_datetime": "2024-01-01T12:00:00.9",
            "resulted_datetime": resulted_at,
            "result_numeric": value,
        }
        for resulted_at, value in cases
    ]
    assert_same_rows(
        clean_lab_results(make_dataframe(spark, "lab_results", raw_rows)).select(
            "tat_hours", "data_quality_flag"
        ),
        cases.values(),
    )


def test_etl_preserves_source_columns_and_writes_validation_report(
    spark, small_data, tmp_path
):
    etl_patients(spark, small_data, output_dir=str(tmp_path))
    raw_df = read_raw(spark, small_data, "patients")
    stored_df = spark.read.parquet(str(tmp_path / "patients"))
    assert {*raw_df.columns, "etl_processed_at"} <= set(stored_df.columns)
    assert (
        read_json(tmp_path / "patients_validation.json")["total_records"]
        == raw_df.count()
    )


def test_report_output_matches_for_raw_and_processed_tables(
    spark, medium_data, tmp_path
):
    etl_admissions(spark, medium_data, output_dir=str(tmp_path))
    assert_same_rows(
        ward_census(spark, str(tmp_path)), ward_census(spark, medium_data).collect()
    )


@pytest.mark.parametrize("load", [etl_patients, daily_batch_run])
def test_load_rejects_source_dir_as_output_dir(spark, tmp_path, load):
    with pytest.raises(ValueError, match="must differ"):
        load(
            spark, write_tables(tmp_path, patients=[]), output_dir=f"file://{tmp_path}/"
        )


class TestNightlyRun:
    @pytest.fixture
    def core_data(self, small_data, tmp_path) -> str:
        (tmp_path / "raw").mkdir()
        for table in CORE_TABLES:
            copy(f"{small_data}/{table}.parquet", tmp_path / "raw")
        return str(tmp_path / "raw")

    def test_writes_nothing_when_core_table_is_missing(self, spark, tmp_path):
        data_dir = write_tables(tmp_path / "raw", patients=[], admissions=[])
        with pytest.raises(MissingTableError, match="lab_results, diagnoses"):
            daily_batch_run(spark, data_dir, output_dir=str(tmp_path / "out"))
        assert not (tmp_path / "out").exists()

    def test_quality_gate_failure_saves_results_then_aborts(
        self, spark, rough_data, tmp_path, caplog
    ):
        with pytest.raises(QualityGateError, match="lab_results.unique__result_id"):
            daily_batch_run(
                spark, rough_data, output_dir=str(tmp_path), fail_on_error=True
            )
        assert [path.name for path in tmp_path.iterdir()] == ["quality_runs"]
        assert "halted" in caplog.text

    def test_rerun_after_failure_completes_without_duplicates(
        self, spark, core_data, tmp_path, monkeypatch
    ):
        output_dir = str(tmp_path / "out")
        with monkeypatch.context() as patch:
            patch.setitem(
                nightly.CLEANERS,
                "lab_results",
                lambda df, _: df.withColumn("x", raise_error("lost").cast("int")),
            )
            with pytest.raises(PySparkException, match="lost"):
                daily_batch_run(spark, core_data, output_dir=output_dir)
        assert Path(output_dir, "admissions", "_SUCCESS").exists() and not is_complete(
            spark, output_dir, AS_OF
        )

        summary_rows = daily_batch_run(
            spark, core_data, output_dir=output_dir
        ).collect()
        assert {row.table_name for row in summary_rows} == set(CORE_TABLES)
        assert all(row.rows_written == row.rows_read > 0 for row in summary_rows)
        assert is_complete(spark, output_dir, AS_OF) and not is_complete(
            spark, output_dir, date(2025, 1, 1)
        )

    def test_loads_optional_tables_when_present(self, spark, core_data, tmp_path):
        write_tables(
            Path(core_data),
            doctors=[{"doctor_id": "D1"}],
            prescriptions=[{"prescription_id": "R1"}] * 2,
        )
        summary_df = daily_batch_run(spark, core_data, output_dir=str(tmp_path))
        optional_tables_df = summary_df.where(~col("table_name").isin(*CORE_TABLES))
        assert_same_rows(
            optional_tables_df,
            [("doctors", False, 1, 1, 1, 1), ("prescriptions", False, 3, 2, 2, 1)],
        )

    def test_loads_single_table(self, spark, core_data, tmp_path):
        summary_df = daily_batch_run(
            spark, core_data, output_dir=str(tmp_path), table="diagnoses"
        )
        assert [row.table_name for row in summary_df.collect()] == ["diagnoses"]
        assert not is_complete(spark, str(tmp_path), AS_OF)


class TestHistory:
    @pytest.fixture
    def batch(self, spark):
        return lambda **plans: create_small_dataframe(
            spark, plans.items(), "id string, plan string"
        )

    def versions(self, history):
        return history.read().select(
            "id",
            "scd_version",
            "plan",
            F.year("scd_valid_from"),
            F.year("scd_valid_to"),
            "scd_is_current",
        )

    def test_merge_creates_scd2_versions_and_is_idempotent(
        self, spark, tmp_path, batch
    ):
        history = HistoryTable(spark, str(tmp_path), "id", ["plan"])
        batches = {
            2021: batch(same="A", returns="A", absent="A", blank=None),
            2022: batch(same="A", returns="a", blank="", new="B"),
            2023: batch(returns="A"),
        }
        for year in (2021, 2022, 2022, 2023, 2021):
            history.merge(batches[year], date(year, 1, 1))
        assert_same_rows(
            self.versions(history),
            [
                ("same", 1, "A", 2021, None, True),
                ("absent", 1, "A", 2021, None, True),
                ("blank", 1, None, 2021, None, True),
                ("new", 1, "B", 2022, None, True),
                ("returns", 1, "A", 2021, 2022, False),
                ("returns", 2, "a", 2022, 2023, False),
                ("returns", 3, "A", 2023, None, True),
            ],
        )

    def test_failed_merge_preserves_history_and_can_be_retried(
        self, spark, tmp_path, batch
    ):
        HistoryTable(spark, str(tmp_path), "id", ["plan"]).merge(
            batch(p="A"), date(2021, 1, 1)
        )
        failing_df = spark.range(1).select(
            lit("p").alias("id"), raise_error("lost").cast("string").alias("plan")
        )
        with pytest.raises(PySparkException, match="lost"):
            HistoryTable(spark, str(tmp_path), "id", ["plan"]).merge(
                failing_df, date(2022, 1, 1)
            )

        history = HistoryTable(spark, str(tmp_path), "id", ["plan"])
        assert_same_rows(self.versions(history), [("p", 1, "A", 2021, None, True)])
        history.merge(batch(p="B"), date(2022, 1, 1))
        assert history.read().count() == 2


def test_warehouse_reload_keeps_one_row_per_key(spark, rough_data, tmp_path):
    for _ in range(2):
        loaded_df = warehouse_fact_load(spark, rough_data, target=str(tmp_path))
    assert loaded_df.count() == loaded_df.drop("derived_value").distinct().count()
    assert (tmp_path / "billing" / "billing_year=2024").is_dir()


def test_lab_upsert_is_order_independent_and_records_reject_reasons(spark, tmp_path):
    def make_lab_result(result_id, **overrides):
        return {
            "result_id": result_id,
            "patient_id": "P",
            "test_name": "BUN",
            "collection_datetime": "2023-06-01T08:00:00",
        } | overrides

    original_batch = [
        make_lab_result(
            "L1", result_numeric=9.0, resulted_datetime="2025-01-01T00:00:00"
        ),
        make_lab_result("L2", result_numeric=1.0),
    ]
    correction_batch = [
        make_lab_result(
            "L1",
            result_numeric=2.0,
            result_status="Corrected",
            collection_datetime="2024-06-01T08:00:00",
        ),
        make_lab_result("L2", resulted_datetime="unknown"),
    ]
    invalid_rows = [
        make_lab_result("L2", patient_id="stranger", result_status="Corrected"),
        make_lab_result("L3", patient_id=None),
        make_lab_result("L4", test_name=None),
        make_lab_result("L5", collection_datetime="pending"),
    ]
    for run_index, batches in enumerate(
        permutations([original_batch, correction_batch])
    ):
        run_dir = tmp_path / f"run{run_index}"
        for batch_index, rows in enumerate(batches):
            data_dir = write_tables(
                run_dir / f"in{batch_index}",
                patients=[{"patient_id": "P"}],
                lab_results=rows * 2 + invalid_rows,
            )
            stored_df = warehouse_lab_upsert(spark, data_dir, output_dir=str(run_dir))
        upserted_df = stored_df.select(
            "result_id", "result_numeric", F.year("collection_datetime"), "corrected"
        )
        assert_same_rows(
            upserted_df, [("L1", 2.0, 2024, True), ("L2", 1.0, 2023, False)]
        )
    assert dict(
        spark.read.parquet(f"{run_dir}/lab_results_rejected")
        .select("result_id", "reject_reason")
        .collect()
    ) == {
        "L2": "unknown patient_id",
        "L3": "missing patient_id",
        "L4": "missing test_name",
        "L5": "missing or unreadable collection_datetime",
    }


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_etl_merges_schemas_across_batch_files(spark, tmp_path, file_format):
    for column in ("bay", "tag"):
        batch_df = create_small_dataframe(
            spark, [(column, "kept")], f"admission_id string, {column} string"
        )
        batch_df.write.save(f"{tmp_path}/in/admissions", file_format, "append")
    etl_admissions(spark, f"{tmp_path}/in", output_dir=str(tmp_path))
    processed_df = spark.read.parquet(f"{tmp_path}/admissions").select(
        "admission_id", "bay", "tag"
    )
    assert_same_rows(processed_df, [("bay", "kept", None), ("tag", None, "kept")])


def test_run_with_row_count_mismatch_is_not_marked_complete(
    spark, small_data, tmp_path, monkeypatch
):
    original_store = nightly.store
    monkeypatch.setattr(
        nightly, "store", lambda df, path: original_store(df, path).limit(1)
    )
    with pytest.raises(ReconciliationError, match="billing"):
        daily_batch_run(spark, small_data, output_dir=str(tmp_path), table="billing")
    assert not is_complete(spark, str(tmp_path), AS_OF, ["billing"])


def test_code_tables_normalize_codes_and_flag_malformed_values(spark, tmp_path):
    diagnoses = [
        {"diagnosis_id": code, "icd10_code": code}
        for code in ("A41.9", "A419", "a41.9", "i10", "TBD")
    ]
    data_dir = write_tables(
        tmp_path,
        diagnoses=diagnoses,
        lab_results=[{"test_name": "Sodium", "unit": "mEq/L"}],
    )
    assert_same_rows(
        warehouse_code_tables(spark, data_dir).select(
            "code", "well_formed", "uses", "unit"
        ),
        [
            ("A41.9", True, 3, None),
            ("I10", True, 1, None),
            ("TBD", False, 1, None),
            ("Sodium", None, 1, "mEq/L"),
        ],
    )


def test_star_schema_has_referential_integrity(spark, small_data, tmp_path):
    warehouse_star_schema(spark, small_data, target=str(tmp_path))
    tables = {
        path.name: spark.read.parquet(str(path)).toPandas()
        for path in tmp_path.glob("[df]*")
    }
    for dimension in ("patient", "date", "hospital", "insurance"):
        key, dim_pdf = f"{dimension}_key", tables[f"dim_{dimension}"]
        assert (
            dim_pdf[key].is_unique
            and dim_pdf.drop(columns=key).isna().all(axis=1).sum() == 1
        )
        assert all(
            set(fact_pdf[key]) <= set(dim_pdf[key])
            for table, fact_pdf in tables.items()
            if table.startswith("fact")
        )
    assert list(tmp_path.glob("fact_billing/year=2024")) and list(
        tmp_path.glob("fact_lab_results/year=2024")
    )
