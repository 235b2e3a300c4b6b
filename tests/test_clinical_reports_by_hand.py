"""Test readmission, surveillance and lab reports against hand-calculated values."""

from datetime import date, datetime, timedelta

from carelake.analytics import diseases, readmissions
from carelake.analytics.care_programme import readmission_risk_stratification
from carelake.analytics.watchlists import critical_lab_alerts
from carelake.ml.metrics import stay_estimate_metrics
from carelake.prep.scaling import lab_outlier_report
from carelake.quality.feeds import table_freshness
from tests.support import assert_same_rows


def make_admission(
    readmitted: bool | None = False,
    admitted: str = "2024-01-01T00:00:00",
    hours: int = 24,
    **fields,
) -> dict:
    discharged = (datetime.fromisoformat(admitted) + timedelta(hours=hours)).isoformat()
    defaults = {
        "admit_date": admitted,
        "discharge_date": discharged,
        "discharge_status": "Home",
    }
    return defaults | {"readmission_within_30d": readmitted} | fields


def test_drg_report_requires_100_live_discharges(report):
    eligible = [make_admission(True, hours=47, drg_code="1", actual_cost=10.0)] * 20 + [
        make_admission(False, hours=48, drg_code="1")
    ] * 60
    eligible += [make_admission(None, hours=-1, drg_code="1", actual_cost=30.0)] * 20
    below_minimum = [make_admission(True, drg_code="2")] * 99
    below_minimum += [
        make_admission(drg_code="2", discharge_status=status)
        for status in (None, "Dead", "Expired", "Still Admitted")
    ]
    result_df = report(
        readmissions.readmission_by_drg, admissions=eligible + below_minimum
    )
    assert_same_rows(result_df, [("1", None, 100, 20, 25.0, 1.2, 20.0)])


def test_age_bands_start_on_birthday_and_exclude_unmatched_patients(report):
    birth_dates = {
        "adult": "2006-12-31",
        "minor": "2007-01-01",
        "unborn": "2026-01-01",
        "old": "1944-12-31",
        "undated": "",
    }
    patients = [
        {"patient_id": patient_id, "dob": dob}
        for patient_id, dob in birth_dates.items()
    ]
    labels = {
        "adult": True,
        "minor": True,
        "unborn": False,
        "old": None,
        "undated": False,
        "stranger": True,
    }
    admissions = [
        make_admission(label, patient_id=patient_id)
        for patient_id, label in labels.items()
    ]
    result_df = report(
        readmissions.readmission_by_demographics,
        admissions=admissions,
        patients=patients,
    )
    expected = [
        ("18-34", 1, 1, 100.0),
        ("0-17", 2, 1, 50.0),
        ("80+", 1, 0, None),
        (None, 1, 0, 0.0),
    ]
    assert_same_rows(result_df.drop("gender", "insurance_plan_type"), expected)


def test_comorbidities_count_distinct_non_primary_codes(report):
    codes = {
        "none": [None],
        "two": ["E11.9", "E11.9", "I10"],
        "three": ["I10.1", "I50", "N18.3"],
        "five": "ABCDE",
    }
    codes["six"] = "ABCDEF"
    diagnoses = [
        {
            "admission_id": admission_id,
            "icd10_code": code,
            "diagnosis_type": "Secondary",
        }
        for admission_id in codes
        for code in codes[admission_id]
    ]
    diagnoses += [
        {"admission_id": admission_id, "icd10_code": "N18", "diagnosis_type": "Primary"}
        for admission_id in codes
    ]
    admissions = [
        make_admission(admission_id == "three", admission_id=admission_id)
        for admission_id in codes
    ]
    assert_same_rows(
        report(
            readmissions.readmission_by_comorbidity,
            admissions=admissions,
            diagnoses=diagnoses,
        ),
        [
            ("No comorbidities", 1, 0, 0.0, 0, 0, 0, 0),
            ("1-2 comorbidities", 1, 0, 0.0, 1, 1, 0, 0),
            ("3-5 comorbidities", 2, 1, 50.0, 0, 0, 1, 1),
            ("6+ comorbidities", 1, 0, 0.0, 0, 0, 0, 0),
        ],
    )


def test_monthly_change_skips_empty_months_but_not_null_rates(report):
    admissions = [
        make_admission(False, "2022-12-30T23:59:59"),
        make_admission(True, "2022-12-31T00:00:00"),
        make_admission(admit_date="unknown"),
    ]
    admissions += [
        make_admission(True, "2023-03-01T00:00:00"),
        make_admission(False, "2023-03-31 23:59:59"),
    ]
    admissions += [
        make_admission(None, "2023-04-01T00:00:00"),
        make_admission(False, "2023-05-01T00:00:00"),
    ]
    expected = [
        (date(2022, 12, 1), 1, 1, 100.0, None),
        (date(2023, 3, 1), 2, 1, 50.0, -50.0),
    ]
    expected += [
        (date(2023, 4, 1), 1, 0, None, None),
        (date(2023, 5, 1), 1, 0, 0.0, None),
    ]
    assert_same_rows(
        report(readmissions.readmission_monthly_trend, admissions=admissions), expected
    )


def test_mortality_uses_all_admissions_and_readmissions_use_trailing_year_live_discharges(
    report,
):
    window_start = "2023-12-31T00:00:00"
    admissions = [
        make_admission(True, "2023-12-30T23:59:59"),
        *(make_admission(label, window_start) for label in (True, False, None)),
    ]
    admissions += [
        make_admission(True, window_start, discharge_status=status)
        for status in ("Deceased", "Dead", "Still Admitted", None)
    ]
    result_df = report(
        readmissions.clinical_quality_monthly,
        admissions=[*admissions, make_admission(admit_date="2023-02-30T00:00:00")],
    )
    assert_same_rows(result_df, [(date(2023, 12, 1), 8, 2, 25.0, 3, 1, 50.0)])


def test_risk_score_thresholds_and_inclusive_category_upper_bounds(report):
    risk_factors = {"hours": 192, "icu_hours": 25, "readmission_within_90d": True}
    admissions = [
        make_admission(
            admission_id="below", hours=191, icu_hours=24, discharge_status=None
        ),
        make_admission(
            admission_id="low", admission_type="Emergency", readmission_within_90d=True
        ),
        make_admission(admission_id="moderate", **risk_factors),
        make_admission(admission_id="high", patient_id="old", **risk_factors),
        make_admission(
            admission_id="critical",
            patient_id="old",
            admission_type="Emergency",
            **risk_factors,
        ),
        make_admission(admission_id="open", discharge_status="Still Admitted"),
    ]
    patients = [{"patient_id": "old", "dob": "1959-12-31"}]
    result_df = report(
        readmission_risk_stratification, admissions=admissions, patients=patients
    )
    expected = [
        ("below", 0, "Low"),
        ("low", 25, "Low"),
        ("moderate", 50, "Moderate"),
        ("high", 65, "High"),
    ]
    scores_df = result_df.select("admission_id", "risk_score", "risk_category")
    assert_same_rows(scores_df, [*expected, ("critical", 80, "Critical")])


def test_active_comorbidity_pairs_count_distinct_patients_and_rank_ties_equally(report):
    def make_chronic_diagnoses(
        patient_id: str | None, disease_names: str, status: str = "Active"
    ) -> list[dict]:
        return [
            {
                "patient_id": patient_id,
                "disease_name": name,
                "status": status,
                "chronic_flag": True,
            }
            for name in disease_names
        ]

    diagnoses = (
        make_chronic_diagnoses("P1", "ABBa")
        + make_chronic_diagnoses("P2", "BA", "Chronic")
        + make_chronic_diagnoses("P2", "a", "Resolved")
    )
    result_df = report(
        diseases.comorbidity_pairs,
        diagnoses=diagnoses + make_chronic_diagnoses(None, "AB"),
    )
    assert_same_rows(result_df, [("A", "B", 2, 1), ("A", "a", 1, 2), ("B", "a", 1, 2)])


def test_surveillance_starts_weeks_on_monday_and_deduplicates_cases(report):
    cases = [("D1", "2024-01-01", "Critical")] * 2 + [
        ("D2", "2024-01-07", None),
        ("D3", "2024-01-22", "Mild"),
    ]
    diagnoses = [
        {
            "diagnosis_id": diagnosis_id,
            "diagnosis_date": day,
            "severity": severity,
            "disease_name": "Flu",
        }
        for diagnosis_id, day, severity in [*cases, ("D4", "31/12/2020", "Mild")]
    ]
    expected = [
        ("Flu", None, date(2024, 1, 1), 2, None, 50.0),
        ("Flu", None, date(2024, 1, 22), 1, -1, 0.0),
    ]
    assert_same_rows(
        report(diseases.disease_weekly_surveillance, diagnoses=diagnoses), expected
    )


def test_critical_alerts_cover_last_24_hours_with_specific_reason_only_beyond_threshold(
    report,
):
    def make_potassium_result(
        value: float | None,
        resulted_at: str = "2024-12-31T00:00:00",
        status: str = "Final",
    ) -> dict:
        measurement = {
            "test_name": "Potassium",
            "result_numeric": value,
            "critical_flag": True,
        }
        return measurement | {"resulted_datetime": resulted_at, "result_status": status}

    lab_results = [
        make_potassium_result(6.5),
        make_potassium_result(6.6),
        make_potassium_result(6.6),
        make_potassium_result(2.4, "2024-12-31T22:30:00"),
        make_potassium_result(None),
    ]
    lab_results += [
        make_potassium_result(9.0, "2024-12-30T23:59:59"),
        make_potassium_result(9.0, status="Cancelled"),
    ]
    result_df = report(critical_lab_alerts, lab_results=lab_results).select(
        "hours_since_result", "critical_reason"
    )
    repeated_alerts = [
        (24.0, "Other Critical Value"),
        (24.0, "Critical Hyperkalemia"),
    ] * 2
    assert_same_rows(result_df, [*repeated_alerts, (1.5, "Critical Hypokalemia")])


def test_value_on_iqr_bound_is_not_an_outlier(report):
    values = [-4.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.1, None]
    result_df = report(
        lab_outlier_report, lab_results=[{"result_numeric": value} for value in values]
    )
    null_column_stats = [
        (f"reference_range_{bound}", *[None] * 5, 0, 0.0) for bound in ("low", "high")
    ]
    assert_same_rows(
        result_df,
        [("result_numeric", 2.0, 6.0, 4.0, -4.0, 12.0, 1, 10.0), *null_column_stats],
    )


def test_expected_and_actual_length_of_stay_are_clipped_before_comparison(report):
    # After clipping, the actual stays are 0.5, 3 and 4 days and the estimates are 0.5, 4 and 7.
    admissions = [
        make_admission(hours=hours, expected_los_days=estimate)
        for hours, estimate in [(-5, 0), (95, 4), (96, 7), (96, None)]
    ]
    expected = (3, 4 / 3, (10 / 3) ** 0.5, 1 - 10 / 6.5, (100 / 3 + 75) / 2, 2 / 3)
    assert_same_rows(report(stay_estimate_metrics, admissions=admissions), [expected])


def test_freshness_allows_24_hours_and_ignores_future_timestamps(report):
    patients = [{"registration_date": day} for day in ("2024-12-31", "unknown", None)]
    admissions = [
        make_admission(admitted="2024-12-30T23:30:00"),
        *[make_admission(admitted="2025-01-01T00:00:01")] * 2,
    ]
    empty_tables = dict.fromkeys(
        ("diagnoses", "lab_results", "icu_vitals", "billing"), []
    )
    assert_same_rows(
        report(
            table_freshness, patients=patients, admissions=admissions, **empty_tables
        ),
        [
            ("patients", datetime(2024, 12, 31), 24.0, 2, 0, "PASS"),
            ("admissions", datetime(2024, 12, 30, 23, 30), 24.5, 0, 2, "FAIL"),
            *((name, None, None, 0, 0, "FAIL") for name in empty_tables),
        ],
    )
