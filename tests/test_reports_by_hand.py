"""Report tests with hand-computed expected values: bucket boundaries, minimum group sizes, ties, nulls, duplicates."""

from datetime import date, datetime, timedelta

from carelake.analytics import capacity, diseases, emergency, noshows, revenue, views
from carelake.analytics.benchmarks import drg_benchmark_review
from carelake.governance.deidentification import k_anonymity_check
from carelake.quality.feeds import referential_integrity
from tests.support import assert_same_rows

SUNDAY = datetime(2024, 3, 3, 8)


def make_appointments(no_show_count: int, completed_count: int, **fields) -> list[dict]:
    statuses = ["No-Show"] * no_show_count + ["Completed"] * completed_count
    return [
        {"appointment_status": status, "appointment_date": SUNDAY.date(), **fields}
        for status in statuses
    ]


def diagnosis(
    patient_id: str | None, disease: str, day: str = "2024-01-01", **fields
) -> dict:
    base_row = {
        "diagnosis_id": f"{patient_id}/{disease}/{day}",
        "patient_id": patient_id,
        "disease_name": disease,
    }
    return (
        base_row
        | {"diagnosis_date": day, "diagnosis_type": "Primary", "chronic_flag": True}
        | fields
    )


def test_noshow_by_specialty_requires_fifty_appointments(report):
    appointments = (
        make_appointments(5, 35)
        + make_appointments(0, 10, appointment_status="Cancelled")
        + make_appointments(49, 0, visit_type="rare")
    )
    result_df = report(noshows.noshow_by_specialty, appointments=appointments)
    assert_same_rows(result_df, [(None, None, None, 50, 5, 10.0, 20.0)])


def test_time_slot_start_is_inclusive_and_null_time_counts_as_evening(report):
    no_shows_by_time = {
        "08:59:59": 1,
        "09:00:00": 0,
        "11:59:00": 1,
        "12:00:00": 0,
        "14:00:00": 0,
        "17:00:00": 1,
        None: 0,
    }
    appointments = [
        row
        for time, count in no_shows_by_time.items()
        for row in make_appointments(count, 1 - count, appointment_time=time)
    ]
    slots = [
        ("Early Morning (before 9am)", 1, 1, 100.0),
        ("Morning (9am-12pm)", 2, 1, 50.0),
    ]
    slots += [
        ("Lunch (12pm-2pm)", 1, 0, 0.0),
        ("Afternoon (2pm-5pm)", 1, 0, 0.0),
        ("Evening (after 5pm)", 2, 1, 50.0),
    ]
    assert_same_rows(
        report(noshows.noshow_by_time_slot, appointments=appointments),
        [(0, "Sunday", *slot) for slot in slots],
    )


def test_lead_time_bucket_upper_bounds_are_inclusive(report):
    lead_days = (0, -2, 3, 4, 7, 8, 14, 15, 30, 31)
    appointments = [
        row
        for days in lead_days
        for row in make_appointments(0, 1, created_at=SUNDAY - timedelta(days))
    ] + make_appointments(1, 0)
    middle_buckets = [
        (f"{days} days", 2, 0, 0.0) for days in ("1-3", "4-7", "8-14", "15-30")
    ]
    result_df = report(noshows.noshow_by_lead_time, appointments=appointments)
    assert_same_rows(
        result_df, [("Same day", 1, 0, 0.0), *middle_buckets, ("30+ days", 2, 1, 50.0)]
    )


def test_demographic_group_requires_twenty_appointments_for_known_patients(report):
    birth_dates = {
        "adult": "2006-12-31",
        "minor": "2007-01-01",
        "undated": "unknown",
        "rare": "1959-12-31",
    }
    appointments = [
        row
        for pid in (*birth_dates, "stranger")
        for row in make_appointments(5, 15 - (pid == "rare"), patient_id=pid)
    ]
    patients = [{"patient_id": pid, "dob": dob} for pid, dob in birth_dates.items()]
    result_df = report(
        noshows.noshow_by_demographics, appointments=appointments, patients=patients
    )
    assert_same_rows(
        result_df,
        [
            (age_band, None, None, 20, 5, 25.0)
            for age_band in ("18-34", "Under 18", None)
        ],
    )


def test_noshow_rate_on_boundary_falls_in_higher_risk_segment(report):
    attendance_counts = [(0, 3), (1, 9), (1, 4), (2, 3), (2, 2), (3, 1), (2, 0)]
    appointments = [
        row
        for counts in attendance_counts
        for row in make_appointments(*counts, patient_id=str(counts))
    ]
    expected = [
        ("Never No-Show", 1, 3.0, 0.0, 0.0),
        ("Low Risk (<20%)", 1, 10.0, 1.0, 10.0),
    ]
    expected += [
        ("Medium Risk (20-50%)", 2, 5.0, 1.5, 30.0),
        ("High Risk (50-75%)", 1, 4.0, 2.0, 50.0),
    ]
    expected += [("Very High Risk (75%+)", 1, 4.0, 3.0, 75.0)]
    assert_same_rows(
        report(noshows.noshow_patient_segments, appointments=appointments), expected
    )


def test_lost_copays_use_mean_of_all_non_null_copays(report):
    appointments = (
        make_appointments(2, 0)
        + make_appointments(0, 1, copay_amount=10.0)
        + make_appointments(1, 0, copay_amount=30.0)
    )
    appointments += make_appointments(0, 1, appointment_date=date(2025, 1, 1))
    result_df = report(noshows.noshow_financial_impact, appointments=appointments)
    assert_same_rows(result_df, [(2024, 3, 60.0, 555.0), (2025, 0, None, 0.0)])


def test_prevalence_deduplicates_diagnoses_and_uses_six_year_lookback(report):
    diagnoses = [diagnosis("P", "Flu", "2019-01-01")] * 2 + [
        diagnosis(None, "Flu", "2019-12-31")
    ]
    diagnoses += [
        diagnosis("P", "Flu", "2018-12-31"),
        diagnosis("P", "Flu", "2019-02-30"),
    ]
    result_df = report(
        diseases.disease_prevalence_by_year,
        diagnoses=diagnoses,
        patients=[{"patient_id": pid} for pid in "ABCD"],
    )
    assert_same_rows(result_df, [(2019, None, "Flu", 1, 2, 25.0)])


def test_growth_rate_ties_are_broken_by_disease_name(report):
    diagnoses = [
        diagnosis("P", name, f"{year}-05-01")
        for name in "ABCDEFGHIJZ"
        for year in (2022, 2023, 2024)
    ]
    diagnoses += [
        diagnosis("Q", "Z"),
        diagnosis("P", "New", "2023-01-01"),
        *(diagnosis(pid, "New") for pid in "PQR"),
    ]
    zero_growth_rows = [(name, 1, 1, 1, 0.0, 0.0, 0.0) for name in "ABCDEFGHI"]
    result_df = report(diseases.disease_fastest_growing, diagnoses=diagnoses)
    assert_same_rows(result_df, [("Z", 1, 1, 2, 0.0, 100.0, 100.0), *zero_growth_rows])


def test_disease_burden_requires_ten_patients_and_ignores_invalid_severities(report):
    patients = [{"patient_id": str(n), "dob": "1989-12-31"} for n in range(10)]
    severities = ["Critical", "Mild", *["mild"] * 8]
    diagnoses = [
        diagnosis(str(n), "Gout", severity=severity)
        for n, severity in enumerate(severities)
    ]
    diagnoses += [diagnoses[0], *(diagnosis(str(n), "Asthma") for n in range(9))]
    result_df = report(
        diseases.disease_burden_by_demographics, diagnoses=diagnoses, patients=patients
    )
    assert_same_rows(result_df, [(None, None, "35-49", "Gout", 10, 2.5)])


def test_patient_with_two_diseases_counts_once_in_state_total(report):
    hypertension = "Essential Hypertension"
    diabetes = "Type 2 Diabetes Mellitus"
    diagnoses = [
        diagnosis("A", hypertension),
        diagnosis("A", diabetes),
        diagnosis("B", hypertension),
        diagnosis("C", "Gout"),
    ]
    result_df = report(
        diseases.disease_state_hotspots,
        diagnoses=diagnoses * 2,
        patients=[{"patient_id": pid} for pid in "ABC"],
    )
    assert_same_rows(
        result_df, [(None, hypertension, 2, 100.0), (None, diabetes, 1, 50.0)]
    )


def test_seasonality_reports_monthly_percentages_for_single_year(report):
    days = [
        "2024-01-01",
        "2024-01-01",
        "2024-12-01",
        "2024-12-02",
        "2024-12-31",
        "2023-12-31",
        "2025-01-01",
    ]
    result_df = report(
        diseases.disease_seasonality,
        diagnoses=[diagnosis("P", "Pneumonia", day) for day in days],
    )
    assert_same_rows(
        result_df,
        [("Pneumonia", 1, "January", 1, 25.0), ("Pneumonia", 12, "December", 3, 75.0)],
    )


def test_bed_reports(report):
    def make_bed(status: str, cleaning_seconds: int, **fields) -> dict:
        cleaning = {
            "cleaning_start": SUNDAY,
            "cleaning_end": SUNDAY + timedelta(seconds=cleaning_seconds),
        }
        return {
            "hospital_id": "H",
            "ward": "W",
            "occupancy_status": status,
            **cleaning,
            **fields,
        }

    beds = [
        make_bed(
            "Occupied",
            -119,
            occupancy_start=SUNDAY,
            occupancy_end=SUNDAY + timedelta(minutes=90),
        )
    ]
    beds += [
        make_bed("occupied", 659, occupancy_start=SUNDAY),
        make_bed("Blocked", 1200),
        make_bed("Available", 1800),
    ]
    by_ward_df = report(capacity.bed_occupancy_by_ward, bed_utilization=beds)
    assert_same_rows(by_ward_df, [("H", "W", None, 4, 1, 1, 0, 0, 1, 25.0)])
    assert_same_rows(report(capacity.bed_occupancy_by_hour), [("W", 8, 2, 50.0)])
    assert_same_rows(
        report(capacity.bed_turnover), [("H", "W", 4, 14.75, 15.0, 27.0, 30, 1.5, 1.5)]
    )


def test_emergency_reports(report):
    def make_visit(hour: int, **fields) -> dict:
        return {
            "visit_id": str(hour),
            "hospital_id": "H",
            "arrival_datetime": SUNDAY.replace(hour=hour),
            **fields,
        }

    discharged_at = SUNDAY + timedelta(seconds=119)
    high_acuity = make_visit(
        8,
        triage_level=2,
        wait_time_minutes=10,
        admitted_flag=True,
        discharge_datetime=discharged_at,
    )
    lower_acuity = make_visit(
        9,
        triage_level=3,
        wait_time_minutes=30,
        admitted_flag=False,
        left_without_seen=True,
    )
    visits = [
        high_acuity,
        high_acuity,
        lower_acuity,
        make_visit(10),
        *[make_visit(11)] * 3,
    ]
    monthly_df = report(emergency.ed_monthly_performance, emergency_visits=visits)
    assert_same_rows(
        monthly_df, [("H", 2024, 3, 4, 20.0, None, 1.0, 1, 1, 0, 50.0, 100.0)]
    )
    hourly_df = report(emergency.ed_hourly_demand).select(
        "hour_of_day", "visit_count", "high_acuity_count", "peak_hour"
    )
    assert_same_rows(
        hourly_df,
        [(8, 1, 1, True), (9, 1, 0, True), (10, 1, 0, True), (11, 1, 0, False)],
    )
    triage_mix_df = report(emergency.ed_triage_mix).select(
        "triage_level", "pct_of_visits", "admission_rate_pct"
    )
    assert_same_rows(
        triage_mix_df, [(2, 25.0, 100.0), (3, 25.0, 0.0), (None, 50.0, None)]
    )


def test_refund_reduces_payer_share(report):
    def make_invoice(method: str | None, gross: float, status: str, **fields) -> dict:
        base_row = {
            "payment_method": method,
            "gross_amount": gross,
            "billing_date": date(2024, 12, 21),
        }
        return {**base_row, "payment_status": status, **fields}

    invoices = [
        make_invoice("Card", 100.0, "Paid", patient_paid=30.0),
        make_invoice("Card", -25.0, "Pending"),
    ]
    invoices += [
        make_invoice(None, 25.0, "Written Off"),
        make_invoice("Cash", 0.0, "Paid"),
    ]
    result_df = report(revenue.payer_mix, billing=invoices)
    expected = [
        ("Card", 2, 75.0, 75.0, 37.5, 40.0, 10.0),
        (None, 1, 25.0, 25.0, 25.0, 0.0, None),
    ]
    assert_same_rows(result_df, [*expected, ("Cash", 1, 0.0, 0.0, 0.0, None, None)])


def test_k_anonymity_flags_groups_smaller_than_five(report):
    states = ["Ohio"] * 5 + ["ohio"] * 4 + [None]
    patients = [
        {"gender": "F", "dob": "1980-01-01", "address_state": state} for state in states
    ]
    assert_same_rows(
        report(k_anonymity_check, patients=patients), [(5, 2, 4, 1, 4, 1, False)]
    )


def test_drg_benchmark_compares_hospital_to_network_and_excludes_deaths_from_readmission_rate(
    report,
):
    def make_admission(
        hospital_id: str | None, status: str, cost: float, days: int, readmitted: bool
    ) -> dict:
        dates = {
            "admit_date": SUNDAY.isoformat(),
            "discharge_date": (SUNDAY + timedelta(days, 60)).isoformat(),
        }
        outcome = {
            "discharge_status": status,
            "actual_cost": cost,
            "readmission_within_30d": readmitted,
        }
        return {"hospital_id": hospital_id, "drg_code": "291", **dates, **outcome}

    admissions = [
        make_admission("H", "Home", 400.0, 1, True),
        make_admission("H", "Dead", float("nan"), 3, False),
    ]
    admissions += [
        make_admission(None, "Home", 800.0, 8, False),
        make_admission("H", "Still Admitted", 9.0, 9, True),
    ]
    expected = [("H", "291", 2, 200.0, 0.5, 2.0, 0.5, 100.0, 20.0, 5.0)]
    expected += [("All hospitals", "291", 3, 400.0, 1.0, 4.0, 1.0, 50.0, 20.0, 2.5)]
    assert_same_rows(report(drg_benchmark_review, admissions=admissions), expected)


def test_year_to_date_revenue_starts_on_january_first_and_treats_null_amounts_as_zero(
    report,
):
    paid = {
        "gross_amount": 300.0,
        "insurance_adjustment": 20.0,
        "insurance_paid": 100.0,
        "patient_paid": 50.0,
    }
    refund = {
        "gross_amount": -100.0,
        "contractual_adjustment": 5.0,
        "amount_due": 30.0,
        "bad_debt_flag": True,
    }
    invoices = [
        {"service_date": date(2024, 1, 1)} | row
        for row in (paid, refund, {"service_type": "free"})
    ]
    result_df = report(
        revenue.revenue_by_service,
        billing=[*invoices, {"service_date": date(2023, 12, 31)} | paid],
    )
    free_service_row = (None, "free", 1, 0.0, 0.0, 0.0, 0.0, 0.0, None, 0, 0.0)
    assert_same_rows(
        result_df,
        [
            (None, None, 2, 200.0, 25.0, 100.0, 50.0, 30.0, 75.0, 1, 30.0),
            free_service_row,
        ],
    )


def test_aging_bucket_upper_bounds_are_inclusive(report):
    def make_invoice(age_days: int, status: str = "Pending", due: float = 10.0) -> dict:
        return {
            "billing_date": date(2024, 12, 31) - timedelta(age_days),
            "payment_status": status,
            "amount_due": due,
        }

    closed_invoices = [
        make_invoice(1, status) for status in ("Paid", "Written Off", "Charity Care")
    ] + [make_invoice(1, due=0.0)]
    ages = (-5, 0, 30, 31, 60, 61, 90, 91, 120, 121)
    middle_buckets = [
        (f"{days} days", order, 2, 20.0, 20.0)
        for order, days in enumerate(("31-60", "61-90", "91-120"), 2)
    ]
    result_df = report(
        revenue.receivables_aging, billing=[*map(make_invoice, ages), *closed_invoices]
    )
    assert_same_rows(
        result_df,
        [
            ("0-30 days", 1, 3, 30.0, 30.0),
            *middle_buckets,
            ("120+ days", 5, 1, 10.0, 10.0),
        ],
    )


def test_drg_profitability_requires_fifty_discharges_with_positive_cost(report):
    admission = {
        "drg_code": "A",
        "discharge_status": "Home",
        "actual_cost": 100.0,
        "insurance_approved_cost": 200.0,
    }
    admission |= {
        "admit_date": "2024-01-01T12:00:00",
        "discharge_date": "2024-01-04T11:59:59",
    }
    eligible_group = [admission] * 25 + [
        admission | {"insurance_approved_cost": 0.0, "discharge_date": "unknown"}
    ] * 25
    ineligible_overrides = [
        {"discharge_status": "Still Admitted"},
        {"discharge_status": None},
        {"actual_cost": 0.0},
    ]
    undersized_group = [
        admission | {"drg_code": "B"} | override
        for override in [{}] * 49 + ineligible_overrides
    ]
    result_df = report(
        revenue.drg_profitability, admissions=eligible_group + undersized_group
    )
    assert_same_rows(result_df, [("A", None, 50, 100.0, 100.0, 0.0, 50.0, 2.0, 50.0)])


def test_revenue_changes_skip_months_without_invoices(report):
    months = [*(date(2022, month, 1) for month in range(1, 13)), date(2024, 6, 1)]
    invoices = [
        {"service_date": day + timedelta(27), "gross_amount": 100.0 * n}
        for n, day in enumerate(months, 1)
    ]
    changes = [(None, None), *[(100.0, None)] * 11, (100.0, 1200.0)]
    expected = [
        (day, 100.0 * n, 0.0, 0.0, *change)
        for n, (day, change) in enumerate(zip(months, changes), 1)
    ]
    assert_same_rows(report(revenue.revenue_monthly_trend, billing=invoices), expected)


def test_collection_rate_uses_net_revenue_and_aging_uses_only_open_invoices(report):
    paid = {
        "payment_status": "Paid",
        "gross_amount": 200.0,
        "contractual_adjustment": 100.0,
        "insurance_paid": 100.0,
    }
    outstanding = {
        "payment_status": "Collections",
        "gross_amount": 100.0,
        "amount_due": 60.0,
        "bad_debt_flag": True,
    }
    invoices = [
        paid | {"billing_date": date(2024, 12, 1)},
        outstanding | {"billing_date": date(2024, 12, 21)},
    ]
    expected = (
        date(2024, 12, 1),
        None,
        2,
        300.0,
        100.0,
        200.0,
        100.0,
        50.0,
        60.0,
        6.0,
        60.0,
        20.0,
        10.0,
    )
    assert_same_rows(report(revenue.revenue_cycle_kpis, billing=invoices), [expected])


def test_denial_leakage_requires_ten_claims_and_reason_percentages_include_partial_denials(
    report,
):
    denied = {"claim_status": "Denied", "denied_amount": 40.0, "denial_reason": "late"}
    approved_appeal = {
        "claim_status": "Partially Approved",
        "approved_amount": 25.0,
        "appeal_outcome": "Approved",
    }
    claims = (
        [denied] * 3
        + [approved_appeal | {"appeal_flag": True}, approved_appeal]
        + [{"claim_status": "Paid"}] * 5
    )
    claims += [{"claim_status": "Paid", "insurance_provider": "rare"}] * 9
    leakage_df = report(revenue.claim_denial_leakage, insurance_claims=claims)
    assert_same_rows(leakage_df, [(None, None, 10, 3, 30.0, 120.0, 25.0)])
    assert_same_rows(report(revenue.claim_denial_reasons), [("late", 3, 60.0)])


def test_patient_360_joins_do_not_fan_out(report):
    admission = {
        "admit_date": "2024-01-01T12:00:00",
        "discharge_date": "2024-01-04T11:00:00",
    }
    rows_by_table = {
        "admissions": [
            admission | {"readmission_within_30d": True},
            {"admit_date": "2024-02-01 23:00:00"},
        ],
        "appointments": make_appointments(1, 2),
        "diagnoses": [{"icd10_code": "I10", "chronic_flag": True}] * 2
        + [{"icd10_code": "i10"}, {}],
        "billing": [{"gross_amount": 70.0}, {"gross_amount": -20.0}],
        "lab_results": [
            {"result_id": "1", "critical_flag": flag} for flag in (True, False)
        ]
        + [{"result_id": "2"}],
    }
    patient_ids = ("seen", "stranger")
    tables = {
        name: [row | {"patient_id": pid} for row in rows for pid in patient_ids]
        for name, rows in rows_by_table.items()
    }
    patients = [
        {"patient_id": "seen", "dob": "2000-12-31"},
        {"patient_id": "new", "dob": "2021-02-30"},
    ]
    expected = [
        (
            "seen",
            None,
            None,
            None,
            24,
            2,
            1,
            2.0,
            date(2024, 2, 1),
            3,
            1,
            2,
            1,
            50.0,
            None,
            2,
            1,
        )
    ]
    expected += [
        ("new", None, None, None, None, 0, 0, None, None, 0, 0, 0, 0, None, None, 0, 0)
    ]
    assert_same_rows(report(views.patient_360, patients=patients, **tables), expected)


def test_orphan_check_ignores_null_foreign_keys_and_is_case_sensitive(report):
    empty_tables = "admissions diagnoses lab_results clinical_notes appointments insurance_claims emergency_visits".split()
    invoices = [{"patient_id": pid} for pid in ("P1", None, "p1", "p1", "P1 ")]
    result_df = report(
        referential_integrity,
        patients=[{"patient_id": "P1"}],
        billing=invoices,
        **dict.fromkeys(empty_tables, []),
    )
    empty_foreign_keys = [(table, "patient_id") for table in empty_tables] + [
        (table, "admission_id") for table in empty_tables[1:4]
    ]
    expected = [
        ("billing", "patient_id", 5, 1, 3, 2, "FAIL"),
        *((*key, 0, 0, 0, 0, "PASS") for key in empty_foreign_keys),
    ]
    assert_same_rows(result_df, expected)
