"""Tests for reports with no SQL equivalent, their options, and edge cases not covered by the sample tables."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from carelake.analytics.capacity import lab_turnaround_approx
from carelake.analytics.diseases import disease_reach_approx
from carelake.analytics.executive import (
    executive_action_brief,
    executive_findings,
    executive_kpis,
    kpi_target_review,
)
from carelake.analytics.experience import feedback_by_hospital, feedback_by_month
from carelake.analytics.forecast import admission_forecast
from carelake.analytics.readmissions import readmission_by_hospital, time_to_readmission
from carelake.analytics.revenue import receivables_aging
from carelake.analytics.search import record_search_export
from carelake.analytics.staffing import staffing_by_role, staffing_by_weekday
from carelake.analytics.watchlists import icu_active_alerts
from tests.brute_force import try_parse_datetime
from tests.support import assert_same_rows, read_rows, write_tables


def test_readmission_window_excludes_discharge_time_and_includes_exactly_thirty_days(
    spark, tmp_path
):
    discharged_at = datetime(2024, 1, 1, 12)
    gaps = [
        timedelta(),
        timedelta(seconds=1),
        timedelta(days=4),
        timedelta(days=30),
        timedelta(days=30, seconds=1),
    ]
    admissions = [
        {"patient_id": "P", "admit_date": (discharged_at + gap).isoformat()}
        for gap in gaps
    ]
    inverted_stay = {
        "patient_id": "P",
        "admit_date": "2024-01-10T00:00:00",
        "discharge_date": discharged_at.isoformat(),
    }
    data_dir = write_tables(
        tmp_path, admissions=[*admissions, inverted_stay | {"discharge_status": "AMA"}]
    )
    assert_same_rows(
        time_to_readmission(spark, data_dir),
        [(f"{days} days", 1, 100 / 3) for days in ("0-3", "4-7", "22-30")],
    )


def test_readmission_benchmark_bounds_are_inclusive(spark, tmp_path):
    readmission_counts = {
        "on the upper end": 39,
        "above": 40,
        "on the lower end": 30,
        "below": 29,
    }
    admissions = [
        {
            "hospital_id": name,
            "admit_date": "2020-06-30 00:00:00",
            "discharge_status": "AMA",
            "readmission_within_30d": n < count,
        }
        for name, count in readmission_counts.items()
        for n in range(250)
    ]
    report_df = readmission_by_hospital(
        spark, write_tables(tmp_path, admissions=admissions), as_of=date(2022, 6, 30)
    )
    statuses = dict(report_df.select("hospital_id", "benchmark_status").collect())
    assert [statuses[name].split()[0] for name in readmission_counts] == [
        "At",
        "Above",
        "At",
        "Below",
    ]


def test_receivables_aging_uses_as_of_date(spark, tmp_path):
    as_of = date(2023, 6, 30)
    invoices = [
        {
            "billing_date": as_of - timedelta(days=age),
            "amount_due": due,
            "payment_status": "Pending",
        }
        for age, due in [
            (-3, 1.0),
            (30, 1.0),
            (31, 1.0),
            (120, 1.0),
            (121, 1.0),
            (500, float("inf")),
        ]
    ]
    aging_df = receivables_aging(
        spark, write_tables(tmp_path, billing=invoices), as_of=as_of
    )
    assert dict(aging_df.select("bucket_order", "pct_of_total_ar").collect()) == {
        1: 40,
        2: 20,
        4: 20,
        5: 20,
    }


def test_active_alerts_use_event_time_regardless_of_timestamp_format(spark, tmp_path):
    # Synthetic messages. The last one comes from a monitor whose clock is years ahead.
    event_times = [
        "2024-12-31T22:59:59.9",
        "2024-12-31 23:00:00",
        r"\u0032024-12-31T23:30:00",
        "2031-01-01T00:00:00",
    ]
    broker_times = [datetime(2024, 12, 31, 23)] * 3 + [datetime(2022, 1, 1)]
    messages = [
        {
            "event_id": event_id,
            "broker_time": broker_time,
            "payload": f'{{"spo2": 80, "timestamp": "{event_time}"}}',
        }
        for event_id, (event_time, broker_time) in enumerate(
            zip(event_times, broker_times)
        )
    ]
    data_dir = write_tables(tmp_path, icu_vitals=messages)
    assert_same_rows(
        icu_active_alerts(spark, data_dir).select("event_id"), zip([1, 2, 3])
    )
    assert_same_rows(
        icu_active_alerts(spark, data_dir, clock_error_hours=1).select("event_id"),
        zip([1, 2]),
    )


def test_approximate_distinct_patient_count_is_within_tolerance(spark, large_data):
    patient_ids = defaultdict(list)
    for diagnosis in read_rows(large_data, "diagnoses"):
        if diagnosed_at := try_parse_datetime(diagnosis["diagnosis_date"]):
            for year in (diagnosed_at.year, None):
                patient_ids[diagnosis["disease_category"], year].append(
                    diagnosis["patient_id"]
                )
    expected = {
        group: (len(ids), pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2))
        for group, ids in patient_ids.items()
    }
    assert {
        row[:2]: row[2:] for row in disease_reach_approx(spark, large_data).collect()
    } == expected


def test_approximate_turnaround_percentiles_are_observed_values_within_rank_tolerance(
    spark, rough_data
):
    turnarounds = defaultdict(list)
    for result in read_rows(rough_data, "lab_results"):
        collected_at = try_parse_datetime(result["collection_datetime"])
        resulted_at = try_parse_datetime(result["resulted_datetime"])
        if collected_at and resulted_at:
            turnarounds[result["hospital_id"], result["test_panel"]].append(
                (resulted_at - collected_at) / timedelta(minutes=1)
            )
    estimates = {
        row[:2]: row[2:] for row in lab_turnaround_approx(spark, rough_data).collect()
    }
    assert estimates.keys() == turnarounds.keys()
    for group, minutes in turnarounds.items():
        count, *percentiles = estimates[group]
        assert count == len(minutes)
        for quantile, estimate in zip((0.5, 0.9), percentiles):
            ranks = (
                np.flatnonzero(np.isclose(sorted(minutes), estimate, rtol=1e-12)) + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


class TestForecast:
    def forecast(self, spark, tmp_path, counts: dict[date, int]):
        admissions = [
            {"admit_date": f"{day}T08:00:00"}
            for day, count in counts.items()
            for _ in range(count)
        ]
        data_dir = write_tables(
            tmp_path / "in", admissions=[*admissions, {"admit_date": "pending"}]
        )
        return (
            admission_forecast(spark, data_dir, output_dir=str(tmp_path))
            .orderBy("t")
            .collect()
        )

    @pytest.mark.parametrize("days", [20, 90], ids=["one month", "several months"])
    def test_matches_least_squares_and_clips_forecast_at_zero(
        self, spark, tmp_path, days
    ):
        counts = {
            date(2024, 1, 9) + timedelta(days=n): days - n + n % 3
            for n in range(days)
            if n % 11 != 5
        }
        rows = self.forecast(spark, tmp_path, counts)

        assert [row.admission_day for row in rows] == [
            *counts,
            *(max(counts) + timedelta(days=n + 1) for n in range(14)),
        ]
        design_matrix = np.array(
            [
                (t, row.admission_day.weekday(), row.admission_day.month)
                for t, row in enumerate(rows)
            ]
        )
        design_matrix = np.column_stack(
            [np.ones(len(rows)), design_matrix[:, design_matrix[:-14].std(axis=0) > 0]]
        )
        expected = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:-14], list(counts.values()))[0]
        )
        assert expected[-1] < 0
        assert [row.predicted for row in rows] == pytest.approx(
            [*expected[:-14], *expected[-14:].clip(0)]
        )
        assert rows[9].rolling_7d == pytest.approx(np.mean(list(counts.values())[3:10]))
        assert (
            spark.read.csv(f"{tmp_path}/admissions_by_weekday", header=True).count()
            == 7
        )

    def test_skips_forecast_with_insufficient_history(self, spark, tmp_path):
        rows = self.forecast(
            spark, tmp_path, {date(2024, 1, day): day for day in range(1, 14)}
        )
        assert [(row.predicted, row.is_forecast) for row in rows] == [
            (None, False)
        ] * 13


class TestDashboard:
    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        def make_shift(role, day, status, actual_hours):
            fields = {
                "scheduled_hours": 10,
                "actual_hours": actual_hours,
                "overtime_hours": max(actual_hours - 10, 0),
            }
            fields["shift_date"] = date.fromisoformat(day)
            return {
                "hospital_id": "calm",
                "employee_type": role,
                "status": status,
                **fields,
            }

        def make_feedback(day, rating):
            return {
                "hospital_id": "tense",
                "survey_date": date.fromisoformat(day),
                "overall_rating": rating,
                "likelihood_recommend": rating,
            }

        return write_tables(
            tmp_path,
            admissions=[
                {
                    "hospital_id": "tense",
                    "admit_date": "2024-01-01T00:00:00",
                    "readmission_within_30d": True,
                },
                {
                    "hospital_id": "tense",
                    "admit_date": "2024-07-01T00:00:00",
                    "readmission_within_30d": False,
                },
            ],
            bed_utilization=[
                {"hospital_id": "calm", "occupancy_status": status}
                for status in ["Occupied"] * 4 + ["Blocked"]
            ],
            billing=[
                {
                    "hospital_id": "calm",
                    "service_date": date(2024, 2, 1),
                    "gross_amount": 732.0,
                    "amount_due": 100.0,
                }
            ],
            insurance_claims=[],
            emergency_visits=[],
            patient_feedback=[
                make_feedback("2024-01-05", 9),
                make_feedback("2024-01-06", 7),
                make_feedback("2024-02-01", 6),
                make_feedback("2024-02-02", 0),
            ],
            staff_schedule=[
                make_shift("Nurse", "2024-01-01", "Completed", 12),
                make_shift("Nurse", "2024-01-08", "Called Off", 0),
                make_shift("Porter", "2024-01-02", "Completed", 15),
            ],
        )

    def test_kpis_are_filtered_by_period_and_hospital(self, spark, data_dir):
        kpis_df = executive_kpis(
            spark, data_dir, last_day=date(2024, 6, 30), hospital_id="tense"
        )
        assert_same_rows(
            kpis_df.select("scope", "readmission_pct", "occupancy_pct", "net_revenue"),
            [("tense", 100.0, None, 0.0)],
        )

    def test_hospital_is_stable_unless_it_misses_a_target(self, spark, data_dir):
        assert_same_rows(
            executive_findings(spark, data_dir),
            [
                ("calm", "Network health", "Stable", None),
                ("tense", "Clinical quality", "High", 50.0),
            ],
        )

    def test_action_brief_describes_each_finding_and_includes_patient_ratings(
        self, spark, data_dir, tmp_path
    ):
        brief_df = executive_action_brief(spark, data_dir, output_dir=f"{tmp_path}/out")
        findings = [
            ("Clinical quality", 1, "High", 50.0),
            ("Patient experience", 2, "Watch", 5.5),
        ]
        expected = [
            (scope, *finding)
            for scope in ("tense", "All hospitals")
            for finding in findings
        ]
        assert_same_rows(
            brief_df.drop("issue", "action"),
            [*expected, ("calm", "Network health", 1, "Stable", None)],
        )
        (text,) = (
            path.read_text()
            for path in tmp_path.glob("out/executive_briefs/scope=tense/*.txt")
        )
        assert (
            text.index("2024-01-01 to 2024-12-31")
            < text.index("50.0% of stays")
            < text.index("5.5 out of 10")
        )

    def test_kpi_review_reports_no_data_when_source_table_is_missing(
        self, spark, tmp_path
    ):
        core_tables = dict.fromkeys(
            [
                "admissions",
                "bed_utilization",
                "billing",
                "insurance_claims",
                "emergency_visits",
            ],
            [],
        )
        review = dict(
            kpi_target_review(spark, write_tables(tmp_path, **core_tables))
            .select("kpi", "status")
            .collect()
        )
        assert (
            len(review) == 16
            and review["avg_rating"] == review["staff_utilization_pct"] == "No data"
        )

    def test_kpi_review_assigns_status_to_every_target(self, spark, data_dir):
        review = {
            row.kpi: (row.value, row.status)
            for row in kpi_target_review(spark, data_dir, hospital_id="calm").collect()
        }
        assert {
            kpi: outcome
            for kpi, outcome in review.items()
            if outcome != (None, "No data")
        } == {
            "occupancy_pct": (80, "Met"),
            "collection_pct": (0, "Missed"),
            "days_in_ar": (50, "Met"),
            "bad_debt_pct": (0, "Met"),
            "staff_utilization_pct": (90, "Met"),
        }

    def test_net_promoter_score(self, spark, data_dir):
        assert_same_rows(
            feedback_by_hospital(spark, data_dir),
            [("tense", 4, 5.5, None, 1, 1, 2, 25.0, -25.0)],
        )
        monthly_df = feedback_by_month(spark, data_dir).select("survey_month", "nps")
        assert_same_rows(
            monthly_df, [(date(2024, 1, 1), 50.0), (date(2024, 2, 1), -100.0)]
        )

    def test_staffing_by_role_and_by_weekday(self, spark, data_dir):
        by_role_df = staffing_by_role(spark, data_dir).select(
            "employee_type", "completion_rate", "overtime_hours", "utilization_pct"
        )
        assert_same_rows(
            by_role_df, [("Nurse", 0.5, 2.0, 60.0), ("Porter", 1.0, 5.0, 150.0)]
        )
        by_weekday_df = staffing_by_weekday(spark, data_dir).select(
            "weekday_num", "scheduled_shifts", "called_off_shifts", "demand_ratio"
        )
        assert_same_rows(
            by_weekday_df,
            [
                (0, 2, 1, 1.0),
                (1, 1, 0, 0.0),
                *((day, 0, 0, 0.0) for day in range(2, 7)),
            ],
        )


def test_search_matches_literally_includes_numeric_columns_and_exports_all_columns(
    spark, tmp_path
):
    invoices = [
        {"invoice_id": "I1", "gross_amount": 12.5},
        {"invoice_id": "I2", "service_type": "Room 2.5", "amount_due": 2.5},
        {"invoice_id": "I3", "service_type": "Room 205"},
    ]
    data_dir = write_tables(tmp_path / "in", billing=invoices)
    matches_df = record_search_export(
        spark, data_dir, output_dir=str(tmp_path), table="billing", text="2.5"
    )
    assert dict(matches_df.select("invoice_id", "matched_columns").collect()) == {
        "I1": "gross_amount",
        "I2": "amount_due,service_type",
    }
    assert (
        "bad_debt_flag"
        in spark.read.csv(f"{tmp_path}/billing_matches", header=True).columns
    )
