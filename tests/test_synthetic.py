from random import Random

import numpy as np
import pandas as pd
import pytest

from carelake.sources.workspace import create_small_dataframe
from carelake.synthetic.privacy import privacy_report
from carelake.synthetic.tables import (
    PATIENT_CATEGORIES,
    synthetic_admissions,
    synthetic_admissions_review,
    synthetic_patients,
    synthetic_patients_network,
)
from tests.support import assert_same_rows, read_json, write_tables


def test_synthetic_patients_match_cohort_category_and_age_distributions(
    spark, rough_data, tmp_path
):
    synthetic_pdf = synthetic_patients(
        spark, rough_data, output_dir=str(tmp_path), rare_blood_group="B+"
    ).toPandas()
    real_pdf = pd.read_parquet(f"{rough_data}/patients.parquet")
    real_pdf["age"] = (
        pd.Timestamp("2024-12-31")
        - pd.to_datetime(real_pdf.dob, format="%Y-%m-%d", errors="coerce")
    ).dt.days / 365.25
    real_pdf = real_pdf.dropna(subset="age")
    cohorts = {
        "all": (real_pdf, len(real_pdf)),
        "rare": (
            real_pdf[real_pdf.blood_group.str.contains("B+", regex=False, na=False)],
            200,
        ),
    }

    for cohort, (source_pdf, size) in cohorts.items():
        sample_pdf = synthetic_pdf[synthetic_pdf.cohort == cohort]
        assert sorted(sample_pdf.sample_id) == list(range(1, size + 1))
        assert [sample_pdf.age.min(), sample_pdf.age.max()] == pytest.approx(
            source_pdf.age.quantile([0.05, 0.95]).tolist()
        )
        assert (
            abs(sample_pdf.age.mean() - source_pdf.age.mean())
            <= (0.15 + 5 / size**0.5) * source_pdf.age.std()
        )
        for column in PATIENT_CATEGORIES:
            actual_freqs, expected_freqs = (
                pdf[column].fillna("<null>").value_counts(normalize=True)
                for pdf in (sample_pdf, source_pdf)
            )
            assert set(actual_freqs.index) <= set(expected_freqs.index)
            assert (
                actual_freqs.sub(expected_freqs, fill_value=0).abs().max()
                <= 3 / size**0.5
            )
    assert spark.read.csv(
        f"{tmp_path}/synthetic_patients_rare", header=True
    ).columns == list(synthetic_pdf.columns[1:])


def test_five_patient_cohort_is_too_small_to_synthesise(spark, tmp_path):
    patients = [
        {
            "patient_id": f"P{n:02}",
            "dob": "1980-01-01",
            "blood_group": "O+" if n < 55 else "AB-",
        }
        for n in range(60)
    ]
    synthetic_df = synthetic_patients(spark, write_tables(tmp_path, patients=patients))
    assert_same_rows(
        synthetic_df.where("cohort = 'rare'").groupBy("blood_group").count(),
        [("O+", 200)],
    )


def test_synthetic_admissions_preserve_correlations_and_null_rates_and_are_reproducible(
    spark, large_data, tmp_path
):
    synthetic_pdf = (
        synthetic_admissions(spark, large_data, output_dir=str(tmp_path))
        .toPandas()
        .set_index("sample_id")
    )
    real_pdf = pd.read_parquet(f"{large_data}/admissions.parquet")[
        synthetic_pdf.columns
    ]
    assert len(synthetic_pdf) == len(real_pdf)
    assert (synthetic_pdf.corr() - real_pdf.corr()).abs().max(axis=None) <= 0.15
    assert (
        (synthetic_pdf.median() - real_pdf.mean()).abs() <= 0.3 * real_pdf.std()
    ).all()
    assert (
        synthetic_pdf.isna().mean() - real_pdf.isna().mean()
    ).abs().max() <= 3 / len(real_pdf) ** 0.5
    assert np.allclose(
        read_json(tmp_path / "admissions_profile.json")["correlations"], real_pdf.corr()
    )
    pd.testing.assert_frame_equal(
        synthetic_admissions(spark, large_data).toPandas().set_index("sample_id"),
        synthetic_pdf,
    )


def test_network_preserves_dependencies_without_spurious_correlations(spark, tmp_path):
    rng = Random(1)
    patients = [
        {
            "dob": f"{year}-06-01",
            "insurance_plan_type": "Senior" if year < 1960 else None,
            "gender": rng.choice("MF"),
        }
        for year in rng.choices(range(1930, 2000), k=3000)
    ]
    synthetic_pdf = synthetic_patients_network(
        spark, write_tables(tmp_path, patients=patients)
    ).toPandas()
    is_senior = synthetic_pdf.insurance_plan_type == "Senior"
    assert (
        len(synthetic_pdf) == 3000
        and (is_senior == (synthetic_pdf.age >= 65)).mean() > 0.97
    )
    assert abs(is_senior.corr(synthetic_pdf.gender == "M")) < 0.08


def test_privacy_report_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    real, synthetic = (
        np.column_stack([rng.integers(0, high, (n, 2)), np.ones(n)])
        for high, n in [(9, 40), (14, 90)]
    )
    scale = np.array([*real.std(axis=0)[:2], 1])
    distances = np.linalg.norm((synthetic[:, None] - real) / scale, axis=2).min(axis=1)
    ks_stats = [
        max(
            abs((real[:, c] <= x).mean() - (synthetic[:, c] <= x).mean())
            for x in range(14)
        )
        for c in range(3)
    ]
    at_risk_pct = 100 * (distances < 0.5).mean()
    privacy_score = 20 * distances.mean() + 0.8 * (100 - at_risk_pct)
    expected_metrics = [
        distances.mean(),
        distances.min(),
        at_risk_pct,
        *ks_stats,
        100 * (1 - np.mean(ks_stats)),
        privacy_score,
    ]

    def make_df_with_nulls(array: np.ndarray):
        return create_small_dataframe(
            spark,
            [[value or None for value in row] for row in array.tolist()],
            "x double, y double, z double",
        )

    report_df = privacy_report(
        make_df_with_nulls(real),
        make_df_with_nulls(synthetic),
        ["x", "y", "z"],
        str(tmp_path),
    )
    assert_same_rows(
        report_df,
        [(*map(float, expected_metrics), "PASS" if privacy_score > 50 else "REVIEW")],
    )
    assert read_json(tmp_path / "privacy_report.json") == report_df.first().asDict()


def test_synthetic_admissions_review_reports_privacy_and_fidelity(spark, small_data):
    review = synthetic_admissions_review(spark, small_data).first()
    assert review.min_nn_distance > 0 and 60 < review.fidelity_score < 100
