from random import Random

import numpy as np
import pandas as pd
import pytest

from carelake.catalog import load_equivalent_sql
from carelake.prep.donors import (
    IMPUTED_TESTS,
    impute_from_neighbours,
    lab_knn_imputation,
)
from carelake.prep.imputation import impute
from carelake.prep.phenotypes import (
    PROFILE_TESTS,
    lab_phenotype_clusters,
    lab_principal_components,
)
from carelake.prep.scaling import cap_and_scale
from carelake.prep.segments import patient_segmentation
from carelake.sources.workspace import create_small_dataframe
from tests.brute_force import density_clusters
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_json,
    run_sql,
    write_tables,
)


@pytest.mark.parametrize(
    ("strategy", "filled"), [("median", 2.5), ("mean", 4.0), ("most_frequent", 1.0)]
)
def test_imputation_strategies(spark, strategy, filled):
    df = create_small_dataframe(
        spark,
        [(n, None, "a") for n in (1, 1, 4, 10)] + [(None, None, None)],
        "x int, empty int, kind string",
    )
    imputed_df = impute(df, ["x", "empty"], ["kind"], strategy)
    assert_same_rows(
        imputed_df, [(x, None, "a") for x in (1.0, 1.0, 4.0, 10.0, filled)]
    )


def test_knn_imputation_matches_sql_across_cells_null_patterns_and_ties(
    spark, tmp_path
):
    rng = Random(1)
    profiles = [
        (
            f"P{n:03}",
            *(rng.choice([None, rng.randrange(30) / 10]) for _ in IMPUTED_TESTS),
        )
        for n in range(300)
    ]
    profiles = [profile for profile in profiles if profile[1:] != (None,) * 4]
    labs = [
        {"patient_id": patient_id, "test_name": test_name, "result_numeric": value}
        for patient_id, *values in profiles
        for test_name, value in zip(IMPUTED_TESTS, values)
    ]
    columns, expected = run_sql(
        write_tables(tmp_path, lab_results=labs),
        load_equivalent_sql(lab_knn_imputation),
    )
    df = create_small_dataframe(
        spark,
        profiles,
        "patient_id string, " + ", ".join(f"{name} double" for name in columns[1:5]),
    )
    assert_same_rows(
        impute_from_neighbours(df, "patient_id", columns[1:5], cell_rows=12), expected
    )


def test_knn_imputation_uses_mean_without_donors_and_leaves_empty_columns_null(
    spark, tmp_path
):
    values = [
        ("P1", "Glucose", 90.0),
        ("P2", "Glucose", 110.0),
        ("P3", "HbA1c", 5.0),
        (None, "Creatinine", 1.0),
    ]
    labs = [
        dict(zip(("patient_id", "test_name", "result_numeric"), row)) for row in values
    ]
    assert_matches_sql(
        spark, lab_knn_imputation, write_tables(tmp_path, lab_results=labs)
    )


def test_constant_group_scales_to_zero_and_value_on_iqr_bound_is_not_outlier(spark):
    values = [("flat", 0.1)] * 7 + [("spread", x) for x in (-3.0, 1.0, 2.0, 3.0, 6.0)]
    scaled_df = cap_and_scale(
        create_small_dataframe(spark, values, "test string, x double").repartition(3),
        "test",
        "x",
    )
    assert_same_rows(
        scaled_df.where("test = 'flat'").distinct(),
        [("flat", 0.1, False, 0.1, 0.0, 0.0, 0.0)],
    )
    extremes_df = scaled_df.where("abs(x) > 2.5 and x != 3").select(
        "x", "is_outlier", "capped_value", "minmax_score", "robust_score"
    )
    assert_same_rows(
        extremes_df, [(-3.0, True, -2.0, 0.0, -2.5), (6.0, False, 6.0, 1.0, 2.0)]
    )


def standardised_lab_profiles(data_dir: str) -> pd.DataFrame:
    labs = pd.read_parquet(f"{data_dir}/lab_results.parquet")
    means = labs.pivot_table("result_numeric", "patient_id", "test_name")[
        list(PROFILE_TESTS)
    ].dropna(thresh=4)
    return ((means - means.mean()) / means.std(ddof=0)).fillna(0)


def test_principal_components_match_numpy_svd(spark, rough_data):
    profiles = standardised_lab_profiles(rough_data)
    _, singular_values, axes = np.linalg.svd(profiles, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:2].tolist()
    expected = [
        (patient_id, *scores, *variance_ratios)
        for patient_id, scores in zip(
            profiles.index, (profiles.to_numpy() @ axes.T).tolist()
        )
    ]
    assert_same_rows(lab_principal_components(spark, rough_data), expected)


def test_phenotype_clusters_match_reference_dbscan(spark, large_data):
    profiles = standardised_lab_profiles(large_data)
    expected = density_clusters(
        list(profiles.index), profiles.to_numpy(), radius=1.5, min_points=5
    )
    assert_same_rows(lab_phenotype_clusters(spark, large_data), expected)


def test_segmentation_converges_and_selects_k_with_best_silhouette(
    spark, rough_data, tmp_path
):
    result = patient_segmentation(spark, rough_data, output_dir=str(tmp_path)).collect()
    candidates = read_json(tmp_path / "segment_counts.json")
    best_k = max(candidates, key=lambda candidate: candidate["silhouette"])["k"]
    assert [candidate["k"] for candidate in candidates] == list(range(2, 9))
    assert {(row.best_k, row.cluster) for row in result} == {
        (best_k, cluster) for cluster in range(best_k)
    }

    assignments = pd.read_parquet(tmp_path / "segment_assignments")
    features = assignments.drop(columns=["patient_id", "best_k", "cluster"]).pipe(
        lambda raw: raw.fillna(raw.median())
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(assignments.cluster).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == assignments.cluster).mean() >= 0.98
    assert spark.read.csv(f"{tmp_path}/segment_profiles", header=True).count() == best_k


def test_identical_patients_form_one_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        patients=[{"patient_id": pid} for pid in "abc"],
        admissions=[],
        lab_results=[],
    )
    assert_same_rows(
        patient_segmentation(spark, data_dir),
        [(pid, None, None, 1, 0) for pid in "abc"],
    )
