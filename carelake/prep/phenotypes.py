"""Principal component analysis (PCA) and DBSCAN clustering of patient lab profiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, try_divide

from carelake.operators.density import dbscan
from carelake.operators.moments import linear_combination, compute_moments
from carelake.prep.labs import column_for, lab_profiles
from carelake.prep.scaling import standardise
from carelake.sources.tables import read_table
from carelake.sources.workspace import materialise

PROFILE_TESTS = ("HbA1c", "Creatinine", "Potassium", "Sodium", "WBC", "Hemoglobin")
MIN_PROFILE_TESTS = 4

_PROFILE_COLUMNS = [column_for(test) for test in PROFILE_TESTS]


def standardised_lab_profiles(labs: DataFrame) -> DataFrame:
    """Return standardised mean results per test for patients with at least ``MIN_PROFILE_TESTS`` profile tests."""
    return standardise(
        materialise(lab_profiles(labs, PROFILE_TESTS, min_tests=MIN_PROFILE_TESTS)),
        _PROFILE_COLUMNS,
    )


def principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Replace ``columns`` with principal component scores ``pc<n>`` and explained variance ratios ``explained_<n>``.

    An eigenvector's sign is arbitrary, so its largest-magnitude entry is made positive for deterministic results.
    """
    moments = compute_moments(df, columns)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    scores, variance_ratios = {}, {}
    for n in range(1, n_components + 1):
        component = eigenvectors[:, -n] * np.sign(max(eigenvectors[:, -n], key=abs))
        scores[f"pc{n}"] = linear_combination(
            columns, component, -component @ moments.means
        )
        variance_ratios[f"explained_{n}"] = try_divide(
            lit(max(eigenvalues[-n], 0.0)), lit(eigenvalues.sum())
        )
    return df.withColumns(scores | variance_ratios).drop(*columns)


def lab_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project patients' standardised lab profiles onto the first two principal components."""
    return principal_components(
        standardised_lab_profiles(read_table(spark, data_dir, "lab_results")),
        _PROFILE_COLUMNS,
    )


def lab_phenotype_clusters(
    spark: SparkSession, data_dir: str, *, radius: float = 1.5, min_patients: int = 5
) -> DataFrame:
    """Cluster patients' standardised lab profiles with DBSCAN, labelling unclustered patients as noise."""
    profiles = standardised_lab_profiles(read_table(spark, data_dir, "lab_results"))
    return dbscan(
        profiles.withColumn("location", array(*_PROFILE_COLUMNS)),
        "patient_id",
        radius,
        min_patients,
    )
