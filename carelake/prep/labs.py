"""Pivot lab results from one row per result to one column per test."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when


def column_for(test: str) -> str:
    """Return a test's column name: lowercase, with spaces replaced by underscores."""
    return test.lower().replace(" ", "_")


def lab_value_for(test: str) -> Column:
    """Return ``result_numeric`` for rows matching the test, and null otherwise."""
    return when(col("test_name") == test, col("result_numeric"))


def lab_profiles(
    labs: DataFrame,
    tests: Sequence[str],
    agg_func: Callable[[Column], Column] = avg,
    min_tests: int = 1,
) -> DataFrame:
    """Aggregate each test into a column per patient, keeping patients with values for at least ``min_tests`` tests."""
    return (
        labs.filter(col("test_name").isin(*tests) & col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*(agg_func(lab_value_for(test)).alias(column_for(test)) for test in tests))
        .dropna(subset=[column_for(test) for test in tests], thresh=min_tests)
    )
