"""Outlier detection using Tukey's fences, and feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, struct, when

from carelake.functions.numeric import clip, zero_if_null, percent, ratio_or_value
from carelake.operators.joins import align_summaries, lookup_join
from carelake.operators.moments import deviation
from carelake.operators.quantiles import (
    QUARTILES,
    percentiles,
    percentiles_of_counts,
    unpivot_columns,
    value_counts,
)
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import (
    output_folder,
    create_small_dataframe,
    materialise,
)

# The fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Floating-point tolerance, so that a value exactly on a fence isn't flagged as an outlier.
_FENCE_TOLERANCE = 1e-9


def _with_fences(quartiles: DataFrame) -> DataFrame:
    iqr = col("q3") - col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_fence": col("q1") - IQR_MULTIPLIER * iqr,
            "upper_fence": col("q3") + IQR_MULTIPLIER * iqr,
        }
    )


def _is_outlier(column: str) -> Column:
    return (
        greatest(col("lower_fence") - col(column), col(column) - col("upper_fence"))
        > _FENCE_TOLERANCE
    )


def outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, fences and outlier counts for each column in a single scan."""
    counts = materialise(value_counts(unpivot_columns(df, columns), ["column_name"]))
    fences = _with_fences(
        percentiles_of_counts(counts, ["column_name"], QUARTILES).drop("median")
    )
    placeholder_rows = create_small_dataframe(
        df.sparkSession, [(name, None, 0) for name in columns], counts.schema
    )
    outlier_count = zero_if_null(F.sum(when(_is_outlier("value"), col("copies"))))
    return (
        lookup_join(counts.union(placeholder_rows), fences, "column_name")
        .groupBy(fences.columns)
        .agg(
            outlier_count.alias("n_outliers"),
            percent(outlier_count, F.sum("copies")).alias("outlier_pct"),
        )
    )


def cap_and_scale(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Flag and cap outliers per group, and add z, min-max and robust scores of the uncapped value."""
    summary = df.groupBy(group_col).agg(
        avg(value_col).alias("mean"),
        deviation(value_col).alias("deviation"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    stats = align_summaries(
        [summary, _with_fences(percentiles(df, [group_col], value_col, QUARTILES))],
        group_col,
    )
    value = col(value_col)
    return lookup_join(df, stats, group_col).select(
        *df.columns,
        _is_outlier(value_col).alias("is_outlier"),
        clip(value, col("lower_fence"), col("upper_fence")).alias("capped_value"),
        ratio_or_value(value - col("mean"), "deviation").alias("z_score"),
        ratio_or_value(value - col("low"), col("high") - col("low")).alias(
            "minmax_score"
        ),
        ratio_or_value(value - col("median"), "iqr").alias("robust_score"),
    )


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Nulls and constant columns become 0."""
    stats = df.agg(*(struct(avg(name), deviation(name)) for name in columns)).first()
    return df.withColumns(
        {
            name: zero_if_null((col(name) - mean) / stddev) if stddev else lit(0.0)
            for name, (mean, stddev) in zip(columns, stats)
        }
    )


def lab_outlier_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return quartiles, fences and outlier counts of the numeric lab columns across all tests, and write as CSV."""
    columns = ["result_numeric", "reference_range_low", "reference_range_high"]
    report = outlier_report(read_table(spark, data_dir, "lab_results"), columns)
    return store(
        report, f"{output_folder(spark, output_dir)}/lab_outlier_report", "csv"
    )


def lab_capping_and_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and cap lab value outliers and compute z, min-max and robust scores per test."""
    results = read_table(spark, data_dir, "lab_results").select(
        "result_id", "test_name", "result_numeric"
    )
    return cap_and_scale(
        results.dropna(subset=["test_name", "result_numeric"]),
        "test_name",
        "result_numeric",
    )
