"""Profile a real table and generate synthetic rows from its summary statistics alone."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, size, stddev_samp, struct, when

from carelake.functions.draws import standard_normal, uniform
from carelake.functions.literals import nested_literal
from carelake.functions.numeric import clip
from carelake.operators.moments import correlation, linear_combination
from carelake.operators.quantiles import (
    column_percentiles,
    unpivot_columns,
    value_counts,
)
from carelake.session import run_concurrently
from carelake.sources.workspace import collect_bounded

# Columns with a higher cardinality hold identifiers, not categories, and sampling from them would leak real values.
MAX_CATEGORY_VALUES = 100_000

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class NumberProfile:
    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None
    null_rate: float | None
    p05: float | None = None
    p95: float | None = None


@dataclass(frozen=True)
class Profile:
    """Summary statistics of a table. ``categories`` holds each categorical column's value counts, including null."""

    rows: int
    numbers: dict[str, NumberProfile]
    correlations: list[list[float]]
    categories: dict[str, list[tuple[str | None, int]]]


def fit_profile(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> Profile:
    """Profile one or more numeric columns and any categorical columns.

    Numeric statistics ignore nulls; correlations use pairwise deletion.
    """

    def build_stats(name: str) -> Column:
        null_rate = avg(col(name).isNull().cast("int"))
        return struct(avg(name), stddev_samp(name), F.min(name), F.max(name), null_rate)

    pairs = list(combinations(range(len(numeric_cols)), 2))
    correlations = array(
        *(correlation(numeric_cols[i], numeric_cols[j]) for i, j in pairs)
    )
    summary = df.agg(F.count("*"), correlations, *map(build_stats, numeric_cols))
    (num_rows, coefficients, *col_stats), percentiles, frequencies = run_concurrently(
        df.sparkSession,
        summary.first,
        column_percentiles(df, numeric_cols, {"p05": 0.05, "p95": 0.95}).collect,
        lambda: category_frequencies(df, categorical_cols),
    )
    corr_matrix = np.eye(len(numeric_cols))
    for (i, j), coefficient in zip(pairs, coefficients):
        corr_matrix[i, j] = corr_matrix[j, i] = coefficient or 0.0
    bounds = {name: values for name, *values in percentiles}
    profiles = {
        name: NumberProfile(*stats, *bounds.get(name, ()))
        for name, stats in zip(numeric_cols, col_stats)
    }
    return Profile(num_rows, profiles, corr_matrix.tolist(), frequencies)


def category_frequencies(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[tuple[str | None, int]]]:
    """Return each column's value counts, sorted by value in ascending order with null first."""
    frequencies = {name: [] for name in columns}
    if columns:
        counts_df = value_counts(
            unpivot_columns(df, columns, as_type="string"), ["column_name"]
        )
        rows = collect_bounded(
            counts_df, MAX_CATEGORY_VALUES, "distinct category values"
        )
        for name, value, count in sorted(
            rows, key=lambda row: (row.value is not None, row.value or "")
        ):
            frequencies[name].append((value, count))
    return frequencies


def sample_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ``sample_id`` from 1 to ``num_rows``, with enough partitions to keep each task small."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF("sample_id")


def inverse_cdf_index(cdf: Column, draw: Column) -> Column:
    """Return the zero-based index of the first cumulative probability greater than or equal to a uniform draw."""
    return size(F.filter(cdf, lambda probability: probability < draw))


def cumulative_probabilities(counts: Sequence[float]) -> list[float]:
    cumulative_counts = np.cumsum(counts)
    return (cumulative_counts / cumulative_counts[-1:]).tolist()


def sample_from_profile(
    spark: SparkSession, profile: Profile, num_rows: int, seed: int, stream: str = ""
) -> DataFrame:
    """Sample synthetic rows from a profile.

    Numeric columns are multivariate normal, clipped to their 5th and 95th percentiles. Categorical columns are
    sampled independently. Values are deterministic given the seed and ``sample_id``, so a retried task produces
    the same rows.
    """

    def draw_uniform(name: str) -> Column:
        return uniform("sample_id", seed=seed, stream=f"{stream}/{name}")

    # A pairwise correlation matrix may not be positive semidefinite, so clip negative eigenvalues to zero.
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(profile.correlations))
    mixing_matrix = eigenvectors * np.sqrt(eigenvalues.clip(min=0)) @ eigenvectors.T
    mixing_matrix /= np.linalg.norm(mixing_matrix, axis=1, keepdims=True)

    normal_draws = {
        f"_normal_{name}": standard_normal(
            "sample_id", seed=seed, stream=f"{stream}/{name}"
        )
        for name in profile.numbers
    }
    uniform_draws = {
        f"_chance_{name}": draw_uniform(name) for name in profile.categories
    }
    columns = []
    for weights, (name, stats) in zip(mixing_matrix, profile.numbers.items()):
        normal = linear_combination(
            list(normal_draws), weights * (stats.deviation or 0.0), stats.mean or 0.0
        )
        columns.append(
            when(
                draw_uniform(name) >= stats.null_rate,
                clip(normal, stats.p05, stats.p95),
            ).alias(name)
        )
    for name, frequencies in profile.categories.items():
        cdf = nested_literal(
            cumulative_probabilities([count for _, count in frequencies]),
            "array<double>",
        )
        choices = nested_literal([value for value, _ in frequencies], "array<string>")
        columns.append(
            get(choices, inverse_cdf_index(cdf, col(f"_chance_{name}"))).alias(name)
        )
    return (
        sample_ids(spark, num_rows)
        .withColumns(normal_draws | uniform_draws)
        .select("sample_id", *columns)
    )
