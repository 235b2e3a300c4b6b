"""Single-pass means and covariances, and linear algebra helpers built on them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from carelake.functions.numeric import ColumnOrName, column, total


@dataclass(frozen=True)
class Moments:
    rows: int
    means: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the means and population covariance matrix of columns without nulls. All are 0 for empty input."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances):
        matrix[i, j] = matrix[j, i] = covariance or 0.0
    return Moments(count, np.array([mean or 0.0 for mean in means]), matrix)


def linear_combination(
    columns: Sequence[ColumnOrName], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    return total(
        [
            lit(float(intercept)),
            *(column(name) * float(weight) for name, weight in zip(columns, weights)),
        ]
    )


def least_squares(moments: Moments, features: Sequence[str]) -> Column:
    """Return the ordinary least squares prediction, given the moments of the features followed by the target.

    The minimum-norm solution gives a constant feature zero weight.
    """
    coefficients = np.linalg.lstsq(
        moments.covariance[:-1, :-1], moments.covariance[:-1, -1], rcond=None
    )[0]
    return linear_combination(
        features, coefficients, moments.means[-1] - coefficients @ moments.means[:-1]
    )


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group's values differ. Variance is unreliable here, as merging partial sums adds rounding error."""
    return F.min(value) < F.max(value)


def deviation(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation, or exactly 0 if its values are all equal or there are none."""
    return when(has_multiple_values(value), stddev_pop(value)).otherwise(0.0)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a group's Pearson correlation over rows with both values, or null if either is constant in those rows."""
    has_both = column(x).isNotNull() & column(y).isNotNull()
    x = when(has_both, column(x))
    y = when(has_both, column(y))
    return try_divide(covar_pop(x, y), deviation(x) * deviation(y))
