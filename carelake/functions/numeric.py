"""Column helpers for null-safe arithmetic, safe division and bucketing."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return column(condition).eqNullSafe(True)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Spark sorts NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), column(value))


def clip(
    value: ColumnOrName, low: Column | float | None, high: Column | float | None
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(column(numerator) * 100.0, denominator)


def ratio_or_value(value: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``value / divisor``, treating a zero divisor as 1."""
    divisor = column(divisor)
    return column(value) / when(divisor == 0, 1).otherwise(divisor)


def percent_of_non_null(flag: ColumnOrName) -> Column:
    """Return an aggregate for the percentage of non-null flags that are true."""
    return percent(count_if(flag), count(flag))


def percent_of_rows(condition: ColumnOrName) -> Column:
    """Return an aggregate for the percentage of all rows that meet the condition."""
    return percent(count_if(condition), count("*"))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def bucket_inclusive(
    value: ColumnOrName, upper_bounds: Mapping[Any, Any], default: Any
) -> Column:
    """Return the label of the first bucket with ``value <= bound``, else ``default``. Preserves nulls."""
    value = column(value)
    return case_when(
        [
            *((value <= bound, label) for label, bound in upper_bounds.items()),
            (value.isNotNull(), default),
        ]
    )


def bucket_exclusive(
    value: ColumnOrName, upper_bounds: Mapping[Any, Any], default: Any
) -> Column:
    """Return the label of the first bucket with ``value < bound``, else ``default``. Preserves nulls."""
    value = column(value)
    return case_when(
        [
            *((value < bound, label) for label, bound in upper_bounds.items()),
            (value.isNotNull(), default),
        ]
    )


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match, falling back to ``default``. Intended for small mappings."""
    return case_when(
        ((column(value) == code, label) for code, label in mapping.items()), default
    )
