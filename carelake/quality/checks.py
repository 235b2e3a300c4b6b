"""Data quality check types. Each derives its status from an aggregate expression, so a suite can share one scan."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from carelake.functions.numeric import (
    is_true,
    zero_if_null,
    percent_of_non_null,
    percent_of_rows,
)
from carelake.functions.temporal import text_date, text_time

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
ERROR = "ERROR"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for single-column checks. By default, a check passes if the observed value is at most ``limit``."""

    column: str
    kind: ClassVar[str]
    limit: ClassVar[float]
    needs_shuffle: ClassVar[bool] = False

    @property
    def name(self) -> str:
        return f"{self.kind}__{self.column}"

    @abstractmethod
    def observed(self) -> Column:
        """Return the aggregate expression for the metric that determines the status."""

    def details(self) -> dict[str, Column]:
        """Return additional diagnostic aggregates that help explain the status."""
        return {"rows": count("*")}

    def status(self, observed: float | None) -> str:
        return PASS if observed is not None and observed <= self.limit else FAIL


@dataclass(frozen=True)
class Unique(Check):
    """Check for duplicates, measured as row count minus distinct count. Nulls count as duplicates."""

    kind = "unique"
    limit = 0.0
    needs_shuffle = True

    def observed(self) -> Column:
        return count("*") - count_distinct(self.column)


@dataclass(frozen=True, kw_only=True)
class ViolationRateCheck(Check):
    """Base class for checks that measure the percentage of all rows violating a rule."""

    limit: float = 1.0

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""

    def observed(self) -> Column:
        return percent_of_rows(self.offends())

    def details(self) -> dict[str, Column]:
        return {**super().details(), "offending_rows": count_if(self.offends())}


@dataclass(frozen=True, kw_only=True)
class NotNull(ViolationRateCheck):
    """Check the null rate. Warns above the limit and fails above three times the limit."""

    kind = "not_null"
    limit: float = 0.0

    def offends(self) -> Column:
        return col(self.column).isNull()

    def status(self, observed: float | None) -> str:
        in_warning_range = (
            observed is not None and self.limit < observed <= 3 * self.limit
        )
        return WARN if in_warning_range else super().status(observed)


@dataclass(frozen=True, kw_only=True)
class ValueSet(ViolationRateCheck):
    """Check that non-null values are in the allowed set."""

    kind = "value_set"
    allowed: tuple[str, ...]

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.allowed)


@dataclass(frozen=True, kw_only=True)
class DateFormat(ViolationRateCheck):
    """Check for null or unparseable dates. The violation rate must be strictly below the limit."""

    kind = "date_format"
    with_time: bool = False

    def offends(self) -> Column:
        return (text_time if self.with_time else text_date)(self.column).isNull()

    def status(self, observed: float | None) -> str:
        return FAIL if observed == self.limit else super().status(observed)


@dataclass(frozen=True, kw_only=True)
class Pattern(ViolationRateCheck):
    """Check that values fully match a regular expression. Nulls count as violations."""

    kind = "pattern"
    label: str
    regex: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.label}__{self.column}"

    def offends(self) -> Column:
        return ~is_true(col(self.column).rlike(rf"\A(?:{self.regex})\z"))


@dataclass(frozen=True, kw_only=True)
class InRange(Check):
    """Check the percentage of non-null values outside an inclusive range (0 if all values are null)."""

    kind = "range"
    low: float
    high: float
    limit: float = 1.0

    def observed(self) -> Column:
        return zero_if_null(
            percent_of_non_null(~col(self.column).between(self.low, self.high))
        )

    def details(self) -> dict[str, Column]:
        return {
            "minimum": F.min(self.column),
            "maximum": F.max(self.column),
            "mean": avg(self.column),
        }


@dataclass(frozen=True, kw_only=True)
class MeanNear(Check):
    """Warn if the mean of non-null values drifts more than ``limit`` percent from ``expected``. Never fails."""

    kind = "stat_mean"
    expected: float
    limit: float

    def observed(self) -> Column:
        return avg(col(self.column).cast("double"))

    def status(self, observed: float | None) -> str:
        in_tolerance = observed is not None and 100 * abs(
            observed - self.expected
        ) <= self.limit * abs(self.expected)
        return PASS if in_tolerance else WARN
