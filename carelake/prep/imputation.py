"""Impute missing values using column statistics or forward fill."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, floor, lit, unix_seconds

from carelake.functions.numeric import total
from carelake.operators.ordered import forward_fill
from carelake.operators.quantiles import column_medians, column_modes
from carelake.session import run_concurrently
from carelake.sources.monitors import read_readings
from carelake.sources.tables import read_table

# Time bucket size: long enough for several readings per monitor, and short enough to limit skew when thousands
# of beds share an ID.
_FILL_BLOCK_SECONDS = 300


def _column_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return (
        rows.agg(*(avg(name).alias(name) for name in columns)).first().asDict()
        if columns
        else {}
    )


_NUMBER_STRATEGIES = {
    "median": column_medians,
    "mean": _column_means,
    "most_frequent": lambda rows, columns: column_modes(
        rows, columns, as_type="double"
    ),
}


def impute(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    strategy: str = "median",
) -> DataFrame:
    """Impute numeric columns with their exact median, mean or mode, and categorical columns with their mode.

    Numeric columns are cast to double. All-null columns remain null.
    """
    if strategy not in _NUMBER_STRATEGIES:
        raise ValueError(
            f"There is no strategy {strategy}; choose from {', '.join(_NUMBER_STRATEGIES)}"
        )
    numeric_fill_values, categorical_fill_values = run_concurrently(
        rows.sparkSession,
        lambda: _NUMBER_STRATEGIES[strategy](rows, numeric),
        lambda: column_modes(rows, categorical),
    )
    return rows.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(numeric_fill_values.get(name)))
            for name in numeric
        }
        | {
            name: coalesce(name, lit(categorical_fill_values.get(name)))
            for name in categorical
        }
    )


def count_imputed(column_pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Count the values in each row that were null before imputation and are non-null after it."""
    return total(
        (before.isNull() & after.isNotNull()).cast("int")
        for before, after in column_pairs
    )


def admissions_imputation(
    spark: SparkSession, data_dir: str, *, strategy: str = "median"
) -> DataFrame:
    """Impute admissions, using ``strategy`` for numeric columns and the mode for categorical columns."""
    numeric = [
        "icu_hours",
        "expected_los_days",
        "actual_cost",
        "insurance_approved_cost",
    ]
    categorical = ["ward", "admission_source", "discharge_status", "drg_code"]
    admissions = read_table(spark, data_dir, "admissions").select(
        "admission_id", *numeric, *categorical
    )
    return impute(admissions, numeric, categorical, strategy)


def vitals_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each patient's heart rate, oxygen saturation and temperature across sensor gaps."""
    vitals = ("heart_rate", "spo2", "temperature")
    key_columns = ["event_id", "patient_id", "event_timestamp"]
    readings = read_readings(
        spark, data_dir, "patient_id", "timestamp", *vitals
    ).select(*key_columns, *vitals)
    filled = forward_fill(
        readings.dropna(subset=key_columns),
        ["patient_id"],
        ["event_timestamp", "event_id"],
        floor(unix_seconds("event_timestamp") / _FILL_BLOCK_SECONDS),
        {f"known_{name}": name for name in vitals},
    )
    return filled.select(
        *key_columns,
        *(col(f"known_{name}").alias(name) for name in vitals),
        count_imputed([(col(name), col(f"known_{name}")) for name in vitals]).alias(
            "filled_count"
        ),
    )
