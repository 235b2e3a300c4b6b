"""Final reporting steps: percent of total, period-over-period change and top-N rows.

These windows are intended for rows that are already aggregated to a calendar period or a short code list,
so the row count doesn't grow with the fact tables. For windows over fact tables see ``operators.ordered``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc_nulls_last, lag

from carelake.functions.numeric import ColumnOrName, column, percent


def percent_of_total(value_col: str, *partition_cols: str) -> Column:
    """Return a row's value as a percentage of the total over all rows, or over those with the same ``partition_cols``."""
    return percent(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )


def lag_in_series(
    value_col: str, period_col: str, *partition_cols: str, periods: int = 1
) -> Column:
    """Return the value ``periods`` rows earlier in the series. Periods without a row are skipped."""
    return lag(value_col, periods).over(
        Window.partitionBy(*partition_cols).orderBy(period_col)
    )


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    return percent(column(new) - column(old), old)


def rolling_mean(
    value_col: str, period_col: str, *partition_cols: str, periods: int
) -> Column:
    """Return the mean over the current row and up to ``periods - 1`` preceding rows."""
    return avg(value_col).over(
        Window.partitionBy(*partition_cols)
        .orderBy(period_col)
        .rowsBetween(1 - periods, 0)
    )


def top_rows(df: DataFrame, n: int, order_col: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``n`` rows by ``order_col`` descending, then ``tiebreakers`` ascending, with nulls last."""
    return df.orderBy(
        desc_nulls_last(order_col), *map(asc_nulls_last, tiebreakers)
    ).limit(n)


def weekday_dimension(spark: SparkSession) -> DataFrame:
    """Return ``weekday_num`` 0 (Monday) to 6, for reports that include days with no activity."""
    return spark.range(7, numPartitions=1).select(
        col("id").cast("int").alias("weekday_num")
    )
