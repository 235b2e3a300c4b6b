"""Daily admission volumes and a short-term forecast for bed and staff planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    month,
    row_number,
    sequence,
    weekday,
    when,
)

from carelake.functions import stays
from carelake.functions.numeric import clip
from carelake.operators.joins import align_summaries, union_all
from carelake.operators.moments import least_squares, compute_moments
from carelake.operators.reporting import weekday_dimension, rolling_mean
from carelake.session import run_concurrently
from carelake.sources.tables import read_table, store, write_table
from carelake.sources.workspace import output_folder, materialise

MIN_HISTORY_DAYS = 14

_PREDICTORS = ["t", "weekday", "month"]


def count_daily_admissions(admissions: DataFrame) -> DataFrame:
    """Count ``admissions`` per ``admission_day``. Days without admissions are omitted."""
    days = admissions.select(
        stays.admitted_at().cast("date").alias("admission_day")
    ).dropna()
    return days.groupBy("admission_day").agg(count("*").alias("admissions"))


def aggregate_weekday_demand(daily_df: DataFrame) -> DataFrame:
    """Return total and mean daily admissions for all seven weekdays. The mean excludes days without admissions."""
    demand = daily_df.groupBy(weekday("admission_day").alias("weekday_num")).agg(
        F.sum("admissions").alias("admissions"),
        avg("admissions").alias("avg_daily_admissions"),
    )
    return align_summaries(
        [weekday_dimension(daily_df.sparkSession), demand], "weekday_num"
    ).fillna(0, ["admissions"])


def forecast(daily_df: DataFrame, horizon_days: int) -> DataFrame:
    """Fit a linear regression on day index, weekday and month, and forecast ``horizon_days`` ahead.

    The input has one row per calendar day, so the unpartitioned windows stay small regardless of admission volume.
    """
    calendar_features = {
        "weekday": weekday("admission_day"),
        "month": month("admission_day"),
    }
    history = daily_df.withColumns(
        {
            "t": row_number().over(Window.orderBy("admission_day")) - 1,
            "rolling_7d": rolling_mean("admissions", "admission_day", periods=7),
            "is_forecast": lit(False),
        }
    )
    moments = compute_moments(
        history.withColumns(calendar_features), [*_PREDICTORS, "admissions"]
    )
    if moments.rows < MIN_HISTORY_DAYS:
        series = history
        predicted = lit(None).cast("double")
    else:
        day_offset = explode(sequence(lit(1), lit(horizon_days))).alias("ahead")
        future = (
            daily_df.agg(F.max("admission_day").alias("last_day"))
            .select("last_day", day_offset)
            .select(
                date_add("last_day", "ahead").alias("admission_day"),
                (moments.rows - 1 + col("ahead")).alias("t"),
                lit(True).alias("is_forecast"),
            )
        )
        trend = least_squares(moments, _PREDICTORS)
        series = union_all([history, future]).withColumns(calendar_features)
        predicted = when(col("is_forecast"), clip(trend, 0.0, None)).otherwise(trend)
    return series.select(
        "admission_day",
        "t",
        "admissions",
        "rolling_7d",
        predicted.alias("predicted"),
        "is_forecast",
    )


def admission_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily admissions with a rolling mean, a fitted trend and a forecast for the next ``horizon_days`` days.

    Writes ``admission_forecast`` and ``admissions_by_weekday`` as CSV.
    """
    output_path = output_folder(spark, output_dir)
    daily_df = materialise(
        count_daily_admissions(read_table(spark, data_dir, "admissions"))
    )
    forecast_df, _ = run_concurrently(
        spark,
        lambda: store(
            forecast(daily_df, horizon_days), f"{output_path}/admission_forecast", "csv"
        ),
        lambda: write_table(
            aggregate_weekday_demand(daily_df),
            f"{output_path}/admissions_by_weekday",
            "csv",
        ),
    )
    return forecast_df


def admissions_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission demand by weekday, from Monday (0) to Sunday (6)."""
    return aggregate_weekday_demand(
        count_daily_admissions(read_table(spark, data_dir, "admissions"))
    )
