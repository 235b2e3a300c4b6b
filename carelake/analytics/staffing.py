"""Staffing analytics: shift completion, utilization and staffing levels versus admissions by weekday."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, weekday

from carelake.functions import stays
from carelake.functions.numeric import zero_if_null, percent, ratio_or_value
from carelake.operators.joins import align_summaries
from carelake.operators.reporting import weekday_dimension
from carelake.sources.tables import deduplicate_feed, read_table, store
from carelake.sources.workspace import output_folder

COMPLETED = "Completed"
CALLED_OFF = "Called Off"

_HOURS_COLUMNS = ("scheduled_hours", "actual_hours", "overtime_hours")


def read_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff schedule, deduplicated to one row per shift."""
    shift_cols = (
        "hospital_id",
        "employee_type",
        "shift_type",
        "shift_date",
        "status",
        "patients_assigned",
    )
    return deduplicate_feed(
        read_table(spark, data_dir, "staff_schedule"),
        "staff_schedule",
        *shift_cols,
        *_HOURS_COLUMNS,
    )


def _shift_metrics() -> list[Column]:
    completed_count = count_if(col("status") == COMPLETED)
    return [
        count("*").alias("scheduled_shifts"),
        completed_count.alias("completed_shifts"),
        count_if(col("status") == CALLED_OFF).alias("called_off_shifts"),
        zero_if_null(F.sum("overtime_hours")).alias("overtime_hours"),
        avg("patients_assigned").alias("avg_patients"),
        (completed_count / count("*")).alias("completion_rate"),
    ]


def report_demand_and_supply(
    shifts: DataFrame, admissions: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Compute shift metrics and admissions per scheduled shift by weekday, and write them to CSV."""
    spark = shifts.sparkSession
    supply = shifts.groupBy(weekday("shift_date").alias("weekday_num")).agg(
        *_shift_metrics()
    )
    demand = admissions.groupBy(weekday(stays.admitted_at()).alias("weekday_num")).agg(
        count("*").alias("admissions")
    )
    by_weekday = align_summaries(
        [weekday_dimension(spark), supply, demand], "weekday_num"
    ).dropna(subset="weekday_num")
    by_weekday = by_weekday.fillna(
        0, [name for name in by_weekday.columns if name != "avg_patients"]
    )
    report = by_weekday.withColumn(
        "demand_ratio", ratio_or_value("admissions", "scheduled_shifts")
    )
    return store(
        report, f"{output_folder(spark, output_dir)}/staffing_by_weekday", "csv"
    )


def staffing_by_weekday(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report shift completion, overtime and admissions per scheduled shift by weekday."""
    return report_demand_and_supply(
        read_shifts(spark, data_dir),
        read_table(spark, data_dir, "admissions"),
        output_dir,
    )


def staffing_by_role(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute shift completion, overtime and utilization by employee type and shift type, and write them to CSV."""
    hour_totals = (
        zero_if_null(F.sum(name)).alias(name)
        for name in ("scheduled_hours", "actual_hours")
    )
    by_role = read_shifts(spark, data_dir).groupBy("employee_type", "shift_type")
    report = by_role.agg(*_shift_metrics(), *hour_totals).select(
        *(
            "employee_type",
            "shift_type",
            "scheduled_shifts",
            "completed_shifts",
            "called_off_shifts",
        ),
        "completion_rate",
        *_HOURS_COLUMNS,
        percent("actual_hours", "scheduled_hours").alias("utilization_pct"),
        F.sum("overtime_hours")
        .over(Window.partitionBy("employee_type"))
        .alias("role_overtime_hours"),
        "avg_patients",
    )
    return store(report, f"{output_folder(spark, output_dir)}/staffing_by_role", "csv")
