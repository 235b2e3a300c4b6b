"""Appointment no-show analytics: rates by segment and financial impact."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
    year,
)

from carelake.analytics.demographics import rate_by_demographics
from carelake.functions.numeric import (
    bucket_exclusive,
    bucket_inclusive,
    percent_of_rows,
)
from carelake.functions.temporal import sunday_based_weekday, weekday_name
from carelake.operators.reporting import top_rows
from carelake.settings import AS_OF
from carelake.sources.tables import read_table

# Bucket upper bounds: time of day (exclusive), lead time in days (inclusive) and no-show percentage (exclusive).
TIME_SLOTS = {
    "Early Morning (before 9am)": "09:00",
    "Morning (9am-12pm)": "12:00",
    "Lunch (12pm-2pm)": "14:00",
    "Afternoon (2pm-5pm)": "17:00",
}
LEAD_TIME_BUCKETS = {"1-3 days": 3, "4-7 days": 7, "8-14 days": 14, "15-30 days": 30}
RISK_SEGMENTS = {
    "Low Risk (<20%)": 20,
    "Medium Risk (20-50%)": 50,
    "High Risk (50-75%)": 75,
}


def is_no_show() -> Column:
    return col("appointment_status") == "No-Show"


def _no_show_metrics() -> list[Column]:
    return [
        count("*").alias("total_appointments"),
        count_if(is_no_show()).alias("no_shows"),
        percent_of_rows(is_no_show()).alias("no_show_rate_pct"),
    ]


def noshow_by_specialty(
    spark: SparkSession, data_dir: str, *, min_appointments: int = 50
) -> DataFrame:
    """Compute no-show and cancellation rates by specialty, appointment type and visit type."""
    is_cancelled = col("appointment_status") == "Cancelled"
    return (
        read_table(spark, data_dir, "appointments")
        .groupBy("specialization", "appointment_type", "visit_type")
        .agg(
            *_no_show_metrics(),
            percent_of_rows(is_cancelled).alias("cancellation_rate_pct")
        )
        .filter(col("total_appointments") >= min_appointments)
    )


def noshow_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute no-show rates by weekday and time slot. A null appointment time defaults to the evening slot."""
    time_slot = coalesce(
        bucket_exclusive("appointment_time", TIME_SLOTS, None),
        lit("Evening (after 5pm)"),
    )
    rates = (
        read_table(spark, data_dir, "appointments")
        .groupBy(
            sunday_based_weekday("appointment_date").alias("dow_num"),
            time_slot.alias("time_slot"),
        )
        .agg(*_no_show_metrics())
    )
    return rates.select(
        "dow_num", weekday_name("dow_num").alias("day_of_week"), *rates.columns[1:]
    )


def noshow_by_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_appointments: int = 20,
    top: int = 30
) -> DataFrame:
    """Return the age, gender and insurance plan groups with the highest no-show rates."""
    group_cols = ["age_group", "gender", "insurance_plan_type"]
    rates = rate_by_demographics(
        read_table(spark, data_dir, "appointments"),
        read_table(spark, data_dir, "patients"),
        outcome=is_no_show(),
        age_limits={"Under 18": 18, "18-34": 35, "35-49": 50, "50-64": 65},
        oldest="65+",
        as_of=as_of,
    ).toDF(*group_cols, "total_appointments", "no_shows", "no_show_rate_pct")
    eligible_groups = rates.filter(col("total_appointments") >= min_appointments)
    return top_rows(eligible_groups, top, "no_show_rate_pct", *group_cols)


def noshow_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute no-show rates by booking lead time.

    Negative lead times (booked after the visit) fall in the "1-3 days" bucket, and null lead times in "30+ days".
    """
    lead_days = datediff("appointment_date", "created_at")
    bucket = coalesce(
        when(lead_days == 0, "Same day"),
        bucket_inclusive(lead_days, LEAD_TIME_BUCKETS, None),
        lit("30+ days"),
    )
    appointments = read_table(spark, data_dir, "appointments")
    return appointments.groupBy(bucket.alias("lead_time_bucket")).agg(
        *_no_show_metrics()
    )


def noshow_patient_segments(
    spark: SparkSession, data_dir: str, *, min_appointments: int = 3
) -> DataFrame:
    """Group patients into risk segments by no-show rate."""
    risk_segment = when(col("no_shows") == 0, "Never No-Show").otherwise(
        bucket_exclusive("no_show_rate_pct", RISK_SEGMENTS, "Very High Risk (75%+)")
    )
    return (
        read_table(spark, data_dir, "appointments")
        .groupBy("patient_id")
        .agg(*_no_show_metrics())
        .filter(col("total_appointments") >= min_appointments)
        .groupBy(risk_segment.alias("risk_segment"))
        .agg(
            count("*").alias("patient_count"),
            avg("total_appointments").alias("avg_appointments"),
            avg("no_shows").alias("avg_no_shows"),
            avg("no_show_rate_pct").alias("avg_no_show_rate"),
        )
    )


def noshow_financial_impact(
    spark: SparkSession, data_dir: str, *, revenue_per_slot: float = 185.0
) -> DataFrame:
    """Estimate the copays and revenue lost to no-shows per year."""
    no_show_count = count_if(is_no_show())
    return (
        read_table(spark, data_dir, "appointments")
        .groupBy(year("appointment_date").alias("appointment_year"))
        .agg(
            no_show_count.alias("no_show_count"),
            (no_show_count * avg("copay_amount")).alias("estimated_copay_lost"),
            (no_show_count * revenue_per_slot).alias("estimated_revenue_impact"),
        )
    )
