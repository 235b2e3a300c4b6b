"""Emergency department (ED) volume, wait times and outcomes, computed from deduplicated visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    hour,
    month,
    year,
)

from carelake.functions.numeric import percent_of_non_null
from carelake.functions.stays import emergency_visit_minutes
from carelake.functions.temporal import sunday_based_weekday, weekday_name
from carelake.operators.reporting import percent_of_total
from carelake.sources.tables import deduplicate_feed, read_table

# Triage levels range from 1 (most severe) to 5.
HIGH_ACUITY_LEVEL = 2

_WAIT_COLUMNS = ("wait_time_minutes", "door_to_doc_minutes")


def read_visits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated ED visits with the arrival time and the requested columns."""
    visits = read_table(spark, data_dir, "emergency_visits")
    return deduplicate_feed(visits, "emergency_visits", "arrival_datetime", *columns)


def _avg_wait_metrics() -> list[Column]:
    return [
        avg("wait_time_minutes").alias("avg_wait_minutes"),
        avg("door_to_doc_minutes").alias("avg_door_to_doc_minutes"),
    ]


def ed_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ED volume, waits, admissions, left-without-being-seen visits and 72-hour returns per hospital."""
    outcome_cols = ("admitted_flag", "left_without_seen", "return_within_72h")
    return (
        read_visits(
            spark,
            data_dir,
            "hospital_id",
            "discharge_datetime",
            *_WAIT_COLUMNS,
            *outcome_cols,
        )
        .groupBy(
            "hospital_id",
            year("arrival_datetime").alias("arrival_year"),
            month("arrival_datetime").alias("arrival_month"),
        )
        .agg(
            count("*").alias("total_ed_visits"),
            *_avg_wait_metrics(),
            avg(emergency_visit_minutes()).alias("avg_total_ed_minutes"),
            count_if("admitted_flag").alias("admitted_count"),
            count_if("left_without_seen").alias("lwbs_count"),
            count_if("return_within_72h").alias("return_72h_count"),
            percent_of_non_null("admitted_flag").alias("admission_rate_pct"),
            percent_of_non_null("left_without_seen").alias("lwbs_rate_pct"),
        )
    )


def ed_hourly_demand(
    spark: SparkSession, data_dir: str, *, peak_hours: int = 3
) -> DataFrame:
    """Return ED demand by weekday and hour, flagging the hours of the day with the most visits across the week."""
    hourly_demand = (
        read_visits(
            spark,
            data_dir,
            "discharge_datetime",
            "triage_level",
            "left_without_seen",
            "wait_time_minutes",
        )
        .withColumns(
            {
                "dow_num": sunday_based_weekday("arrival_datetime"),
                "hour_of_day": hour("arrival_datetime"),
            }
        )
        .groupBy("dow_num", "hour_of_day")
        .agg(
            weekday_name("dow_num", "EEE").alias("day_of_week"),
            count("*").alias("visit_count"),
            count_if(col("triage_level") <= HIGH_ACUITY_LEVEL).alias(
                "high_acuity_count"
            ),
            count_if("left_without_seen").alias("lwbs_count"),
            avg("wait_time_minutes").alias("avg_wait_minutes"),
            avg(emergency_visit_minutes()).alias("avg_ed_minutes"),
        )
    )
    # These windows are cheap: the input has at most one row for each of the 168 hours in a week.
    rank_window = Window.orderBy(desc("hour_visits"), "hour_of_day")
    return (
        hourly_demand.withColumn(
            "hour_visits", F.sum("visit_count").over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("peak_hour", dense_rank().over(rank_window) <= peak_hours)
        .drop("hour_visits")
    )


def ed_triage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly distribution of triage levels, with wait times and admission rates."""
    triage_cols = ["triage_level", "triage_level_desc"]
    triage_stats = (
        read_visits(spark, data_dir, *triage_cols, *_WAIT_COLUMNS, "admitted_flag")
        .groupBy(year("arrival_datetime").alias("arrival_year"), *triage_cols)
        .agg(
            count("*").alias("visit_count"),
            *_avg_wait_metrics(),
            percent_of_non_null("admitted_flag").alias("admission_rate_pct"),
        )
    )
    return triage_stats.select(
        "arrival_year",
        *triage_cols,
        "visit_count",
        percent_of_total("visit_count", "arrival_year").alias("pct_of_visits"),
        "avg_wait_minutes",
        "avg_door_to_doc_minutes",
        "admission_rate_pct",
    )


def ed_disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ED visits by disposition, with average wait times and visit duration."""
    return (
        read_visits(
            spark, data_dir, "disposition", "discharge_datetime", *_WAIT_COLUMNS
        )
        .groupBy("disposition")
        .agg(
            count("*").alias("visit_count"),
            *_avg_wait_metrics(),
            avg(emergency_visit_minutes()).alias("avg_ed_minutes"),
        )
        .withColumn("share_pct", percent_of_total("visit_count"))
    )
