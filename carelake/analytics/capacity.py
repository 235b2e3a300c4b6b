"""Capacity reports: bed occupancy and turnover, ward census and lab turnaround times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    percentile_approx,
    when,
)

from carelake.functions import stays
from carelake.functions.beds import (
    STATUS_COLUMNS,
    beds_in_status,
    cleaning_minutes,
    hours_occupied,
    occupancy_pct,
)
from carelake.functions.numeric import percent_of_rows
from carelake.functions.temporal import minutes_between, text_time
from carelake.operators.joins import align_summaries
from carelake.operators.quantiles import percentiles, unpivot_columns
from carelake.sources.tables import read_table


def bed_occupancy_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed status counts and occupancy by hospital, ward and bed type."""
    return (
        read_table(spark, data_dir, "bed_utilization")
        .groupBy("hospital_id", "ward", "bed_type")
        .agg(
            count("*").alias("total_managed_beds"),
            *map(beds_in_status, STATUS_COLUMNS),
            occupancy_pct().alias("occupancy_rate_pct"),
        )
    )


def bed_occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed occupancy by ward and occupancy start hour."""
    return (
        read_table(spark, data_dir, "bed_utilization")
        .filter(col("occupancy_start").isNotNull())
        .groupBy("ward", hour("occupancy_start").alias("hour_of_day"))
        .agg(
            count("*").alias("observations"), occupancy_pct().alias("avg_occupancy_pct")
        )
    )


def bed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning time and occupancy duration statistics by hospital and ward. Percentiles are exact."""
    group_cols = ["hospital_id", "ward"]
    turnovers = (
        read_table(spark, data_dir, "bed_utilization")
        .filter(col("cleaning_start").isNotNull() & col("cleaning_end").isNotNull())
        .select(
            *group_cols,
            cleaning_minutes().alias("cleaning"),
            hours_occupied().alias("use"),
        )
    )
    summary_stats = turnovers.groupBy(*group_cols).agg(
        count("*").alias("turnover_events"),
        avg("cleaning").alias("avg_cleaning_minutes"),
        F.max("cleaning").alias("max_cleaning_minutes"),
        avg("use").alias("avg_hours_occupied"),
    )
    durations = unpivot_columns(turnovers, ["cleaning", "use"], keep=group_cols)
    is_cleaning = col("column_name") == "cleaning"
    quantiles = percentiles(
        durations, [*group_cols, "column_name"], "value", {"median": 0.5, "p90": 0.9}
    ).select(
        *group_cols,
        when(is_cleaning, col("median")).alias("median_cleaning_minutes"),
        when(is_cleaning, col("p90")).alias("p90_cleaning_minutes"),
        when(~is_cleaning, col("median")).alias("median_hours_occupied"),
    )
    return align_summaries([summary_stats, quantiles], *group_cols).select(
        *group_cols,
        "turnover_events",
        "avg_cleaning_minutes",
        "median_cleaning_minutes",
        "p90_cleaning_minutes",
        "max_cleaning_minutes",
        "avg_hours_occupied",
        "median_hours_occupied",
    )


def ward_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current inpatients, emergency admissions, readmissions, mortality and length of stay by ward."""
    return (
        read_table(spark, data_dir, "admissions")
        .groupBy("ward")
        .agg(
            *stays.readmission_metrics(),
            count_if(col("discharge_status") == stays.STILL_ADMITTED).alias(
                "still_admitted"
            ),
            count_if(col("admission_type") == "Emergency").alias("emergency_admits"),
            percent_of_rows(stays.died()).alias("mortality_rate_pct"),
            avg(stays.length_of_stay_days()).alias("avg_los"),
        )
    )


def lab_turnaround_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and 90th percentile of lab turnaround minutes by hospital and test panel.

    Uses small, single-pass quantile sketches because the dashboard refreshes hourly. Each estimate is an observed
    value whose rank is within ``rank_error`` (a fraction of the group's row count) of the exact percentile's rank.
    """
    minutes = minutes_between(
        text_time("collection_datetime"), text_time("resulted_datetime")
    )
    estimates = percentile_approx("minutes", [0.5, 0.9], round(1 / rank_error))
    return (
        read_table(spark, data_dir, "lab_results")
        .withColumn("minutes", minutes)
        .groupBy("hospital_id", "test_panel")
        .agg(
            count("minutes").alias("results"),
            estimates[0].alias("p50_minutes"),
            estimates[1].alias("p90_minutes"),
        )
        .filter(col("results") > 0)
    )
