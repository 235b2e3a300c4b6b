"""Denormalized views that join metrics from multiple tables at patient or hospital grain."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit

from carelake.analytics.emergency import read_visits
from carelake.analytics.noshows import is_no_show
from carelake.functions import stays
from carelake.functions.beds import beds_in_status, occupancy_pct
from carelake.functions.numeric import percent_of_non_null, percent_of_rows
from carelake.functions.temporal import (
    completed_years,
    in_period,
    text_date,
    text_in_period,
)
from carelake.operators.joins import align_summaries, join_summaries, union_all
from carelake.settings import AS_OF
from carelake.sources.tables import read_table


def _fill_missing_counts(df: DataFrame) -> DataFrame:
    return df.fillna(
        0, [name for name, data_type in df.dtypes if data_type == "bigint"]
    )


def _combine_hospital_summaries(*summaries: DataFrame) -> DataFrame:
    return _fill_missing_counts(
        align_summaries(summaries, "hospital_id").filter(col("hospital_id").isNotNull())
    )


def patient_360(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build one row per registered patient with admission, appointment, diagnosis, billing and lab metrics."""

    def aggregate_by_patient(table: str, *metrics: Column) -> DataFrame:
        return read_table(spark, data_dir, table).groupBy("patient_id").agg(*metrics)

    def count_distinct_and_flagged(
        table: str, value_col: str, flag_col: str, output_cols: list[str]
    ) -> DataFrame:
        # Aggregate in two stages, since two distinct counts would shuffle every row twice.
        records = read_table(spark, data_dir, table).filter(col(value_col).isNotNull())
        value_flags = records.groupBy("patient_id", value_col).agg(
            bool_or(flag_col).alias("flagged")
        )
        return (
            value_flags.groupBy("patient_id")
            .agg(count("*"), count_if("flagged"))
            .toDF("patient_id", *output_cols)
        )

    patients = read_table(spark, data_dir, "patients").select(
        "patient_id",
        "gender",
        "address_state",
        "insurance_plan_type",
        completed_years(text_date("dob"), as_of).alias("age"),
    )
    summaries = [
        aggregate_by_patient(
            "admissions",
            count("*").alias("total_admissions"),
            count_if("readmission_within_30d").alias("readmissions_30d"),
            avg(stays.length_of_stay_days()).alias("avg_los"),
            F.max(stays.admitted_at()).cast("date").alias("last_admission_date"),
        ),
        aggregate_by_patient(
            "appointments",
            count("*").alias("total_appointments"),
            count_if(is_no_show()).alias("no_show_count"),
        ),
        count_distinct_and_flagged(
            "diagnoses",
            "icd10_code",
            "chronic_flag",
            ["unique_diagnoses", "chronic_conditions"],
        ),
        aggregate_by_patient(
            "billing",
            F.sum("gross_amount").alias("total_gross_charges"),
            F.sum("patient_paid").alias("total_patient_payments"),
        ),
        count_distinct_and_flagged(
            "lab_results",
            "result_id",
            "critical_flag",
            ["total_lab_results", "critical_lab_count"],
        ),
    ]
    return _fill_missing_counts(join_summaries(patients, summaries, "patient_id"))


def daily_operations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the day's beds, admissions, discharges and ED visits per hospital, including those with no activity."""
    bed_metrics = (
        read_table(spark, data_dir, "bed_utilization")
        .groupBy("hospital_id")
        .agg(
            count("*").alias("total_beds"),
            beds_in_status("occupied_beds"),
            beds_in_status("available_beds"),
            occupancy_pct().alias("bed_occupancy_pct"),
        )
    )
    is_discharged_today = (
        text_in_period("discharge_date", as_of, as_of)
        & stays.discharged_at().isNotNull()
    )
    patient_flow = (
        read_table(spark, data_dir, "admissions")
        .groupBy("hospital_id")
        .agg(
            count_if(stays.admitted_in_period(as_of, as_of)).alias("admissions_today"),
            count_if(is_discharged_today).alias("discharges_today"),
        )
    )
    ed_metrics = (
        read_visits(spark, data_dir, "hospital_id", "wait_time_minutes")
        .filter(in_period("arrival_datetime", as_of, as_of))
        .groupBy("hospital_id")
        .agg(
            count("*").alias("ed_visits_today"),
            avg("wait_time_minutes").alias("avg_ed_wait_minutes_today"),
        )
    )
    ed_hospital_ids = (
        read_table(spark, data_dir, "emergency_visits").select("hospital_id").distinct()
    )
    view = _combine_hospital_summaries(
        bed_metrics, patient_flow, ed_metrics, ed_hospital_ids
    )
    return view.select(
        "hospital_id", lit(as_of).alias("report_date"), *view.columns[1:]
    )


def hospital_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 365
) -> DataFrame:
    """Compute quality, ED, charge and volume metrics per hospital over a lookback window (one year by default)."""
    start_date = as_of - timedelta(days=days)
    admissions, visits, billing, patients = (
        read_table(spark, data_dir, table)
        for table in ("admissions", "emergency_visits", "billing", "patients")
    )
    inpatient_metrics = (
        admissions.filter(stays.admitted_in_period(start_date))
        .groupBy("hospital_id")
        .agg(
            percent_of_non_null("readmission_within_30d").alias(
                "readmission_rate_30d_pct"
            ),
            percent_of_rows(stays.died()).alias("mortality_rate_pct"),
            avg(stays.length_of_stay_days()).alias("avg_los_days"),
            count("*").alias("total_admissions"),
        )
    )
    ed_metrics = (
        read_visits(
            spark, data_dir, "hospital_id", "wait_time_minutes", "left_without_seen"
        )
        .filter(in_period("arrival_datetime", start_date))
        .groupBy("hospital_id")
        .agg(
            avg("wait_time_minutes").alias("avg_ed_wait_minutes"),
            percent_of_non_null("left_without_seen").alias("lwbs_rate_pct"),
            count("*").alias("total_ed_visits"),
        )
    )
    avg_charges = (
        billing.filter(in_period("billing_date", start_date))
        .groupBy("hospital_id")
        .agg(avg("gross_amount").alias("avg_charge_per_service"))
    )
    patient_counts = patients.groupBy("hospital_id").agg(
        count("*").alias("total_patients")
    )
    hospital_ids = union_all(
        df.select("hospital_id") for df in (admissions, visits, billing)
    ).distinct()
    return _combine_hospital_summaries(
        inpatient_metrics, ed_metrics, avg_charges, patient_counts, hospital_ids
    ).select(
        "hospital_id",
        "readmission_rate_30d_pct",
        "mortality_rate_pct",
        "avg_los_days",
        "avg_ed_wait_minutes",
        "lwbs_rate_pct",
        "avg_charge_per_service",
        "total_admissions",
        "total_ed_visits",
        "total_patients",
    )
