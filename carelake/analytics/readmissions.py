"""Readmission analytics: 30-day rates by hospital and patient cohort, trends and time to readmission."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from carelake.analytics.demographics import rate_by_demographics
from carelake.functions import stays
from carelake.functions.numeric import (
    bucket_inclusive,
    case_when,
    zero_if_null,
    percent_of_non_null,
    percent_of_rows,
)
from carelake.functions.temporal import (
    MICROS_PER_DAY,
    month_start,
    text_in_period,
    years_before,
)
from carelake.operators.intervals import count_subsequent_periods
from carelake.operators.reporting import lag_in_series, percent_of_total, top_rows
from carelake.settings import AS_OF
from carelake.sources.tables import read_table

BELOW_BENCHMARK_PCT = 12.0

# Inclusive upper bounds in microseconds. Labels count whole days, so "0-3 days" covers any gap under four days.
READMISSION_GAP_BUCKETS = {
    "0-3 days": 4 * MICROS_PER_DAY - 1,
    "4-7 days": 8 * MICROS_PER_DAY - 1,
    "8-14 days": 15 * MICROS_PER_DAY - 1,
    "15-21 days": 22 * MICROS_PER_DAY - 1,
    "22-30 days": 30 * MICROS_PER_DAY,
}


def readmission_by_hospital(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute 30- and 90-day readmission rates per hospital over two years, with national benchmark status."""
    rate = col("readmission_rate_pct")
    benchmark_status = case_when(
        [
            (rate > stays.READMISSION_BENCHMARK_PCT, "Above Benchmark"),
            (rate < BELOW_BENCHMARK_PCT, "Below Benchmark"),
        ],
        "At Benchmark",
    )
    return (
        read_table(spark, data_dir, "admissions")
        .filter(
            stays.admitted_in_period(years_before(as_of, 2)) & stays.was_discharged()
        )
        .groupBy("hospital_id")
        .agg(
            *stays.readmission_metrics(),
            percent_of_non_null("readmission_within_90d").alias(
                "readmission_rate_90d_pct"
            ),
        )
        .withColumn("benchmark_status", benchmark_status)
    )


def readmission_by_drg(
    spark: SparkSession, data_dir: str, *, min_stays: int = 100, top: int = 20
) -> DataFrame:
    """Return the diagnosis-related groups (DRGs) with the highest readmission rates among live discharges."""
    drg_metrics = (
        read_table(spark, data_dir, "admissions")
        .filter(stays.was_discharged_alive())
        .groupBy("drg_code", "drg_description")
        .agg(
            *stays.readmission_metrics(),
            avg(stays.length_of_stay_days()).alias("avg_los"),
            avg("actual_cost").alias("avg_cost"),
        )
        .filter(col("total_admissions") >= min_stays)
    )
    return top_rows(
        drg_metrics, top, "readmission_rate_pct", "drg_code", "drg_description"
    )


def readmission_by_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute readmission rates for registered patients by age group, gender and insurance plan."""
    rates = rate_by_demographics(
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "patients"),
        outcome=col("readmission_within_30d"),
        age_limits={"0-17": 18, "18-34": 35, "35-49": 50, "50-64": 65, "65-79": 80},
        oldest="80+",
        as_of=as_of,
    )
    return rates.withColumnsRenamed(
        {
            "events": "total_admissions",
            "outcomes": "readmissions",
            "rate_pct": "readmission_rate_pct",
        }
    )


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pairs of a live discharge and a readmission within 30 days, bucketed by the gap between them."""
    periods = read_table(spark, data_dir, "admissions").select(
        "patient_id",
        stays.admitted_at().alias("admitted"),
        when(stays.was_discharged_alive(), stays.discharged_at()).alias("discharged"),
    )
    pair_counts = count_subsequent_periods(
        periods, "patient_id", "admitted", "discharged", READMISSION_GAP_BUCKETS
    )
    return pair_counts.select(
        col("bucket").alias("days_bucket"),
        col("pairs").alias("readmissions"),
        percent_of_total("pairs").alias("pct_of_total"),
    )


def readmission_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by the number of distinct comorbidities per admission."""
    code = col("icd10_code")
    conditions = {
        "n_diabetes": code.startswith("E11"),
        "n_hypertension": code == "I10",
        "n_heart_failure": code.startswith("I50"),
        "n_ckd": code.startswith("N18"),
    }
    comorbidities = (
        read_table(spark, data_dir, "diagnoses")
        .filter(stays.is_comorbidity())
        .groupBy("admission_id")
        .agg(
            count_distinct(code).alias("codes"),
            *(bool_or(expr).alias(name) for name, expr in conditions.items()),
        )
    )
    bucket = bucket_inclusive(
        zero_if_null("codes"),
        {"No comorbidities": 0, "1-2 comorbidities": 2, "3-5 comorbidities": 5},
        "6+ comorbidities",
    )
    return (
        read_table(spark, data_dir, "admissions")
        .join(comorbidities, "admission_id", "left")
        .groupBy(bucket.alias("comorbidity_bucket"))
        .agg(
            *stays.readmission_metrics(),
            *(count_if(name).alias(name) for name in conditions),
        )
    )


def readmission_monthly_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly readmission rates over two years, with month-over-month change in percentage points."""
    mom_change = col("readmission_rate_pct") - lag_in_series(
        "readmission_rate_pct", "admission_month"
    )
    return (
        read_table(spark, data_dir, "admissions")
        .filter(stays.admitted_in_period(years_before(as_of, 2)))
        .groupBy(month_start(stays.admitted_at()).alias("admission_month"))
        .agg(*stays.readmission_metrics())
        .withColumn("month_over_month_change", mom_change)
    )


def clinical_quality_monthly(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly mortality rates and, for the last 12 months, readmission rates among live discharges."""
    is_at_risk = (
        text_in_period("admit_date", years_before(as_of, 1))
        & stays.was_discharged_alive()
    )
    is_readmitted = when(is_at_risk, col("readmission_within_30d"))
    return (
        read_table(spark, data_dir, "admissions")
        .filter(stays.admitted_at().isNotNull())
        .groupBy(month_start(stays.admitted_at()).alias("admission_month"))
        .agg(
            count("*").alias("total_admissions"),
            count_if(stays.died()).alias("deaths"),
            percent_of_rows(stays.died()).alias("mortality_rate_pct"),
            count_if(is_at_risk).alias("total_discharges"),
            count_if(is_readmitted).alias("readmissions"),
            percent_of_non_null(is_readmitted).alias("readmission_rate_pct"),
        )
    )
