"""Disease trends: prevalence, growth, burden, comorbidity, geography and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    month,
    rank,
    try_divide,
    when,
    year,
)

from carelake.analytics.demographics import age_band
from carelake.functions import stays
from carelake.functions.numeric import percent, percent_of_rows, recode
from carelake.functions.temporal import (
    month_name,
    text_date,
    text_in_period,
    week_start,
)
from carelake.operators.cooccurrence import top_pairs
from carelake.operators.reporting import (
    lag_in_series,
    percent_change,
    percent_of_total,
    top_rows,
)
from carelake.settings import AS_OF
from carelake.sources.tables import deduplicate_feed, read_table

SEVERITY_POINTS = {"Mild": 1, "Moderate": 2, "Severe": 3, "Critical": 4}

# Diseases tracked by the state hotspot and seasonality reports. Names must match disease_name exactly.
MAJOR_CHRONIC_DISEASES = (
    "Essential Hypertension",
    "Type 2 Diabetes Mellitus",
    "Heart Failure, Unspecified",
    "COPD with Exacerbation",
)
SEASONAL_DISEASES = (
    "Pneumonia",
    "COVID-19",
    "Severe Persistent Asthma",
    "COPD with Exacerbation",
    "Major Depressive Disorder",
)

# Conditions tracked by the population health reports, by DRG code.
DRG_CONDITIONS = {
    "871": "Sepsis",
    "291": "Heart failure",
    "194": "Pneumonia",
    "470": "Joint replacement",
    "392": "GI disorders",
    "683": "Renal failure",
}


def _with_diagnosis_date(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.withColumn("diagnosed_on", text_date("diagnosis_date")).filter(
        col("diagnosed_on").isNotNull()
    )


def _filter_by_year_range(
    diagnoses: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    filtered = diagnoses.filter(
        text_in_period(
            "diagnosis_date", date(first_year, 1, 1), date(last_year, 12, 31)
        )
    )
    return _with_diagnosis_date(filtered).withColumn(
        "diagnosis_year", year("diagnosed_on")
    )


def _read_primary_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diagnoses").filter(
        col("diagnosis_type") == "Primary"
    )


def _read_chronic_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diagnoses").filter("chronic_flag")


def disease_prevalence_by_year(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, years: int = 6
) -> DataFrame:
    """Return the yearly prevalence of each primary diagnosis as a percentage of all patients."""
    population = read_table(spark, data_dir, "patients").agg(count("*")).scalar()
    group_cols = ["diagnosis_year", "disease_category", "disease_name"]
    diagnoses = _filter_by_year_range(
        _read_primary_diagnoses(spark, data_dir), as_of.year - years + 1, as_of.year
    )
    return (
        deduplicate_feed(diagnoses, "diagnoses", *group_cols, "patient_id")
        .groupBy(*group_cols)
        .agg(
            count_distinct("patient_id").alias("unique_patients"),
            count("*").alias("total_diagnoses"),
        )
        .withColumn("prevalence_rate_pct", percent("unique_patients", population))
    )


def disease_fastest_growing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, top: int = 10
) -> DataFrame:
    """Return the top diseases by patient count growth in the reporting year, with counts for the two prior years."""
    first_year, middle_year, last_year = years = range(as_of.year - 2, as_of.year + 1)
    growth = (
        _filter_by_year_range(
            _read_primary_diagnoses(spark, data_dir), first_year, last_year
        )
        .groupBy("disease_name", "diagnosis_year")
        .agg(count_distinct("patient_id").alias("patients"))
        .groupBy("disease_name")
        .agg(
            *(
                F.max(when(col("diagnosis_year") == y, col("patients"))).alias(
                    f"cnt_{y}"
                )
                for y in years
            )
        )
        .dropna(subset=[f"cnt_{first_year}", f"cnt_{last_year}"])
        .withColumns(
            {
                f"growth_{middle_year}_pct": percent_change(
                    f"cnt_{first_year}", f"cnt_{middle_year}"
                ),
                f"growth_{last_year}_pct": percent_change(
                    f"cnt_{middle_year}", f"cnt_{last_year}"
                ),
                "growth_total_pct": percent_change(
                    f"cnt_{first_year}", f"cnt_{last_year}"
                ),
            }
        )
    )
    return top_rows(growth, top, f"growth_{last_year}_pct", "disease_name")


def disease_burden_by_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_patients: int = 10,
    top: int = 50,
) -> DataFrame:
    """Return the top combinations of demographic group and chronic disease by patient count, with average severity."""
    severity_points = recode("severity", SEVERITY_POINTS)
    per_patient = (
        deduplicate_feed(
            _read_chronic_diagnoses(spark, data_dir),
            "diagnoses",
            "patient_id",
            "disease_name",
            "severity",
        )
        .groupBy("patient_id", "disease_name")
        .agg(
            F.sum(severity_points).alias("points"),
            count(severity_points).alias("graded"),
        )
    )
    age_group = age_band({"Under 35": 35, "35-49": 50, "50-64": 65}, "65+", as_of)
    group_cols = ["ethnicity", "gender", "age_group", "disease_name"]
    burden = (
        per_patient.join(
            read_table(spark, data_dir, "patients").withColumn("age_group", age_group),
            "patient_id",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("affected_patients"),
            try_divide(F.sum("points"), F.sum("graded")).alias("avg_severity_score"),
        )
        .filter(col("affected_patients") >= min_patients)
    )
    return top_rows(burden, top, "affected_patients", *group_cols)


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the pairs of active chronic diseases that most often co-occur in the same patient."""
    active = _read_chronic_diagnoses(spark, data_dir).filter(
        col("status").isin("Active", "Chronic")
    )
    pairs = top_pairs(active, "patient_id", "disease_name", top).toDF(
        "disease_1", "disease_2", "co_occurrence_count"
    )
    # Ranks within the top N equal global ranks, because every pair with a higher count is also in the top N.
    return pairs.withColumn(
        "rank_by_frequency", rank().over(Window.orderBy(desc("co_occurrence_count")))
    )


def disease_state_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of each major chronic disease by state, among patients with at least one of them."""
    per_patient = (
        _read_chronic_diagnoses(spark, data_dir)
        .filter(col("disease_name").isin(*MAJOR_CHRONIC_DISEASES))
        .groupBy("patient_id")
        .agg(
            *(
                bool_or(col("disease_name") == name).alias(name)
                for name in MAJOR_CHRONIC_DISEASES
            )
        )
    )
    return (
        per_patient.join(read_table(spark, data_dir, "patients"), "patient_id")
        .groupBy("address_state")
        .agg(
            count("*").alias("affected"),
            *(count_if(name).alias(name) for name in MAJOR_CHRONIC_DISEASES),
        )
        .unpivot(
            ["address_state", "affected"],
            list(MAJOR_CHRONIC_DISEASES),
            "disease_name",
            "patient_count",
        )
        .filter(col("patient_count") > 0)
        .withColumn("state_prevalence_pct", percent("patient_count", "affected"))
        .drop("affected")
    )


def disease_seasonality(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the monthly distribution of diagnoses for each seasonal disease in the reporting year."""
    seasonal = read_table(spark, data_dir, "diagnoses").filter(
        col("disease_name").isin(*SEASONAL_DISEASES)
    )
    return (
        deduplicate_feed(
            _filter_by_year_range(seasonal, as_of.year, as_of.year),
            "diagnoses",
            "disease_name",
            "diagnosed_on",
        )
        .withColumn("month_number", month("diagnosed_on"))
        .groupBy("disease_name", "month_number")
        .agg(
            month_name("month_number").alias("month_name"),
            count("*").alias("diagnoses_count"),
        )
        .withColumn(
            "pct_of_annual", percent_of_total("diagnoses_count", "disease_name")
        )
    )


def disease_weekly_surveillance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly new cases, change since the previous week with cases, and critical case rate per disease."""
    disease_cols = ["disease_name", "disease_category"]
    weekly = _with_diagnosis_date(read_table(spark, data_dir, "diagnoses")).withColumn(
        "week_start", week_start("diagnosed_on")
    )
    cases = (
        deduplicate_feed(weekly, "diagnoses", *disease_cols, "week_start", "severity")
        .groupBy(*disease_cols, "week_start")
        .agg(
            count("*").alias("new_cases"),
            percent_of_rows(col("severity") == "Critical").alias("critical_rate_pct"),
        )
    )
    change = col("new_cases") - lag_in_series("new_cases", "week_start", *disease_cols)
    return cases.select(
        *disease_cols,
        "week_start",
        "new_cases",
        change.alias("wow_change"),
        "critical_rate_pct",
    )


def disease_reach_approx(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.0125
) -> DataFrame:
    """Estimate distinct patients per disease category, by year and across all years (rows with a null year).

    Shuffles fixed-size HyperLogLog++ sketches instead of patient IDs. ``relative_error`` is their standard error.
    """
    return (
        _with_diagnosis_date(read_table(spark, data_dir, "diagnoses"))
        .withColumn("diagnosis_year", year("diagnosed_on"))
        .groupingSets(
            [["disease_category", "diagnosis_year"], ["disease_category"]],
            "disease_category",
            "diagnosis_year",
        )
        .agg(
            count("*").alias("diagnosis_rows"),
            approx_count_distinct("patient_id", relative_error).alias(
                "approx_patients"
            ),
        )
    )


def _aggregate_condition_outcomes(
    admissions: DataFrame, *period_cols: Column
) -> DataFrame:
    return admissions.groupBy(
        recode("drg_code", DRG_CONDITIONS, "Other").alias("condition_name"),
        *period_cols,
    ).agg(
        count("*").alias("cases"),
        percent_of_rows(stays.died()).alias("critical_rate_pct"),
        avg(stays.length_of_stay_days()).alias("avg_los"),
    )


def population_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly admissions, mortality rate and length of stay by condition. Undated stays have a null week."""
    week = week_start(stays.admitted_at()).alias("week_start")
    return _aggregate_condition_outcomes(
        read_table(spark, data_dir, "admissions"), week
    )


def population_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case count, share of cases, mortality rate and length of stay by condition across all stays."""
    outcomes = _aggregate_condition_outcomes(read_table(spark, data_dir, "admissions"))
    return outcomes.withColumn("share_pct", percent_of_total("cases"))
