"""Feature tables for the models. Every fact table is aggregated to the model's grain before it is joined."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    pmod,
    stddev_samp,
    struct,
    substring,
    when,
)

from carelake.functions import stays, vitals
from carelake.functions.keys import prepend_key_hash
from carelake.functions.money import is_claim_denied
from carelake.functions.numeric import (
    any_of,
    clip,
    is_true,
    zero_if_null,
    ratio_or_value,
)
from carelake.functions.temporal import days_since, text_date, text_time, years_since
from carelake.operators.joins import join_summaries, lookup_join, salted_join
from carelake.operators.ordered import with_rank
from carelake.prep.labs import column_for, lab_value_for
from carelake.settings import AS_OF
from carelake.sources.monitors import VITAL_SIGNS, read_readings
from carelake.sources.tables import has_table, read_table

# ICD-10 code prefixes for each chronic condition.
CONDITION_CODES = {
    "diabetes": ("E10", "E11"),
    "hypertension": ("I10",),
    "heart_failure": ("I50",),
    "ckd": ("N18",),
    "copd": ("J44",),
    "depression": ("F32", "F33"),
}
TARGET_DISEASES = ("diabetes", "hypertension", "heart_failure", "ckd")

# Lab tests whose latest values are used as stay-level and patient-level features.
STAY_LAB_TESTS = (
    "HbA1c",
    "Creatinine",
    "BUN",
    "Sodium",
    "Potassium",
    "Hemoglobin",
    "WBC",
    "BNP",
    "Troponin I",
)
PATIENT_LAB_TESTS = (
    "HbA1c",
    "Glucose",
    "Creatinine",
    "BUN",
    "Potassium",
    "Sodium",
    "Hemoglobin",
    "WBC",
    "BNP",
    "LDL Cholesterol",
    "HDL Cholesterol",
    "Total Cholesterol",
    "TSH",
    "Troponin I",
)

DEMOGRAPHIC_COLUMNS = (
    "gender",
    "ethnicity",
    "marital_status",
    "insurance_plan_type",
    "annual_income_band",
)
STAY_NUMERIC_FEATURES = ("icu_hours", "surgery_performed", "actual_cost")
STAY_CATEGORICAL_FEATURES = ("admission_type", "admission_source", "ward", "drg_code")

# A patient with no contact for more than this many days is considered churned.
CHURN_DAYS = 365

LATE_CLAIM_DAYS = 90

FRAUD_SIGNALS = (
    "claim_approval_ratio",
    "claim_vs_plan_avg",
    "pt_responsibility_pct",
    "provider_denial_rate",
    "patient_claim_frequency",
    "is_round_amount",
    "just_under_threshold",
    "days_to_submit",
    "late_submission",
)


def _has_condition(condition: str) -> Column:
    return bool_or(
        any_of(
            col("icd10_code").startswith(prefix)
            for prefix in CONDITION_CODES[condition]
        )
    )


def _fill_null_counts_and_flags(
    features: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Fill null counts with 0 and null flags with false."""
    return features.fillna(0, list(columns)).fillna(False, list(columns))


def select_demographics(
    patients: DataFrame, as_of: date, *extra_columns: Column
) -> DataFrame:
    return patients.select(
        "patient_id",
        years_since(text_date("dob"), as_of).alias("age"),
        *DEMOGRAPHIC_COLUMNS,
        *extra_columns,
    )


def with_category_index(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add each category's zero-based index among the column's distinct values, sorted ascending with nulls last."""
    categories = df.select(input_col).dropna().distinct()
    ranked = with_rank(
        categories, [], [input_col], block=substring(input_col, 1, 4), name=output_col
    )
    index_lookup = ranked.withColumn(output_col, (col(output_col) - 1).cast("int"))
    null_index = categories.agg(count("*").cast("int")).scalar()
    return lookup_join(df, index_lookup, input_col).withColumn(
        output_col, coalesce(output_col, null_index)
    )


def summarise_labs(
    labs: DataFrame, key: str, tests: Sequence[str], is_abnormal: Column
) -> list[DataFrame]:
    """Return two aggregates per key: ``abnormal_lab_count`` over distinct results, and each test's latest value.

    Results with a missing or unparseable collection time sort as oldest. Ties are broken by the highest value.
    """
    labs = labs.filter(col(key).isNotNull())
    abnormal_counts = (
        labs.filter(is_abnormal)
        .groupBy(key)
        .agg(count_distinct("result_id").alias("abnormal_lab_count"))
    )
    latest_values = (
        labs.filter(col("test_name").isin(*tests) & col("result_numeric").isNotNull())
        .groupBy(prepend_key_hash(key, "test_name"))
        .agg(
            F.max(struct(text_time("collection_datetime"), "result_numeric")).alias(
                "last"
            )
        )
        .select(key, "test_name", "last.result_numeric")
        .groupBy(key)
        .agg(
            *(
                F.max(lab_value_for(test)).alias(f"lab_{column_for(test)}")
                for test in tests
            )
        )
    )
    return [abnormal_counts, latest_values]


def stay_features(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return ``readmission_features`` plus raw stay columns and patient demographics.

    Also adds the prescription count per stay if ``data_dir`` contains a prescriptions table.
    """
    completed_stays = read_table(spark, data_dir, "admissions").filter(
        stays.not_still_admitted()
    )
    demographics = select_demographics(read_table(spark, data_dir, "patients"), as_of)
    base_features = salted_join(completed_stays, demographics, "patient_id").select(
        "admission_id",
        "age",
        clip(zero_if_null(stays.length_of_stay_days()), 0, 365)
        .cast("int")
        .alias("length_of_stay"),
        *DEMOGRAPHIC_COLUMNS,
        *STAY_NUMERIC_FEATURES,
        *STAY_CATEGORICAL_FEATURES,
        "discharge_status",
        "readmission_within_30d",
    )
    conditions = (
        read_table(spark, data_dir, "diagnoses")
        .groupBy("admission_id")
        .agg(
            count_distinct(when(stays.is_comorbidity(), col("diagnosis_id"))).alias(
                "comorbidity_count"
            ),
            *(_has_condition(name).alias(f"has_{name}") for name in CONDITION_CODES),
        )
    )
    labs = read_table(spark, data_dir, "lab_results")
    lab_summaries = summarise_labs(
        labs, "admission_id", STAY_LAB_TESTS, col("abnormal_flag") != "Normal"
    )
    joined = join_summaries(base_features, [conditions, *lab_summaries], "admission_id")
    features = _fill_null_counts_and_flags(
        joined, [*conditions.columns, "abnormal_lab_count"]
    )
    if has_table(spark, data_dir, "prescriptions"):
        prescriptions_by_stay = read_table(spark, data_dir, "prescriptions").groupBy(
            "admission_id"
        )
        counts = prescriptions_by_stay.agg(
            count_distinct("prescription_id").alias("prescription_count")
        )
        features = _fill_null_counts_and_flags(
            features.join(counts, "admission_id", "left"), ["prescription_count"]
        )
    return features.withColumn("readmitted_30d", col("readmission_within_30d")).drop(
        "readmission_within_30d"
    )


def readmission_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per completed stay with age, length of stay, comorbidities, latest labs and readmission label."""
    model_only_columns = (
        *DEMOGRAPHIC_COLUMNS,
        *STAY_NUMERIC_FEATURES,
        *STAY_CATEGORICAL_FEATURES,
        "discharge_status",
        "prescription_count",
    )
    return stay_features(spark, data_dir, as_of).drop(*model_only_columns)


def engagement_features(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return ``churn_features`` plus patient demographics."""

    def status_rate(status: str) -> Column:
        return count_if(col("appointment_status") == status) / count("*")

    living_patients = read_table(spark, data_dir, "patients").filter(
        ~col("deceased_flag")
    )
    demographics = select_demographics(
        living_patients,
        as_of,
        years_since(text_date("registration_date"), as_of).alias("years_registered"),
    )
    appointment_stats = (
        read_table(spark, data_dir, "appointments")
        .groupBy("patient_id")
        .agg(
            count("*").alias("total_appointments"),
            status_rate("No-Show").alias("no_show_rate"),
            status_rate("Cancelled").alias("cancel_rate"),
            status_rate("Completed").alias("completion_rate"),
            avg("wait_time_minutes").alias("avg_wait_minutes"),
            F.max("appointment_date").alias("last_visit"),
        )
    )
    admission_stats = (
        read_table(spark, data_dir, "admissions")
        .groupBy("patient_id")
        .agg(
            count("*").alias("total_admissions"),
            count_if("readmission_within_30d").alias("readmit_30d"),
            F.max(stays.admitted_at()).cast("date").alias("last_stay"),
        )
    )
    joined = join_summaries(
        demographics, [appointment_stats, admission_stats], "patient_id"
    )
    return (
        _fill_null_counts_and_flags(
            joined, ["total_appointments", "total_admissions", "readmit_30d"]
        )
        .withColumn(
            "days_since_last_contact",
            days_since(greatest("last_visit", "last_stay"), as_of),
        )
        .withColumn("churned", is_true(col("days_since_last_contact") > CHURN_DAYS))
        .drop("last_visit", "last_stay")
    )


def churn_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each living patient's appointment and stay history and churn label (no contact for over a year)."""
    return engagement_features(spark, data_dir, as_of).drop(*DEMOGRAPHIC_COLUMNS)


def icu_mortality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per monitored patient with vital sign statistics, warning flags and the mortality label."""
    vital_aggs = [
        agg_fn(vital).cast("double").alias(f"{vital}_{name}")
        for vital in VITAL_SIGNS
        for name, agg_fn in {
            "mean": avg,
            "min": F.min,
            "max": F.max,
            "std": stddev_samp,
        }.items()
    ]
    vital_stats = (
        read_readings(
            spark,
            data_dir,
            "patient_id",
            *VITAL_SIGNS,
            "alarm_triggered",
            "on_ventilator",
        )
        .filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            *vital_aggs,
            count("heart_rate").alias("n_readings"),
            count_if("alarm_triggered").alias("alarm_count"),
            count_if(vitals.is_critical()).alias("critical_count"),
            ratio_or_value(count_if("alarm_triggered"), count("heart_rate")).alias(
                "alarm_rate"
            ),
            ratio_or_value(avg("heart_rate"), avg("blood_pressure_sys")).alias(
                "shock_index"
            ),
            bool_or("on_ventilator").alias("on_vent_flag"),
            (F.min("spo2") < 88).alias("hypoxia"),
            (F.max("heart_rate") > 120).alias("tachycardia"),
            (F.max("temperature") > 39).alias("fever"),
        )
    )
    deaths = (
        read_table(spark, data_dir, "admissions")
        .filter(stays.died())
        .select("patient_id")
        .distinct()
    )
    return vital_stats.join(
        deaths.withColumn("mortality", lit(True)), "patient_id", "left"
    ).fillna(False)


def patient_features(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return ``disease_risk_features`` plus patient demographics."""
    demographics = select_demographics(read_table(spark, data_dir, "patients"), as_of)
    admission_stats = (
        read_table(spark, data_dir, "admissions")
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_admissions"),
            avg(zero_if_null(stays.length_of_stay_days())).alias("avg_los"),
        )
    )
    labs = read_table(spark, data_dir, "lab_results")
    lab_summaries = summarise_labs(
        labs,
        "patient_id",
        PATIENT_LAB_TESTS,
        col("abnormal_flag").isin("H", "HH", "L", "LL"),
    )
    targets = (
        read_table(spark, data_dir, "diagnoses")
        .groupBy("patient_id")
        .agg(
            *(_has_condition(name).alias(f"target_{name}") for name in TARGET_DISEASES)
        )
    )
    encoded = with_category_index(demographics, "insurance_plan_type", "plan_code")
    joined = join_summaries(
        encoded, [admission_stats, *lab_summaries, targets], "patient_id"
    )
    return _fill_null_counts_and_flags(
        joined, ["n_admissions", "abnormal_lab_count", *targets.columns]
    )


def disease_risk_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per patient with stay history, latest labs, encoded insurance plan and four disease targets."""
    return patient_features(spark, data_dir, as_of).drop(*DEMOGRAPHIC_COLUMNS)


def with_fraud_signals(claims: DataFrame) -> DataFrame:
    """Add the ``FRAUD_SIGNALS`` columns, which compare each claim with insurer, plan and patient aggregates.

    The aggregates are joined back because a window would shuffle all of an insurer's claims to a single task.
    """
    by_plan = claims.groupBy("insurance_plan_type").agg(
        avg("claim_amount").alias("plan_mean")
    )
    denial_rate = avg(is_claim_denied().cast("int"))
    by_insurer = claims.groupBy("insurance_provider").agg(
        denial_rate.alias("provider_denial_rate")
    )
    by_patient = claims.groupBy("patient_id").agg(
        count("*").alias("patient_claim_frequency")
    )
    enriched = salted_join(claims, by_patient, "patient_id")
    enriched = lookup_join(
        lookup_join(enriched, by_plan, "insurance_plan_type"),
        by_insurer,
        "insurance_provider",
    )

    amount = col("claim_amount")
    days_to_submit = zero_if_null(datediff("submission_date", "service_date"))
    signals = {
        "claim_approval_ratio": ratio_or_value(amount, "approved_amount"),
        "claim_vs_plan_avg": ratio_or_value(amount, "plan_mean"),
        "pt_responsibility_pct": ratio_or_value("patient_responsibility", amount),
        "is_round_amount": amount % 100 == 0,
        "just_under_threshold": pmod(amount, 1000).between(950, 999)
        | pmod(amount, 5000).between(4900, 4999),
        "days_to_submit": days_to_submit,
        "late_submission": days_to_submit > LATE_CLAIM_DAYS,
    }
    return enriched.withColumns(signals).drop("plan_mean")


def claim_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud signals for every claim: suspicious amounts, late submission and peer comparisons."""
    return with_fraud_signals(read_table(spark, data_dir, "insurance_claims")).select(
        "claim_id", *FRAUD_SIGNALS
    )
