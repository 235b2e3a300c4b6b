"""Rule-based readmission risk stratification and ROI estimates for a transitional care programme."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    grouping,
    when,
)

from carelake.functions import stays
from carelake.functions.numeric import (
    bucket_inclusive,
    case_when,
    zero_if_null,
    percent,
    total,
)
from carelake.functions.temporal import text_date, years_since
from carelake.operators.joins import salted_join
from carelake.operators.moments import correlation
from carelake.settings import AS_OF
from carelake.sources.tables import read_table, write_table
from carelake.sources.workspace import output_folder

RISK_CATEGORIES = {"Low": 25, "Moderate": 50, "High": 75}
TARGETED_CATEGORIES = ("High", "Critical")

AGE_GROUPS = {"<35": 35, "35-50": 50, "50-65": 65, "65-80": 80, "80+": 120}

# Rates for diagnosis-related groups (DRGs) with fewer stays than this are too noisy to report.
MIN_STAYS_PER_DRG = 20


def read_completed_stays_with_age(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Read completed stays and add the patient's ``age`` in years, which is null for unmatched patients."""
    completed_stays = read_table(spark, data_dir, "admissions").filter(
        stays.not_still_admitted()
    )
    age = years_since(text_date("dob"), as_of).alias("age")
    return salted_join(
        completed_stays,
        read_table(spark, data_dir, "patients").select("patient_id", age),
        "patient_id",
    )


def with_risk_score(df: DataFrame) -> DataFrame:
    """Add ``risk_score`` and ``risk_category`` to completed stays. Rules with null inputs score zero."""
    rules = [
        (stays.length_of_stay_days() > 7, 20),
        (col("admission_type") == "Emergency", 15),
        (col("icu_hours") > 24, 20),
        (col("age") >= 65, 15),
        (col("readmission_within_90d"), 10),
    ]
    scored = df.withColumn(
        "risk_score",
        total(when(condition, points).otherwise(0) for condition, points in rules),
    )
    return scored.withColumn(
        "risk_category", bucket_inclusive("risk_score", RISK_CATEGORIES, "Critical")
    )


def readmission_risk_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_stays_per_drg: int = MIN_STAYS_PER_DRG,
) -> DataFrame:
    """Return readmission rates and correlation with length of stay, overall and by DRG, age group and admission type.

    DRGs with fewer than ``min_stays_per_drg`` stays are omitted, but their stays count in the other aggregates.
    """
    factors = ["drg_code", "age_group", "admission_type"]
    completed_stays = read_completed_stays_with_age(spark, data_dir, as_of).withColumns(
        {
            "days": zero_if_null(stays.length_of_stay_days()),
            "age_group": when(
                col("age") > 0, bucket_inclusive("age", AGE_GROUPS, None)
            ),
        }
    )
    rates = completed_stays.groupingSets(
        [[], *([name] for name in factors)], *factors
    ).agg(
        case_when(((grouping(name) == 0, name) for name in factors), "overall").alias(
            "factor"
        ),
        coalesce(*factors).alias("level"),
        *stays.readmission_metrics(),
        avg("days").alias("avg_los"),
        avg("actual_cost").alias("avg_cost"),
        correlation("days", col("readmission_within_30d").cast("int")).alias(
            "los_correlation"
        ),
    )
    is_low_volume_drg = (col("factor") == "drg_code") & (
        col("total_admissions") < min_stays_per_drg
    )
    return rates.drop(*factors).filter(~is_low_volume_drg)


def readmission_risk_stratification(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Assign a rule-based readmission risk score and category to each completed stay.

    Also writes the supporting readmission rates to ``readmission_risk_factors`` as CSV.
    """
    factors = readmission_risk_factors(spark, data_dir, as_of=as_of)
    write_table(
        factors, f"{output_folder(spark, output_dir)}/readmission_risk_factors", "csv"
    )
    return with_risk_score(
        read_completed_stays_with_age(spark, data_dir, as_of)
    ).select(
        "admission_id",
        "patient_id",
        "risk_score",
        "risk_category",
        col("readmission_within_30d").alias("readmitted"),
    )


def readmission_intervention_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    prevented_pct: int = 20,
    cost_per_stay: int = 500,
    saving_per_readmission: int = 15_000,
) -> DataFrame:
    """Estimate the cost, savings and ROI of enrolling all high- and critical-risk stays in a care programme."""
    targeted_stays = with_risk_score(
        read_completed_stays_with_age(spark, data_dir, as_of)
    ).filter(col("risk_category").isin(*TARGETED_CATEGORIES))
    return (
        targeted_stays.agg(
            count("*").alias("targeted_stays"),
            count_if("readmission_within_30d").alias("current_readmissions"),
        )
        .withColumn(
            "prevented_readmissions",
            floor(col("current_readmissions") * prevented_pct / 100),
        )
        .withColumn("program_cost", col("targeted_stays") * cost_per_stay)
        .withColumn(
            "total_savings", col("prevented_readmissions") * saving_per_readmission
        )
        .withColumn("net_savings", col("total_savings") - col("program_cost"))
        .withColumn("roi_pct", zero_if_null(percent("net_savings", "program_cost")))
    )
