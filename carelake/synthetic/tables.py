"""Synthetic patient and admission tables. They contain no real patient IDs or names."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from carelake.functions.draws import uniform
from carelake.functions.temporal import text_date, years_since
from carelake.operators.joins import union_all
from carelake.session import run_concurrently
from carelake.settings import AS_OF, SEED
from carelake.sources import files
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder, materialise
from carelake.synthetic.network import sample_from_network, fit_network
from carelake.synthetic.privacy import privacy_report
from carelake.synthetic.profile import sample_from_profile, fit_profile

PATIENT_CATEGORIES = (
    "gender",
    "ethnicity",
    "blood_group",
    "marital_status",
    "insurance_plan_type",
    "annual_income_band",
)

# A cohort of at most this many patients is too small to model; fall back to the first patients by patient_id.
SMALL_COHORT_THRESHOLD = 5
FALLBACK_COHORT_SIZE = 50

AGE_BAND_YEARS = 5


def _patients_with_age(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    patients = read_table(spark, data_dir, "patients").withColumn(
        "age", years_since(text_date("dob"), as_of)
    )
    return patients.filter(col("age").isNotNull())


def synthetic_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    rare_blood_group: str = "AB-",
    rare_cohort_size: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Generate a cohort modelled on all patients and an oversampled rare blood group cohort, and write each as CSV."""
    folder = output_folder(spark, output_dir)
    patients = _patients_with_age(spark, data_dir, as_of)

    def generate_cohort(
        cohort: str, real_df: DataFrame, num_rows: int | None = None
    ) -> DataFrame:
        profile = fit_profile(real_df, ["age"], PATIENT_CATEGORIES)
        df = sample_from_profile(
            spark,
            profile,
            num_rows if num_rows and profile.rows else profile.rows,
            seed,
            cohort,
        )
        return store(df, f"{folder}/synthetic_patients_{cohort}", "csv").select(
            lit(cohort).alias("cohort"), "*"
        )

    def generate_rare_cohort() -> DataFrame:
        rare_df = patients.filter(col("blood_group").contains(rare_blood_group))
        if rare_df.count() <= SMALL_COHORT_THRESHOLD:
            rare_df = patients.orderBy("patient_id").limit(FALLBACK_COHORT_SIZE)
        return generate_cohort("rare", rare_df, rare_cohort_size)

    return union_all(
        run_concurrently(
            spark, lambda: generate_cohort("all", patients), generate_rare_cohort
        )
    )


def synthetic_patients_network(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Sample patients from a Bayesian network, preserving dependencies between columns such as age and insurance plan.

    Writes the patients as CSV and the network as ``patient_network.json``.
    """
    folder = output_folder(spark, output_dir)
    categories = [*PATIENT_CATEGORIES, "insurance_provider"]
    patients = _patients_with_age(spark, data_dir, as_of).withColumn(
        "age_band", floor(col("age") / AGE_BAND_YEARS)
    )
    nodes, num_rows = run_concurrently(
        spark, lambda: fit_network(patients, ["age_band", *categories]), patients.count
    )
    files.write_json(
        spark, f"{folder}/patient_network.json", [asdict(node) for node in nodes]
    )
    age = AGE_BAND_YEARS * (
        col("age_band").cast("int")
        + uniform("sample_id", seed=seed, stream="within band")
    )
    synthetic_df = sample_from_network(spark, nodes, num_rows, seed).select(
        "sample_id", age.alias("age"), *categories
    )
    return store(synthetic_df, f"{folder}/synthetic_patients_network", "csv")


def synthetic_admissions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate as many admissions as the source has, preserving correlations of ICU hours, length of stay and costs.

    The fitted profile is saved as ``admissions_profile.json``.
    """
    integer_cols = ["icu_hours", "expected_los_days"]
    cost_cols = ["actual_cost", "insurance_approved_cost"]
    profile = fit_profile(
        read_table(spark, data_dir, "admissions"), integer_cols + cost_cols
    )
    files.write_json(
        spark,
        f"{output_folder(spark, output_dir)}/admissions_profile.json",
        asdict(profile),
    )
    synthetic_df = sample_from_profile(spark, profile, profile.rows, seed)
    return synthetic_df.withColumns(
        {name: F.round(name).cast("long") for name in integer_cols}
    )


def synthetic_admissions_review(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic admissions and report their privacy and fidelity against the real data before sharing."""
    folder = output_folder(spark, output_dir)
    synthetic_df = materialise(
        synthetic_admissions(spark, data_dir, output_dir=folder, seed=seed)
    )
    return privacy_report(
        read_table(spark, data_dir, "admissions"),
        synthetic_df,
        synthetic_df.columns[1:],
        folder,
    )
