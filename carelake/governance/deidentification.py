"""De-identification of patient data and k-anonymity checks for re-identification risk."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, substring, when, year

from carelake.functions.numeric import all_of, bucket_exclusive, zero_if_null
from carelake.functions.temporal import completed_years, text_date
from carelake.governance.keys import Pseudonymizer
from carelake.governance.policy import (
    PSEUDONYMIZED_FIELDS,
    REMOVED_FIELDS,
    STRICT_REMOVED_FIELDS,
)
from carelake.settings import AS_OF
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

_AGE_GROUPS = {f"{start}-{start + 9}": start + 10 for start in range(0, 90, 10)}


def age_group(age_col: str) -> Column:
    """Bucket ages into ten-year groups up to 90+. Returns null for ages outside 0-120."""
    return when(
        col(age_col).between(0, 120), bucket_exclusive(age_col, _AGE_GROUPS, "90+")
    )


def deidentify(
    df: DataFrame, pseudonymizer: Pseudonymizer, strict: bool = False
) -> DataFrame:
    """Pseudonymize, generalize or drop any identifying columns in the DataFrame.

    ``dob`` becomes ``birth_year``, ``age`` becomes ``age_group`` and ``address_zip`` becomes ``zip_3``.
    ``strict`` also drops the city and the unkeyed hashes of contact details.
    """
    drop_cols = REMOVED_FIELDS + (STRICT_REMOVED_FIELDS if strict else ())
    birth_date = text_date("dob") if ("dob", "string") in df.dtypes else col("dob")
    replacements = {
        **{name: pseudonymizer(name).alias(name) for name in PSEUDONYMIZED_FIELDS},
        "dob": year(birth_date).alias("birth_year"),
        "age": age_group("age").alias("age_group"),
        "address_zip": substring("address_zip", 1, 3).alias("zip_3"),
    }
    return df.select(
        *(
            replacements.get(name, col(name))
            for name in df.columns
            if name not in drop_cols
        )
    )


def check_k_anonymity(
    df: DataFrame, quasi_identifiers: Sequence[str], k: int
) -> DataFrame:
    """Return a single-row k-anonymity summary. Rows with a null quasi-identifier are counted as skipped."""
    groups_df = df.groupBy(*quasi_identifiers).agg(count("*").alias("members"))
    is_complete = all_of(col(name).isNotNull() for name in quasi_identifiers)
    is_violation = is_complete & (col("members") < k)
    return groups_df.agg(
        lit(k).alias("k_requested"),
        count_if(is_complete).alias("total_groups"),
        F.min(when(is_complete, col("members"))).alias("min_group_size"),
        count_if(is_violation).alias("violated_groups"),
        zero_if_null(F.sum(when(is_violation, col("members")))).alias(
            "exposed_patients"
        ),
        zero_if_null(F.sum(when(~is_complete, col("members")))).alias(
            "skipped_patients"
        ),
        (count_if(is_violation) == 0).alias("satisfied"),
    )


def patient_deidentification(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ``patients_deidentified`` with pseudonymized identifiers, birth year, age group and 3-digit ZIP."""
    patients_df = read_table(spark, data_dir, "patients").select(
        "patient_id",
        "first_name",
        "last_name",
        "dob",
        completed_years(text_date("dob"), as_of).alias("age"),
        "address_zip",
        "gender",
        "ethnicity",
        "address_state",
    )
    deidentified_df = deidentify(patients_df, Pseudonymizer(spark, key), strict=True)
    return store(
        deidentified_df, f"{output_folder(spark, output_dir)}/patients_deidentified"
    )


def k_anonymity_check(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Check that every combination of gender, birth year and state is shared by at least ``k`` patients."""
    patients_df = read_table(spark, data_dir, "patients").withColumn(
        "birth_year", year(text_date("dob"))
    )
    return check_k_anonymity(patients_df, ["gender", "birth_year", "address_state"], k)
