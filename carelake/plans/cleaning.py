"""Clean the raw patient, admission and lab feeds. The cleaning transformations neither drop rows nor shuffle."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    floor,
    initcap,
    lit,
    trim,
    unix_seconds,
    upper,
    when,
)

from carelake.functions import stays
from carelake.functions.numeric import case_when, percent
from carelake.functions.privacy import ERASED, mask_text
from carelake.functions.temporal import text_date, text_time, years_since
from carelake.settings import AS_OF
from carelake.sources import files
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

log = logging.getLogger(__name__)

ETL_VERSION = "1.0"

# Standard codes mapped to the exact spellings used in the source feeds.
GENDER_SPELLINGS = {
    "M": ("M", "Male", "MALE", "m"),
    "F": ("F", "Female", "FEMALE", "f"),
}
OTHER_GENDER = "O"
DISCHARGE_SPELLINGS = {
    "Expired": stays.DEATH_STATUSES,
    "AMA": ("AMA", "Against Medical Advice"),
}

MAX_AGE = 120
LONG_STAY_DAYS = 30
MAX_PLAUSIBLE_RESULT = 100_000
DELAYED_RESULT_HOURS = 7 * 24


def _standardise_code(
    name: str, spellings: dict[str, tuple[str, ...]], default: Column | str
) -> Column:
    return case_when(
        ((col(name).isin(*variants), code) for code, variants in spellings.items()),
        default,
    )


def _with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn("etl_processed_at", current_timestamp())


def clean_patients(
    patients: DataFrame, as_of: date = AS_OF, mask_names: bool = True
) -> DataFrame:
    """Standardise codes, parse dates and derive age. GDPR erasure precedes masking, so erased initials can't leak."""
    erased_names = {
        name: when(col("gdpr_erasure_flag"), ERASED).otherwise(col(name))
        for name in ("first_name", "last_name")
    }
    standardised = patients.withColumns(
        {
            **erased_names,
            "gender": _standardise_code("gender", GENDER_SPELLINGS, OTHER_GENDER),
            "blood_group": upper(trim("blood_group")),
            "address_state": initcap(trim("address_state")),
            "dob": text_date("dob"),
            "registration_date": text_date("registration_date"),
        }
    )
    age = floor(years_since("dob", as_of)).cast("int")
    derived = {
        "age": age,
        "age_valid_flag": age.between(0, MAX_AGE),
        "first_name_masked": (
            mask_text("first_name") if mask_names else col("first_name")
        ),
        "etl_version": lit(ETL_VERSION),
    }
    return _with_processed_at(standardised.withColumns(derived))


def patient_validation_counts() -> list[Column]:
    """Return aggregate expressions for cleaned patients: validation failure counts and percentage of usable rows."""
    null_id_count = count_if(col("patient_id").isNull())
    invalid_age_count = count_if(~col("age_valid_flag"))
    return [
        count("*").alias("total_records"),
        null_id_count.alias("null_patient_id"),
        invalid_age_count.alias("invalid_age"),
        count_if(col("dob").isNull()).alias("null_dob"),
        count_if(~col("gender").isin(*GENDER_SPELLINGS, OTHER_GENDER)).alias(
            "invalid_gender"
        ),
        percent(count("*") - null_id_count - invalid_age_count, count("*")).alias(
            "quality_score"
        ),
    ]


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Parse timestamps, standardise discharge status, and add length of stay in calendar days and a long-stay flag."""
    typed = admissions.withColumns(
        {
            "admit_date": stays.admitted_at(),
            "discharge_date": stays.discharged_at(),
            "discharge_status": _standardise_code(
                "discharge_status", DISCHARGE_SPELLINGS, col("discharge_status")
            ),
        }
    )
    nights = datediff("discharge_date", "admit_date")
    return _with_processed_at(
        typed.withColumns(
            {"length_of_stay": nights, "long_stay_flag": nights > LONG_STAY_DAYS}
        )
    )


def with_typed_lab_times(labs: DataFrame) -> DataFrame:
    return labs.withColumns(
        {name: text_time(name) for name in ("collection_datetime", "resulted_datetime")}
    )


def clean_lab_results(labs: DataFrame) -> DataFrame:
    """Parse timestamps, add turnaround time in hours, and flag the first data quality rule each result fails."""
    tat_seconds = unix_seconds("resulted_datetime") - unix_seconds(
        "collection_datetime"
    )
    quality_rules = [
        (col("result_numeric") < 0, "NEGATIVE_VALUE"),
        (col("result_numeric") > MAX_PLAUSIBLE_RESULT, "IMPLAUSIBLE_HIGH"),
        (col("tat_hours") > DELAYED_RESULT_HOURS, "DELAYED_RESULT"),
    ]
    with_turnaround = with_typed_lab_times(labs).withColumn(
        "tat_hours", F.round(tat_seconds / 3600, 2)
    )
    return _with_processed_at(
        with_turnaround.withColumn("data_quality_flag", case_when(quality_rules, "OK"))
    )


def write_patients(cleaned: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the processed ``patients`` table, collecting validation metrics in the same pass."""
    validation = Observation()
    stored = store(
        cleaned.observe(validation, *patient_validation_counts()),
        f"{output_dir}/patients",
    )
    log.info("Patient load validation: %s", validation.get)
    files.write_json(
        cleaned.sparkSession, f"{output_dir}/patients_validation.json", validation.get
    )
    return stored


def etl_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    mask_names: bool = True,
) -> DataFrame:
    """Clean patients, write the processed ``patients`` table, and return the cleaned and derived columns."""
    cleaned = clean_patients(
        read_table(spark, data_dir, "patients", keep_others=True), as_of, mask_names
    )
    return write_patients(
        cleaned, output_folder(spark, output_dir, apart_from=data_dir)
    ).select(
        "patient_id",
        "first_name",
        "last_name",
        "first_name_masked",
        "gender",
        "dob",
        "age",
        "age_valid_flag",
        "blood_group",
        "address_state",
        "registration_date",
        "etl_version",
    )


def etl_patients_validation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the validation report for a patient load without writing any output."""
    return clean_patients(read_table(spark, data_dir, "patients"), as_of).agg(
        *patient_validation_counts()
    )


def etl_admissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean admissions, write the processed ``admissions`` table, and return the cleaned and derived columns."""
    cleaned = clean_admissions(
        read_table(spark, data_dir, "admissions", keep_others=True)
    )
    return store(
        cleaned, f"{output_folder(spark, output_dir, apart_from=data_dir)}/admissions"
    ).select(
        "admission_id",
        "patient_id",
        "hospital_id",
        "admit_date",
        "discharge_date",
        "length_of_stay",
        "long_stay_flag",
        "discharge_status",
    )


def etl_lab_results(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean lab results, write the processed ``lab_results`` table, and return the cleaned and derived columns."""
    cleaned = clean_lab_results(
        read_table(spark, data_dir, "lab_results", keep_others=True)
    )
    return store(
        cleaned, f"{output_folder(spark, output_dir, apart_from=data_dir)}/lab_results"
    ).select(
        "result_id",
        "patient_id",
        "test_name",
        "result_numeric",
        "collection_datetime",
        "resulted_datetime",
        "tat_hours",
        "data_quality_flag",
    )
