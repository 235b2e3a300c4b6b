"""Check suite definitions for each raw table, with thresholds agreed by the data owners."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from carelake.functions.stays import length_of_stay_days
from carelake.functions.temporal import text_date, years_since
from carelake.quality.checks import (
    Check,
    DateFormat,
    InRange,
    MeanNear,
    NotNull,
    Pattern,
    Unique,
    ValueSet,
)
from carelake.sources.monitors import VITAL_SIGNS, decode_readings

# These tables must exist for the nightly load to start, and must pass their checks for it to proceed.
CORE_TABLES = ("patients", "admissions", "lab_results", "diagnoses")


@dataclass(frozen=True)
class Suite:
    """The checks for one table. ``derive`` adds derived columns; ``derived_from`` maps them to their raw columns."""

    checks: Sequence[Check]
    derive: Callable[[DataFrame, date], DataFrame] = lambda df, as_of: df
    derived_from: Mapping[str, Sequence[str]] = field(default_factory=dict)
    parses_payloads: bool = False

    def raw_columns(self, check: Check) -> Sequence[str]:
        return (
            ["payload"]
            if self.parses_payloads
            else self.derived_from.get(check.column, [check.column])
        )


SUITES = {
    "patients": Suite(
        [
            Unique("patient_id"),
            *(NotNull(column) for column in ("patient_id", "dob", "gender")),
            *(NotNull(column, limit=0.5) for column in ("first_name", "last_name")),
            ValueSet("gender", allowed=("M", "F", "O")),
            ValueSet(
                "blood_group",
                allowed=("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"),
            ),
            DateFormat("dob"),
            DateFormat("registration_date"),
            InRange("age", low=0, high=120),
            MeanNear("age", expected=52, limit=20),
        ],
        derive=lambda df, as_of: df.withColumn(
            "age", years_since(text_date("dob"), as_of)
        ),
        derived_from={"age": ["dob"]},
    ),
    "admissions": Suite(
        [
            Unique("admission_id"),
            *(
                NotNull(column)
                for column in (
                    "admission_id",
                    "patient_id",
                    "hospital_id",
                    "admit_date",
                )
            ),
            DateFormat("admit_date", with_time=True),
            InRange("length_of_stay", low=0, high=365, limit=0.1),
            ValueSet(
                "admission_type",
                allowed=("Emergency", "Elective", "Urgent", "Maternity", "Transfer"),
            ),
            MeanNear("length_of_stay", expected=5, limit=50),
            MeanNear("readmission_within_30d", expected=0.15, limit=60),
        ],
        derive=lambda df, as_of: df.withColumn("length_of_stay", length_of_stay_days()),
        derived_from={"length_of_stay": ["admit_date", "discharge_date"]},
    ),
    "lab_results": Suite(
        [
            Unique("result_id"),
            *(NotNull(column) for column in ("result_id", "patient_id", "test_name")),
            NotNull("result_value", limit=2),
            DateFormat("collection_datetime", with_time=True),
            ValueSet("abnormal_flag", allowed=("Normal", "H", "L", "HH", "LL", "A")),
            ValueSet(
                "result_status",
                allowed=("Final", "Preliminary", "Corrected", "Cancelled"),
            ),
        ]
    ),
    "diagnoses": Suite(
        [
            Unique("diagnosis_id"),
            *(
                NotNull(column)
                for column in (
                    "diagnosis_id",
                    "patient_id",
                    "icd10_code",
                    "disease_name",
                )
            ),
            DateFormat("diagnosis_date"),
            ValueSet("severity", allowed=("Mild", "Moderate", "Severe", "Critical")),
            ValueSet(
                "diagnosis_type",
                allowed=("Primary", "Secondary", "Comorbidity", "Complication"),
            ),
            Pattern(
                "icd10_code", label="icd10_format", regex=r"[A-Z]\d{2}(\.\d{1,4})?"
            ),
        ]
    ),
    "icu_vitals": Suite(
        [
            NotNull("patient_id"),
            NotNull("timestamp"),
            InRange("heart_rate", low=10, high=250),
            InRange("blood_pressure_sys", low=40, high=300),
            InRange("spo2", low=50, high=100),
            InRange("temperature", low=25, high=45),
            InRange("respiration_rate", low=0, high=100),
            MeanNear("heart_rate", expected=78, limit=30),
            MeanNear("spo2", expected=97, limit=10),
        ],
        derive=lambda df, as_of: decode_readings(
            df, "patient_id", "timestamp", *VITAL_SIGNS
        ),
        parses_payloads=True,
    ),
}
