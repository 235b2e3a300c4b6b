"""Column expressions for raw admissions and emergency visits, shared by all reports and models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

from carelake.functions.numeric import percent_of_non_null
from carelake.functions.temporal import (
    text_in_period,
    text_time,
    whole_days_between,
    whole_minutes_between,
)

STILL_ADMITTED = "Still Admitted"

# Discharge statuses that the source systems use for an in-hospital death.
DEATH_STATUSES = ("Expired", "Dead", "Deceased")

# The national 30-day readmission rate, in percent.
READMISSION_BENCHMARK_PCT = 15.6


def admitted_at() -> Column:
    return text_time("admit_date")


def discharged_at() -> Column:
    return text_time("discharge_date")


def admitted_in_period(start_date: date, end_date: date | None = None) -> Column:
    """Check whether the admission timestamp is valid and within the inclusive date range."""
    return (
        text_in_period("admit_date", start_date, end_date) & admitted_at().isNotNull()
    )


def length_of_stay_days() -> Column:
    """Return the length of stay in complete 24-hour periods, or null if either timestamp cannot be parsed."""
    return whole_days_between(admitted_at(), discharged_at())


def died() -> Column:
    return col("discharge_status").isin(*DEATH_STATUSES)


def was_discharged() -> Column:
    """Check whether the stay has ended. Returns null if the status is null."""
    return col("discharge_status") != STILL_ADMITTED


def was_discharged_alive() -> Column:
    """Check whether the patient was discharged alive and could be readmitted. Returns null if the status is null."""
    return ~col("discharge_status").isin(STILL_ADMITTED, *DEATH_STATUSES)


def not_still_admitted() -> Column:
    """Like ``was_discharged``, but treat a null status as discharged."""
    return ~col("discharge_status").eqNullSafe(STILL_ADMITTED)


def readmission_metrics() -> list[Column]:
    """Return aggregates for admissions, 30-day readmissions and readmission rate. The rate excludes null outcomes."""
    return [
        count("*").alias("total_admissions"),
        count_if("readmission_within_30d").alias("readmissions"),
        percent_of_non_null("readmission_within_30d").alias("readmission_rate_pct"),
    ]


def is_comorbidity() -> Column:
    """Check whether the diagnosis is a secondary diagnosis or comorbidity."""
    return col("diagnosis_type").isin("Secondary", "Comorbidity")


def emergency_visit_minutes() -> Column:
    """Return the duration of an emergency visit in whole minutes."""
    return whole_minutes_between("arrival_datetime", "discharge_datetime")
