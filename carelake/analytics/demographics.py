"""Outcome rates by patient demographics, shared by the readmission and no-show reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from carelake.functions.numeric import bucket_exclusive, percent
from carelake.functions.temporal import completed_years, text_date


def age_band(age_limits: Mapping[str, int], oldest: str, as_of: date) -> Column:
    """Bucket patients by age in completed years. Returns null if the raw ``dob`` cannot be parsed."""
    return bucket_exclusive(
        completed_years(text_date("dob"), as_of), age_limits, oldest
    )


def rate_by_demographics(
    events: DataFrame,
    patients: DataFrame,
    *,
    outcome: Column,
    age_limits: Mapping[str, int],
    oldest: str,
    as_of: date
) -> DataFrame:
    """Return ``events``, ``outcomes`` and ``rate_pct`` for registered patients by age band, gender and insurance plan.

    Events are pre-aggregated to one row per patient, so patients with many events do not skew the join.
    """
    per_patient = events.groupBy("patient_id").agg(
        count("*").alias("events"),
        count_if(outcome).alias("outcomes"),
        count(outcome).alias("known"),
    )
    return (
        per_patient.join(patients, "patient_id")
        .groupBy(
            age_band(age_limits, oldest, as_of).alias("age_band"),
            "gender",
            "insurance_plan_type",
        )
        .agg(
            F.sum("events").alias("events"),
            F.sum("outcomes").alias("outcomes"),
            percent(F.sum("outcomes"), F.sum("known")).alias("rate_pct"),
        )
    )
