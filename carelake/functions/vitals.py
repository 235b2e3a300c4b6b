"""Clinical rules evaluated on individual bedside monitor readings."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, try_subtract, when

from carelake.functions.numeric import bucket_exclusive, case_when, zero_if_null

CRITICAL = "CRITICAL"
WARNING = "WARNING"


def breaches_threshold(col_name: str, comparison: str, threshold: float) -> Column:
    """Check whether a measurement is strictly above (``>``) or below (``<``) a threshold."""
    return {">": operator.gt, "<": operator.lt}[comparison](col(col_name), threshold)


@dataclass(frozen=True)
class AlertRule:
    """A rule that triggers an alert when a vital sign is strictly above or below a threshold."""

    name: str
    severity: str
    vital: str
    comparison: str
    threshold: int | float

    def is_broken(self) -> Column:
        return breaches_threshold(self.vital, self.comparison, self.threshold)


# ICU alert thresholds. Alert messages display each threshold exactly as written here.
ALERT_RULES = (
    AlertRule("CRITICAL_TACHYCARDIA", CRITICAL, "heart_rate", ">", 150),
    AlertRule("CRITICAL_BRADYCARDIA", CRITICAL, "heart_rate", "<", 40),
    AlertRule("HYPOXIA_CRITICAL", CRITICAL, "spo2", "<", 88),
    AlertRule("HYPOTENSION_CRITICAL", CRITICAL, "mean_arterial_pressure", "<", 65),
    AlertRule("HYPERTENSION_CRITICAL", CRITICAL, "blood_pressure_sys", ">", 200),
    AlertRule("HYPOTHERMIA", CRITICAL, "temperature", "<", 35.0),
    AlertRule("BRADYPNEA", CRITICAL, "respiration_rate", "<", 8),
    AlertRule("HYPOXIA_WARNING", WARNING, "spo2", "<", 92),
    AlertRule("FEVER_HIGH", WARNING, "temperature", ">", 39.5),
    AlertRule("TACHYPNEA", WARNING, "respiration_rate", ">", 30),
)


def is_critical() -> Column:
    """Check whether any of four vital signs is critical. Returns null if none is critical but any is missing."""
    return (
        ~col("heart_rate").between(40, 150)
        | (col("spo2") < 88)
        | (col("mean_arterial_pressure") < 65)
        | ~col("temperature").between(35, 40)
    )


def pulse_pressure() -> Column:
    return try_subtract("blood_pressure_sys", "blood_pressure_dia")


def shock_index() -> Column:
    """Divide heart rate by systolic pressure, using a divisor of 1 if the pressure is null or not positive."""
    systolic = col("blood_pressure_sys")
    return col("heart_rate") / when(systolic > 0, systolic).otherwise(1)


def organ_scores() -> dict[str, Column]:
    """Return respiratory, cardiovascular and heart rate scores on a 0-4 scale. A missing vital scores 0."""
    heart_rate = col("heart_rate")
    return {
        "resp_score": zero_if_null(bucket_exclusive("spo2", {4: 88, 3: 92, 1: 96}, 0)),
        "cv_score": zero_if_null(
            bucket_exclusive("mean_arterial_pressure", {4: 50, 3: 65, 1: 75}, 0)
        ),
        "hr_score": case_when(
            [(~heart_rate.between(40, 150), 3), (~heart_rate.between(50, 130), 2)], 0
        ),
    }
