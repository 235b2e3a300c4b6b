"""Clinical watchlists: active alerts for critical monitor readings and lab results."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carelake.functions import vitals
from carelake.functions.numeric import case_when
from carelake.functions.temporal import (
    day_end,
    hours_between,
    text_in_period,
    text_time,
)
from carelake.settings import AS_OF
from carelake.sources.monitors import (
    BEDSIDE_ID_COLUMNS,
    PAYLOAD_FIELDS,
    VITAL_SIGNS,
    decode_readings,
    payload_date_prefilter,
)
from carelake.sources.tables import read_table, require_tables
from carelake.streaming.monitor import readings_output

# Critical lab value rules: (test name, comparison operator, threshold, alert label).
CRITICAL_LAB_VALUES = (
    ("Potassium", ">", 6.5, "Critical Hyperkalemia"),
    ("Potassium", "<", 2.5, "Critical Hypokalemia"),
    ("Sodium", ">", 160, "Critical Hypernatremia"),
    ("Sodium", "<", 120, "Critical Hyponatremia"),
    ("Glucose", ">", 500, "Critical Hyperglycemia"),
    ("Glucose", "<", 40, "Critical Hypoglycemia"),
    ("Troponin I", ">", 2, "Elevated Troponin - STEMI Risk"),
    ("INR", ">", 5, "Critical Coagulopathy"),
    ("Hemoglobin", "<", 7, "Critical Anemia"),
    ("Platelets", "<", 50, "Critical Thrombocytopenia"),
)


def icu_active_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    minutes: int = 60,
    clock_error_hours: int | None = None,
    from_readings: bool = False,
) -> DataFrame:
    """Return critical readings from ``minutes`` before the end of the reporting day onward, with simple organ scores.

    With ``from_readings``, ``data_dir`` is the monitoring service's output, whose decoded ``icu_readings`` table
    lets the scan skip older data. Otherwise all raw messages are scanned, unless ``clock_error_hours`` bounds the
    clock skew (how far ahead a monitor's clock may run), which allows filtering on broker time.
    """
    cutoff = datetime.combine(as_of, time(), UTC) + timedelta(days=1, minutes=-minutes)
    if from_readings:
        fields_ddl = ", ".join(
            f"{name} {PAYLOAD_FIELDS[name]}"
            for name in (*BEDSIDE_ID_COLUMNS, *VITAL_SIGNS)
        )
        require_tables(spark, data_dir, ["icu_readings"])
        schema = StructType.fromDDL(
            f"event_id bigint, event_timestamp timestamp, {fields_ddl}"
        )
        readings = readings_output(data_dir).read(spark, schema)
    else:
        messages = read_table(spark, data_dir, "icu_vitals").filter(
            payload_date_prefilter(cutoff.date())
        )
        if clock_error_hours is not None:
            messages = messages.filter(
                col("broker_time") >= cutoff - timedelta(hours=clock_error_hours)
            )
        readings = decode_readings(
            messages, *BEDSIDE_ID_COLUMNS, "timestamp", *VITAL_SIGNS
        )
    score_cols = [score.alias(name) for name, score in vitals.organ_scores().items()]
    active_alerts = readings.filter(
        vitals.is_critical() & (col("event_timestamp") >= cutoff)
    )
    return active_alerts.select(
        "event_id",
        *BEDSIDE_ID_COLUMNS,
        "event_timestamp",
        "heart_rate",
        "spo2",
        *score_cols,
    )


def critical_lab_alerts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return lab results flagged critical since the start of the reporting day, with hours elapsed and a reason."""
    critical_reason = case_when(
        (
            (
                (col("test_name") == test_name)
                & vitals.breaches_threshold("result_numeric", op, threshold),
                label,
            )
            for test_name, op, threshold, label in CRITICAL_LAB_VALUES
        ),
        "Other Critical Value",
    )
    return (
        read_table(spark, data_dir, "lab_results")
        .filter(
            col("critical_flag") & col("result_status").isin("Final", "Preliminary")
        )
        .filter(text_in_period("resulted_datetime", as_of))
        .withColumn("resulted_datetime", text_time("resulted_datetime"))
        .dropna(subset="resulted_datetime")
        .select(
            "result_id",
            "patient_id",
            "hospital_id",
            "ordering_doctor_id",
            "test_name",
            "result_numeric",
            "resulted_datetime",
            hours_between("resulted_datetime", day_end(as_of)).alias(
                "hours_since_result"
            ),
            critical_reason.alias("critical_reason"),
        )
    )
