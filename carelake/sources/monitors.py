"""Decode messages from the bedside monitor topic into readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit, regexp_extract_all

from carelake.functions.payloads import with_payload_fields
from carelake.functions.temporal import text_time
from carelake.sources.tables import read_spread

# Schema of a monitor's JSON payload.
PAYLOAD_FIELDS = {
    "patient_id": "string",
    "hospital_id": "string",
    "bed_id": "string",
    "timestamp": "string",
    "heart_rate": "int",
    "blood_pressure_sys": "int",
    "blood_pressure_dia": "int",
    "mean_arterial_pressure": "int",
    "spo2": "double",
    "respiration_rate": "int",
    "temperature": "double",
    "on_ventilator": "boolean",
    "fio2": "double",
    "alarm_triggered": "boolean",
    "alarm_type": "string",
    "device_id": "string",
}

VITAL_SIGNS = (
    "heart_rate",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "mean_arterial_pressure",
    "spo2",
    "respiration_rate",
    "temperature",
)

BEDSIDE_ID_COLUMNS = ("patient_id", "hospital_id", "bed_id")


def decode_readings(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode one reading per message, parsing only the requested payload fields (all by default).

    If ``timestamp`` is included, it is also parsed into an ``event_timestamp`` column.
    """
    schema = {name: PAYLOAD_FIELDS[name] for name in fields or PAYLOAD_FIELDS}
    readings = with_payload_fields(messages, "payload", schema)
    return (
        readings.withColumn("event_timestamp", text_time("timestamp"))
        if "timestamp" in schema
        else readings
    )


def payload_date_prefilter(start_date: date) -> Column:
    """Return a cheap raw-payload filter matching all readings on or after ``start_date``, with few false positives.

    A payload matches if it contains such a date, or a Unicode escape sequence that could encode one.
    """
    dates = regexp_extract_all(
        "payload", lit(r'"timestamp"\s*:\s*"(\d{4}-\d\d-\d\d)'), 1
    )
    return (array_max(dates) >= start_date.isoformat()) | col("payload").contains("\\u")


def read_readings(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the stored monitor messages and decode them into readings."""
    return decode_readings(read_spread(spark, data_dir, "icu_vitals"), *fields)
