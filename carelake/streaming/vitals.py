"""Transformations of bedside monitor messages. Every function supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
    window,
)

from carelake.functions import vitals
from carelake.functions.numeric import is_true
from carelake.functions.vitals import ALERT_RULES, AlertRule
from carelake.sources.monitors import BEDSIDE_ID_COLUMNS, VITAL_SIGNS, decode_readings

WATERMARK_DELAY = "10 minutes"

# Less than the watermark delay, so a clock this far ahead can't make another monitor's on-time readings late.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)


def enriched_readings(messages: DataFrame) -> DataFrame:
    """Return one row per message, including malformed ones, with broker metadata, payload fields and derived vitals."""
    return decode_readings(messages).withColumns(
        {
            "pulse_pressure": vitals.pulse_pressure(),
            "shock_index": vitals.shock_index(),
            "is_critical_vitals": vitals.is_critical(),
            "ingested_at": current_timestamp(),
        }
    )


def alerts(messages: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Return one row per message and violated rule. All rules are evaluated in a single pass."""

    def build_alert(rule: AlertRule) -> Column:
        value = col(rule.vital)
        message = concat(
            lit(f"[{rule.severity}] {rule.name}: "),
            value.cast("string"),
            lit(f" (threshold: {rule.threshold})"),
        )
        return struct(
            lit(rule.name).alias("alert_type"),
            lit(rule.severity).alias("alert_severity"),
            value.cast("double").alias("alert_value"),
            lit(float(rule.threshold)).alias("threshold"),
            message.alias("alert_message"),
        )

    readings = decode_readings(
        messages,
        *BEDSIDE_ID_COLUMNS,
        "timestamp",
        *sorted({rule.vital for rule in rules}),
    )
    exploded_alerts = explode(
        array(*(when(rule.is_broken(), build_alert(rule)) for rule in rules))
    )
    return (
        readings.select(
            "event_id",
            *BEDSIDE_ID_COLUMNS,
            "event_timestamp",
            exploded_alerts.alias("alert"),
        )
        .filter(col("alert").isNotNull())
        .select(
            "event_id",
            "alert.alert_type",
            "alert.alert_severity",
            *BEDSIDE_ID_COLUMNS,
            "event_timestamp",
            "alert.alert_value",
            "alert.threshold",
            "alert.alert_message",
        )
    )


def vitals_windows(
    messages: DataFrame,
    length: str = "5 minutes",
    slide: str = "1 minute",
    clock_tolerance: timedelta | None = None,
) -> DataFrame:
    """Aggregate vitals per patient and bed over sliding windows; equal ``length`` and ``slide`` give tumbling windows.

    When streaming, a window closes and its state is evicted once readings ten minutes past its end have been seen.
    A single monitor with a bad clock could therefore advance the watermark and permanently close every window.
    If ``clock_tolerance`` is set, readings whose event time exceeds their broker time by more than that are dropped.
    """
    readings = decode_readings(
        messages, *BEDSIDE_ID_COLUMNS, "timestamp", *VITAL_SIGNS, "alarm_triggered"
    )
    if clock_tolerance is not None:
        readings = readings.filter(
            ~is_true(col("event_timestamp") > col("broker_time") + clock_tolerance)
        )
    aggregations = {
        "avg_hr": avg("heart_rate"),
        "min_hr": F.min("heart_rate"),
        "max_hr": F.max("heart_rate"),
        "avg_spo2": avg("spo2"),
        "min_spo2": F.min("spo2"),
        "avg_map": avg("mean_arterial_pressure"),
        "avg_rr": avg("respiration_rate"),
        "avg_temp": avg("temperature"),
        "alarm_count": F.sum(col("alarm_triggered").cast("int")),
        "critical_count": F.sum(vitals.is_critical().cast("int")),
        "reading_count": count("*"),
    }
    return (
        readings.withWatermark("event_timestamp", WATERMARK_DELAY)
        .groupBy(window("event_timestamp", length, slide), *BEDSIDE_ID_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("window.*", *BEDSIDE_ID_COLUMNS, *aggregations)
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
