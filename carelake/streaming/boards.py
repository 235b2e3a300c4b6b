"""Live dashboard tables: windowed aggregates that are updated incrementally, including windows that are still open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    try_divide,
    window,
)

from carelake.functions.temporal import month_start
from carelake.governance.audit import BULK_ACCESS_PATIENTS
from carelake.sources.monitors import decode_readings
from carelake.sources.snapshots import MergedTable
from carelake.sources.workspace import output_folder
from carelake.streaming.feeds import open_feed
from carelake.streaming.outputs import StreamOutput, run_streaming_queries

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%. They take a few bytes at low cardinality.
_SKETCH_BITS = 14

_VITALS_KEY = ("window_month", "window_start", "hospital_id")
_ACCESS_KEY = ("window_day", "window_start", "user_id")


def _summarise_vitals(messages: DataFrame) -> DataFrame:
    return (
        decode_readings(
            messages,
            "hospital_id",
            "timestamp",
            "heart_rate",
            "spo2",
            "alarm_triggered",
        )
        .withColumn("window_start", window("event_timestamp", "5 minutes").start)
        .groupBy(
            month_start("window_start").alias("window_month"),
            "window_start",
            "hospital_id",
        )
        .agg(
            count("*").alias("reading_count"),
            count_if("alarm_triggered").alias("alarm_count"),
            F.sum("heart_rate").alias("heart_rate_sum"),
            count("heart_rate").alias("heart_rate_count"),
            F.min("spo2").alias("min_spo2"),
        )
    )


def _combine_vitals(summaries: DataFrame) -> DataFrame:
    sum_columns = ("reading_count", "alarm_count", "heart_rate_sum", "heart_rate_count")
    return summaries.groupBy(*_VITALS_KEY).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("min_spo2").alias("min_spo2"),
    )


def icu_stream_live_windows(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    max_messages: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Maintain five-minute vitals aggregates per hospital in ``icu_board``. Late readings are never dropped."""
    output = StreamOutput(
        output_folder(spark, output_dir), "icu_board", refresh_seconds=10, live=live
    )
    messages = open_feed(spark, source, "icu_vitals", max_messages=max_messages)
    window_table = MergedTable(spark, output.path, "window_month", _combine_vitals)
    run_streaming_queries(
        lambda: output.accumulate(messages, _summarise_vitals, window_table)
    )
    return window_table.current().select(
        "window_start",
        "hospital_id",
        "reading_count",
        "alarm_count",
        try_divide("heart_rate_sum", "heart_rate_count").alias("avg_hr"),
        "min_spo2",
    )


def _summarise_accesses(accesses: DataFrame) -> DataFrame:
    return (
        accesses.dropna(subset="user_id")
        .withColumn("window_start", window("accessed_at", "1 hour", "15 minutes").start)
        .groupBy(to_date("window_start").alias("window_day"), "window_start", "user_id")
        .agg(
            count("*").alias("access_count"),
            hll_sketch_agg("patient_ref", _SKETCH_BITS).alias("patients"),
        )
    )


def _combine_accesses(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_ACCESS_KEY).agg(
        F.sum("access_count").alias("access_count"),
        hll_union_agg("patients").alias("patients"),
    )


def monitor_bulk_access(
    accesses: DataFrame,
    output_dir: str | None = None,
    patient_limit: int = BULK_ACCESS_PATIENTS,
    live: bool = False,
) -> DataFrame:
    """Aggregate an access stream into counts and approximate distinct patients per user and one-hour sliding window."""
    spark = accesses.sparkSession
    output = StreamOutput(
        output_folder(spark, output_dir), "access_board", refresh_seconds=60, live=live
    )
    window_table = MergedTable(spark, output.path, "window_day", _combine_accesses)
    run_streaming_queries(
        lambda: output.accumulate(accesses, _summarise_accesses, window_table)
    )
    return (
        window_table.current()
        .select(
            "user_id",
            "window_start",
            "access_count",
            hll_sketch_estimate("patients").alias("distinct_patients"),
        )
        .withColumn("bulk_access", col("distinct_patients") > patient_limit)
    )


def access_log_watch(
    spark: SparkSession,
    source: str,
    *,
    output_dir: str | None = None,
    patient_limit: int = BULK_ACCESS_PATIENTS,
    live: bool = False,
) -> DataFrame:
    """Flag users who access more than ``patient_limit`` patients' records within an hour. Requires ``access_log``."""
    return monitor_bulk_access(
        open_feed(spark, source, "access_log"), output_dir, patient_limit, live
    )
