"""Audit logging of patient data access, per-patient audit trails and access anomaly detection.

An access event has ``audit_id``, ``accessed_at``, ``user_id``, ``action``, ``patient_ref`` and ``query`` columns.
IDs may be numbers or strings, and additional columns are preserved.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    hour,
    lit,
    nullif,
    unix_micros,
    when,
)

from carelake.functions.numeric import zero_if_null
from carelake.functions.privacy import short_digest
from carelake.functions.temporal import MICROS_PER_HOUR, month_start
from carelake.governance.policy import RETENTION_DAYS
from carelake.operators.intervals import max_distinct_in_window
from carelake.operators.ordered import with_rank, time_block, with_block_length
from carelake.sources import files
from carelake.sources.tables import read_table, store, write_table
from carelake.sources.workspace import output_folder

# Accessing more than this many patients within an hour suggests data exfiltration.
BULK_ACCESS_PATIENTS = 100

# The first and last hour (UTC, inclusive) of the business day.
BUSINESS_HOURS = (6, 18)

TRAIL_COLUMNS = (
    "audit_id",
    "accessed_at",
    "user_id",
    "action",
    "query_hash",
    "retention_expires",
)


class AuditLog:
    """An append-only table of audit records, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def has_records(self) -> bool:
        return files.has_partitions(self.spark, self.path)

    def append(self, events_df: DataFrame) -> DataFrame:
        """Append access events and return the full log. Queries may identify patients, so only hashes are stored."""
        records_df = events_df.withColumns(
            {
                "query_hash": short_digest(coalesce("query", lit(""))),
                "retention_expires": col("accessed_at")
                + lit(timedelta(days=RETENTION_DAYS)),
                "access_month": month_start("accessed_at"),
            }
        ).drop("query")
        write_table(records_df, self.path, partition_by=["access_month"], mode="append")
        return self.spark.read.schema(records_df.schema).parquet(self.path)

    def record_job(
        self,
        events_df: DataFrame,
        *,
        user_id: str,
        action: str,
        table: str,
        reason: str,
    ) -> None:
        """Log a carelake job's action at the current time, one event per (``user_role``, ``patient_ref``) row."""
        self.append(
            events_df.select(
                expr("uuid()").alias("audit_id"),
                current_timestamp().alias("accessed_at"),
                lit(user_id).alias("user_id"),
                "user_role",
                lit(action).alias("action"),
                lit(table).alias("table_name"),
                "patient_ref",
                lit(reason).alias("reason"),
                lit(None).cast("string").alias("query"),
            )
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def trail_of(self, patient_ref: str | int) -> DataFrame:
        """Return one patient's audit trail in chronological order."""
        return build_audit_trails(
            self.read().filter(col("patient_ref") == patient_ref)
        ).orderBy("trail_position")


def build_audit_trails(records_df: DataFrame) -> DataFrame:
    """Rank each patient's timestamped records by access time, then audit ID. Ties share a rank."""
    valid_df = records_df.select("patient_ref", *TRAIL_COLUMNS).dropna(
        subset=["patient_ref", "accessed_at"]
    )
    with_block_length_df = with_block_length(valid_df, "patient_ref", "accessed_at")
    block = time_block(unix_micros("accessed_at"))
    ranked_df = with_rank(
        with_block_length_df,
        ["patient_ref"],
        ["accessed_at", "audit_id"],
        block,
        "trail_position",
    )
    return ranked_df.select("patient_ref", "trail_position", *TRAIL_COLUMNS)


def record_accesses_and_build_trails(
    events_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Append access events, with or without a patient, to ``access_audit`` and return all patient audit trails."""
    spark = events_df.sparkSession
    return build_audit_trails(
        AuditLog(spark, f"{output_folder(spark, output_dir)}/access_audit").append(
            events_df
        )
    )


def user_activity(
    events_df: DataFrame, patient_limit: int = BULK_ACCESS_PATIENTS
) -> DataFrame:
    """Count each user's access events, after-hours events and peak distinct patients in any one-hour window."""
    valid_df = events_df.dropna(subset=["user_id", "accessed_at"])
    counts_df = valid_df.groupBy("user_id").agg(
        count("*").alias("access_events"),
        count_if(~hour("accessed_at").between(*BUSINESS_HOURS)).alias(
            "after_hours_events"
        ),
    )
    peaks_df = max_distinct_in_window(
        valid_df, "user_id", "patient_ref", "accessed_at", MICROS_PER_HOUR
    )
    return counts_df.join(peaks_df, "user_id", "left").select(
        *counts_df.columns,
        zero_if_null("peak").alias("peak_patients"),
        (zero_if_null("peak") > patient_limit).alias("bulk_access"),
    )


def review_accesses(
    events_df: DataFrame,
    output_dir: str | None = None,
    patient_limit: int = BULK_ACCESS_PATIENTS,
) -> DataFrame:
    """Write a compliance report for an access log and return per-user activity.

    Totals are written to ``compliance_report.json``. Anomaly details scale with the number of users, so they
    are written separately to the JSON Lines table ``access_anomalies``.
    """
    spark = events_df.sparkSession
    output_path = output_folder(spark, output_dir)
    activity_df = store(
        user_activity(events_df, patient_limit), f"{output_path}/user_activity"
    )

    anomaly_cols = {
        "BULK_ACCESS": when(col("bulk_access"), col("peak_patients")),
        "AFTER_HOURS_ACCESS": nullif("after_hours_events", lit(0)),
    }
    totals = Observation()
    observed_df = activity_df.withColumns(anomaly_cols).observe(
        totals,
        zero_if_null(F.sum("access_events")).alias("events"),
        *(count(name).alias(name) for name in anomaly_cols),
    )
    anomalies_df = observed_df.unpivot(
        "user_id", list(anomaly_cols), "type", "count"
    ).dropna(subset="count")
    write_table(anomalies_df, f"{output_path}/access_anomalies", "json")
    report = {
        "total_access_events": totals.get["events"],
        "anomalies_detected": sum(totals.get[name] for name in anomaly_cols),
        "users_by_anomaly": {name: totals.get[name] for name in anomaly_cols},
        "anomaly_details": f"{output_path}/access_anomalies",
    }
    files.write_json(spark, f"{output_path}/compliance_report.json", report)
    return activity_df


def access_log_trails(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append a batch of access events to the audit log and build patient audit trails. Requires ``access_log``."""
    return record_accesses_and_build_trails(
        read_table(spark, data_dir, "access_log"), output_dir
    )


def access_log_review(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    patient_limit: int = BULK_ACCESS_PATIENTS,
) -> DataFrame:
    """Report bulk and after-hours access per user. Requires ``access_log``."""
    return review_accesses(
        read_table(spark, data_dir, "access_log"), output_dir, patient_limit
    )
