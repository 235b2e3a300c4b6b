"""Flagging records that are past the retention period, so that they can be archived. Nothing is deleted."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from carelake.functions.numeric import is_true
from carelake.functions.temporal import day_start
from carelake.governance.policy import RETENTION_DAYS
from carelake.session import map_concurrently
from carelake.settings import AS_OF
from carelake.sources.record_times import record_time
from carelake.sources.tables import read_raw, write_table
from carelake.sources.workspace import output_folder, create_small_dataframe

log = logging.getLogger(__name__)

RETAINED_TABLES = (
    "admissions",
    "diagnoses",
    "lab_results",
    "clinical_notes",
    "billing",
)

_SUMMARY_SCHEMA = "table_name string, total_rows bigint, expired_rows bigint, undated_rows bigint, oldest_kept date"


def _retention_start_date(table: str) -> Column:
    """Return the start of the retention period. Billing uses the service date, not the invoice date."""
    return (
        col("service_date").cast("timestamp")
        if table == "billing"
        else record_time(table)
    )


def retention_enforcement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write each table to ``retention/<table>`` with a ``retention_expired`` flag and return per-table counts.

    Rows with a missing or unparseable date never expire. Counts are collected as observed metrics during the write.
    """
    output_path = output_folder(spark, output_dir)
    cutoff = day_start(as_of - timedelta(days=retention_days))

    def write_flagged_table(table: str) -> tuple:
        metrics = Observation()
        flagged_df = (
            read_raw(spark, data_dir, table, keep_others=True)
            .withColumn("since", _retention_start_date(table))
            .withColumn("retention_expired", is_true(col("since") < cutoff))
            .observe(
                metrics,
                count("*").alias("total"),
                count_if("retention_expired").alias("expired"),
                count_if(col("since").isNull()).alias("undated"),
                F.min(when(~col("retention_expired"), to_date("since"))).alias(
                    "oldest_kept"
                ),
            )
        )
        write_table(flagged_df.drop("since"), f"{output_path}/retention/{table}")
        if metrics.get["expired"]:
            log.warning(
                "%d rows of %s are past the retention period",
                metrics.get["expired"],
                table,
            )
        return table, *(
            metrics.get[name] for name in ("total", "expired", "undated", "oldest_kept")
        )

    return create_small_dataframe(
        spark,
        map_concurrently(spark, write_flagged_table, RETAINED_TABLES),
        _SUMMARY_SCHEMA,
    )
