"""Referential integrity and freshness checks across feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from carelake.functions.numeric import zero_if_null
from carelake.functions.temporal import day_end, hours_between
from carelake.operators.joins import union_all
from carelake.quality.checks import FAIL, PASS
from carelake.settings import AS_OF
from carelake.sources.record_times import record_time
from carelake.sources.schemas import key_column
from carelake.sources.tables import read_table
from carelake.sources.workspace import create_small_dataframe

# Maps each parent table to the tables that have a foreign key to it.
CHILD_TABLES = {
    "patients": (
        "admissions",
        "diagnoses",
        "lab_results",
        "clinical_notes",
        "appointments",
        "billing",
        "insurance_claims",
        "emergency_visits",
    ),
    "admissions": ("diagnoses", "lab_results", "clinical_notes"),
}

DAILY_FEEDS = (
    "patients",
    "admissions",
    "diagnoses",
    "lab_results",
    "icu_vitals",
    "billing",
)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference nonexistent patients or admissions. Null foreign keys aren't orphans.

    Foreign keys are pre-aggregated before joining to the parent, and all children of a parent share one join.
    """

    def flag_orphan_keys(parent: str) -> DataFrame:
        join_key = key_column(parent)
        foreign_keys = union_all(
            read_table(spark, data_dir, child).select(
                lit(child).alias("child_table"), join_key
            )
            for child in CHILD_TABLES[parent]
        )
        parent_keys = read_table(spark, data_dir, parent).select(
            join_key, lit(True).alias("known")
        )
        return (
            foreign_keys.groupBy("child_table", join_key)
            .count()
            .join(parent_keys, join_key, "left")
            .select(
                "child_table",
                lit(join_key).alias("child_column"),
                "count",
                col(join_key).isNull().alias("is_null"),
                (col(join_key).isNotNull() & col("known").isNull()).alias("is_orphan"),
            )
        )

    def count_flagged_rows(flag_col: str) -> Column:
        return zero_if_null(F.sum(when(col(flag_col), col("count"))))

    relationships = [
        (child, key_column(parent))
        for parent, children in CHILD_TABLES.items()
        for child in children
    ]
    placeholder_rows = create_small_dataframe(
        spark, relationships, "child_table string, child_column string"
    )
    return (
        union_all([placeholder_rows, *map(flag_orphan_keys, CHILD_TABLES)])
        .groupBy("child_table", "child_column")
        .agg(
            zero_if_null(F.sum("count")).alias("child_rows"),
            count_flagged_rows("is_null").alias("null_keys"),
            count_flagged_rows("is_orphan").alias("orphan_rows"),
            count_if("is_orphan").alias("orphan_keys"),
        )
        .withColumn("status", when(col("orphan_keys") == 0, PASS).otherwise(FAIL))
    )


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_age_hours: float = 24
) -> DataFrame:
    """Check each feed's freshness at the end of the reporting day. Future-dated rows don't count as fresh."""
    cutoff, record_ts = day_end(as_of), col("time")

    def compute_freshness(table: str) -> DataFrame:
        timestamps = read_table(spark, data_dir, table).select(
            record_time(table).alias("time")
        )
        return timestamps.agg(
            lit(table).alias("table_name"),
            F.max(when(record_ts <= cutoff, record_ts)).alias("newest"),
            hours_between(F.max(when(record_ts <= cutoff, record_ts)), cutoff).alias(
                "age_hours"
            ),
            count_if(record_ts.isNull()).alias("undated_rows"),
            count_if(record_ts > cutoff).alias("future_rows"),
        )

    freshness = union_all(map(compute_freshness, DAILY_FEEDS))
    return freshness.withColumn(
        "status", when(col("age_hours") <= max_age_hours, PASS).otherwise(FAIL)
    )
