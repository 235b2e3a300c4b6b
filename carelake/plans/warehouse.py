"""Load fact tables into the warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from carelake.functions import beds, money, stays
from carelake.functions.numeric import case_when
from carelake.functions.temporal import whole_days_between
from carelake.operators.joins import lookup_join, union_all
from carelake.operators.quantiles import unpivot_columns
from carelake.operators.versions import greatest_per_key
from carelake.plans.cleaning import with_typed_lab_times
from carelake.session import run_concurrently, map_concurrently
from carelake.settings import AS_OF
from carelake.sources.schemas import key_column
from carelake.sources.snapshots import MergedTable
from carelake.sources.tables import read_table, require_tables, write_table
from carelake.sources.warehouse import open_warehouse
from carelake.sources.workspace import output_folder

# Ordering columns used to deduplicate lab results, highest priority first.
LAB_PRECEDENCE = (
    "corrected",
    "resulted_datetime",
    "result_numeric",
    "patient_id",
    "test_name",
    "collection_datetime",
)


def derived_columns(as_of: date) -> dict[str, dict[str, Column]]:
    """Return the derived column expressions for each typed fact table."""
    return {
        "admissions": {
            "length_of_stay": whole_days_between("admit_date", "discharge_date").cast(
                "int"
            )
        },
        "emergency_visits": {"total_ed_minutes": stays.emergency_visit_minutes()},
        "billing": {"days_outstanding": money.days_outstanding(as_of)},
        "insurance_claims": {"processing_days": money.processing_days(as_of)},
        "bed_utilization": {
            "cleaning_minutes": beds.cleaning_minutes(),
            "hours_occupied": beds.hours_occupied(),
        },
    }


def _read_typed_facts(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, list[str]]:
    """Return a typed source table with one row per key, along with its partition columns."""
    df = read_table(spark, data_dir, table)
    match table:
        case "admissions":
            return (
                df.withColumns(
                    {
                        "admit_date": stays.admitted_at(),
                        "discharge_date": stays.discharged_at(),
                    }
                ),
                [],
            )
        case "emergency_visits":
            return df.distinct(), []
        case "billing":
            return df.withColumn("billing_year", year("billing_date")), ["billing_year"]
    return df, []


def warehouse_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reload five fact tables with their derived columns, and return the stored derived values in long format.

    ``target`` is a directory or a JDBC URL.
    """
    warehouse = open_warehouse(spark, target, data_dir)
    derived = derived_columns(as_of)
    require_tables(spark, data_dir, list(derived))

    def load(table: str) -> DataFrame:
        facts, partition_by = _read_typed_facts(spark, data_dir, table)
        stored = warehouse.replace(
            table, facts.withColumns(derived[table]), partition_by
        )
        unpivoted = unpivot_columns(
            stored, list(derived[table]), keep=[key_column(table)]
        )
        return unpivoted.select(lit(table), "*").toDF(
            "table_name", "row_id", "column_name", "derived_value"
        )

    return union_all(map_concurrently(spark, load, derived))


def with_reject_reason(labs: DataFrame, patients: DataFrame) -> DataFrame:
    """Parse lab timestamps, flag corrections, and set ``reject_reason`` to the first violated constraint, or null."""
    # Anti-join on patient_id alone. Orphaned IDs are usually few enough to broadcast, so wide rows aren't shuffled.
    orphaned_ids = (
        labs.select("patient_id").distinct().join(patients, "patient_id", "left_anti")
    )
    reject_rules = [
        (col("test_name").isNull(), "missing test_name"),
        (
            col("collection_datetime").isNull(),
            "missing or unreadable collection_datetime",
        ),
        (col("patient_id").isNull(), "missing patient_id"),
        (col("unknown"), "unknown patient_id"),
    ]
    flagged = lookup_join(
        with_typed_lab_times(labs),
        orphaned_ids.withColumn("unknown", lit(True)),
        "patient_id",
    )
    is_corrected = col("result_status").eqNullSafe("Corrected")
    return flagged.withColumns(
        {"reject_reason": case_when(reject_rules), "corrected": is_corrected}
    ).drop("unknown")


def winning_results(accepted: DataFrame) -> DataFrame:
    return greatest_per_key(accepted, ["result_id"], LAB_PRECEDENCE)


def lab_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the warehouse lab results table, which keeps the highest-precedence row per result across batches."""
    return MergedTable(
        spark, f"{folder}/lab_results", "collection_year", winning_results
    )


def upsert_lab_results(table: MergedTable, accepted: DataFrame) -> None:
    table.upsert(
        winning_results(
            accepted.withColumn("collection_year", year("collection_datetime"))
        )
    )


def warehouse_lab_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert lab results, then their corrections, into ``lab_results``, partitioned by collection year.

    Rows that violate a constraint are written to ``lab_results_rejected`` with the reject reason.
    """
    folder = output_folder(spark, output_dir, apart_from=data_dir)
    validated = with_reject_reason(
        read_table(spark, data_dir, "lab_results"),
        read_table(spark, data_dir, "patients"),
    )
    is_rejected = col("reject_reason").isNotNull()
    accepted = validated.filter(~is_rejected).drop("reject_reason")
    table = lab_table(spark, folder)

    def upsert_batches() -> None:
        upsert_lab_results(table, accepted.filter(~col("corrected")))
        upsert_lab_results(table, accepted.filter("corrected"))

    run_concurrently(
        spark,
        upsert_batches,
        lambda: write_table(
            validated.filter(is_rejected), f"{folder}/lab_results_rejected"
        ),
    )
    return table.current().select(
        "result_id",
        "patient_id",
        "test_name",
        "result_numeric",
        "collection_datetime",
        "resulted_datetime",
        "corrected",
    )
