"""Warehouse star schema: four fact tables with conformed patient, date, hospital and insurance dimensions.

Surrogate keys are derived from natural keys, so they are stable across loads without a key mapping table, and
three of the four foreign keys on a fact need no join. Null, unparseable or orphaned references map to the
dimension's unknown member, whose attributes are all null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    lit,
    md5,
    month,
    struct,
    to_json,
    trunc,
    unhex,
    when,
    year,
)

from carelake.functions import stays
from carelake.functions.numeric import zero_if_null
from carelake.functions.privacy import ERASED
from carelake.governance.policy import ERASABLE_FIELDS
from carelake.operators.joins import lookup_join, salted_join, union_all
from carelake.plans.cleaning import clean_patients
from carelake.plans.warehouse import winning_results, with_reject_reason
from carelake.session import map_concurrently
from carelake.settings import AS_OF
from carelake.sources.tables import read_table
from carelake.sources.warehouse import open_warehouse
from carelake.sources.workspace import create_small_dataframe, materialise

_INSURANCE_COLUMNS = ("insurance_provider", "insurance_plan_type")
_YEAR_PARTITIONED_TABLES = ("fact_billing", "fact_lab_results")


def _surrogate_keys() -> dict[str, Column]:
    def hash_key(*key_columns: str) -> Column:
        return unhex(md5(to_json(struct(*key_columns))))

    return {
        "patient_key": hash_key("patient_id"),
        "date_key": zero_if_null(
            year("day") * 10_000 + month("day") * 100 + dayofmonth("day")
        ),
        "hospital_key": hash_key("hospital_id"),
        "insurance_key": hash_key(*_INSURANCE_COLUMNS),
    }


def _read_source_facts(
    spark: SparkSession, data_dir: str, patients: DataFrame
) -> dict[str, DataFrame]:
    """Read each fact table's source rows with ``day`` and ``amount`` columns, leaving foreign keys unresolved."""

    def to_fact(
        df: DataFrame, day: Column, amount: Column, *extra_columns: str
    ) -> DataFrame:
        common_columns = day.cast("date").alias("day"), amount.cast("double").alias(
            "amount"
        )
        return df.select(*extra_columns, "patient_id", "hospital_id", *common_columns)

    admissions, billing, claims, labs = (
        read_table(spark, data_dir, table)
        for table in ("admissions", "billing", "insurance_claims", "lab_results")
    )
    labs = winning_results(
        with_reject_reason(labs, patients).filter(col("reject_reason").isNull())
    )
    return {
        "fact_admissions": to_fact(
            admissions,
            stays.admitted_at(),
            col("actual_cost"),
            "admission_id",
            "drg_code",
        ),
        "fact_billing": to_fact(
            billing,
            col("service_date"),
            col("gross_amount"),
            "invoice_id",
            "service_type",
        ),
        "fact_claims": to_fact(
            claims,
            col("submission_date"),
            col("claim_amount"),
            "claim_id",
            "claim_status",
            *_INSURANCE_COLUMNS,
        ),
        "fact_lab_results": to_fact(
            labs,
            col("collection_datetime"),
            lit(None),
            "result_id",
            "test_name",
            "result_numeric",
        ),
    }


def _resolve_patient_references(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Set orphaned patient IDs to null, and add any insurance columns the facts lack from the patient record."""
    missing_columns = [name for name in _INSURANCE_COLUMNS if name not in facts.columns]
    patient_lookup = patients.select(
        "patient_id", col("patient_id").alias("known_id"), *missing_columns
    )
    return (
        salted_join(facts, patient_lookup, "patient_id")
        .drop("patient_id")
        .withColumnRenamed("known_id", "patient_id")
    )


def _build_dimensions(
    patients: DataFrame, facts: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    def add_unknown_member(df: DataFrame) -> DataFrame:
        unknown_member = create_small_dataframe(
            df.sparkSession, [[None] * len(df.columns)], df.schema.toNullable()
        )
        return df.union(unknown_member)

    erased = {
        name: when(col("gdpr_erasure_flag"), ERASED).otherwise(col(name))
        for name in ERASABLE_FIELDS
    }
    cleaned_patients = clean_patients(patients.withColumns(erased), as_of).drop(
        "etl_processed_at"
    )
    date_attributes = {
        "year": year("day"),
        "quarter_start": trunc("day", "quarter"),
        "month": month("day"),
    }
    dimensions = {
        "patient": add_unknown_member(cleaned_patients),
        "date": add_unknown_member(facts.select("day"))
        .distinct()
        .withColumns(date_attributes),
        "hospital": add_unknown_member(facts.select("hospital_id")).distinct(),
        "insurance": add_unknown_member(facts.select(*_INSURANCE_COLUMNS)).distinct(),
    }
    keys = {name: key.alias(name) for name, key in _surrogate_keys().items()}
    return {
        f"dim_{name}": df.select(keys[f"{name}_key"], "*")
        for name, df in dimensions.items()
    }


def _quarterly_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarise facts by quarter, state and insurer, pre-aggregating per patient to avoid skew in the patient join."""
    facts = union_all(
        df.select(lit(name).alias("fact_table"), *_surrogate_keys(), "amount")
        for name, df in tables.items()
        if name.startswith("fact_")
    )
    with_quarter = lookup_join(
        facts, tables["dim_date"].select("date_key", "quarter_start"), "date_key"
    )
    with_insurer = lookup_join(
        with_quarter,
        tables["dim_insurance"].drop("insurance_plan_type"),
        "insurance_key",
    )
    return (
        with_insurer.groupBy(
            "fact_table", "quarter_start", "insurance_provider", "patient_key"
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .join(
            tables["dim_patient"].select("patient_key", "patient_id", "address_state"),
            "patient_key",
        )
        .groupBy("fact_table", "quarter_start", "address_state", "insurance_provider")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.sum(when(col("patient_id").isNull(), col("rows")).otherwise(0)).alias(
                "unknown_patient_rows"
            ),
            count("patient_id").alias("known_patients"),
            F.sum("amount").alias("total_amount"),
        )
    )


def warehouse_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reload the dimension and fact tables, and summarise the stored facts by quarter, state and insurer.

    Resolving an invalid foreign key never drops or duplicates a fact row. ``target`` is a directory or a JDBC URL.
    """
    warehouse = open_warehouse(spark, target, data_dir)
    patients = read_table(spark, data_dir, "patients")
    sources = _read_source_facts(spark, data_dir, patients)
    facts = map_concurrently(
        spark,
        lambda df: materialise(_resolve_patient_references(df, patients)),
        sources.values(),
    )
    tables = _build_dimensions(patients, union_all(facts), as_of)
    for name, df in zip(sources, facts):
        with_keys = df.withColumns(_surrogate_keys() | {"year": year("day")})
        tables[name] = with_keys.drop(
            "patient_id", "hospital_id", "day", *_INSURANCE_COLUMNS
        )

    def load(name: str) -> DataFrame:
        return warehouse.replace(
            name, tables[name], ["year"] if name in _YEAR_PARTITIONED_TABLES else []
        )

    return warehouse.replace(
        "quarterly_summary",
        _quarterly_summary(dict(zip(tables, map_concurrently(spark, load, tables)))),
    )
