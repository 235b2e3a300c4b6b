"""Warehouse code lookup tables, built from the source feeds so that they cover every code in use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_like,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from carelake.functions.numeric import recode
from carelake.operators.joins import union_all
from carelake.sources.tables import (
    MissingTableError,
    deduplicate_feed,
    has_table,
    read_table,
)
from carelake.sources.warehouse import open_warehouse

# Code system -> (source table, code column, description column, category column, unit column).
CODE_SYSTEMS = {
    "diagnosis": ("diagnoses", "icd10_code", "disease_name", "disease_category", None),
    "lab_test": ("lab_results", "test_name", "test_name", "test_panel", "unit"),
    "procedure": (
        "procedures",
        "cpt_code",
        "procedure_name",
        "procedure_category",
        None,
    ),
    "medication": (
        "prescriptions",
        "medication_name",
        "generic_name",
        "drug_class",
        None,
    ),
}

# ICD-10 and CPT code formats. Lab tests and medications use free-text names, so they have no pattern.
CODE_PATTERNS = {
    "diagnosis": r"^[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?\z",
    "procedure": r"^[0-9]{4}[0-9FTU]\z",
}


def _is_well_formed(code: Column) -> Column:
    return regexp_like(code, recode("code_system", CODE_PATTERNS))


def _normalise_diagnosis_code() -> Column:
    """Trim and uppercase diagnosis codes and put a dot after the third character, if the result is well formed."""
    formatted = regexp_replace(upper(trim("code")), r"^(...)\.?(.+)", "$1.$2")
    return when(
        (col("code_system") == "diagnosis") & _is_well_formed(formatted), formatted
    ).otherwise(col("code"))


def build_code_table(occurrences: DataFrame) -> DataFrame:
    """Return one row per ``code_system`` and ``code`` with its most frequent description, category and unit.

    ``well_formed`` is false if the normalised code doesn't match its system's pattern, and null if the system has
    no pattern. ``variants`` counts the code's distinct definitions in the feed; codes with several need review.
    """
    is_complete = col("description").isNotNull() & col("category").isNotNull()
    attributes = ("description", "category", "unit")
    sort_key = struct(~is_complete, col("unit").isNull(), -col("count"), *attributes)
    return (
        occurrences.filter(col("code").isNotNull())
        .groupBy("code_system", _normalise_diagnosis_code().alias("code"), *attributes)
        .count()
        .groupBy("code_system", "code")
        .agg(
            F.min(sort_key).alias("usual"),
            F.sum("count").alias("uses"),
            count_if(is_complete).alias("variants"),
        )
        .withColumn("well_formed", _is_well_formed(col("code")))
        .select(
            "code_system",
            "code",
            "well_formed",
            *(f"usual.{name}" for name in attributes),
            "uses",
            "variants",
        )
    )


def warehouse_code_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the ``codes`` table with diagnosis, lab test, procedure and medication codes from the available feeds.

    ``target`` is a directory or a JDBC URL.
    """

    def read_codes(system: str) -> DataFrame:
        table, *columns = CODE_SYSTEMS[system]
        column_map = dict(zip(("code", "description", "category", "unit"), columns))
        df = read_table(spark, data_dir, table).withColumns(
            {
                name: col(column) if column else lit(None).cast("string")
                for name, column in column_map.items()
            }
        )
        return deduplicate_feed(df, table, *column_map).select(
            lit(system).alias("code_system"), *column_map
        )

    available = [
        system
        for system, (table, *_) in CODE_SYSTEMS.items()
        if has_table(spark, data_dir, table)
    ]
    if not available:
        raise MissingTableError(f"No feed with codes in {data_dir}")
    return open_warehouse(spark, target, data_dir).replace(
        "codes", build_code_table(union_all(map(read_codes, available)))
    )
