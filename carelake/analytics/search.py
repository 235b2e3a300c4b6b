"""Free-text search over all columns of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, lower, when

from carelake.sources.schemas import key_column
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

# Columns included in the preview when present in the table. The export includes all columns.
PREVIEW_COLUMNS = (
    "patient_id",
    "hospital_id",
    "admission_type",
    "admission_source",
    "discharge_status",
)


def search_rows(df: DataFrame, text: str) -> DataFrame:
    """Return rows where any column contains ``text`` (case-insensitive); ``matched_columns`` lists those columns."""
    search_term = lower(lit(text))
    matches = [
        when(lower(col(name).cast("string")).contains(search_term), name)
        for name in sorted(df.columns)
    ]
    return df.withColumn("matched_columns", concat_ws(",", *matches)).filter(
        col("matched_columns") != ""
    )


def record_search_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "admissions",
    text: str = "transfer",
) -> DataFrame:
    """Search all columns of a table for ``text``, export the matching rows to CSV and return a preview."""
    matches = search_rows(read_table(spark, data_dir, table), text)
    exported = store(
        matches, f"{output_folder(spark, output_dir)}/{table}_matches", "csv"
    )
    preview_cols = dict.fromkeys(
        [key_column(table), *PREVIEW_COLUMNS, "matched_columns"]
    )
    return exported.select(*(name for name in preview_cols if name in exported.columns))
