"""Helpers for reading a run's input notes and upserting its results into tables keyed by note."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from carelake.functions.temporal import in_period
from carelake.notes.vocabulary import TEXT_COLUMN
from carelake.operators.versions import greatest_per_key
from carelake.sources.snapshots import MergedTable
from carelake.sources.tables import read_spread
from carelake.sources.workspace import output_folder


def read_notes(
    spark: SparkSession, data_dir: str, *columns: str, run_date: date | None = None
) -> DataFrame:
    """Read note ids, text and ``columns``, optionally for one ``run_date``. ``columns`` may include ``note_year``."""
    notes = read_spread(spark, data_dir, "clinical_notes")
    if run_date is not None:
        notes = notes.filter(in_period("note_datetime", run_date, run_date))
    return notes.withColumn("note_year", year("note_datetime")).select(
        "note_id", *columns, TEXT_COLUMN
    )


def upsert_by_note(
    results: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Upsert one row per note into a table partitioned by ``note_year`` and return the updated table."""
    spark = results.sparkSession
    keep_latest = partial(greatest_per_key, key=["note_id"], precedence=["run_number"])
    table = MergedTable(
        spark,
        f"{output_folder(spark, output_dir)}/{table_name}",
        "note_year",
        keep_latest,
    )
    table.upsert(results.withColumn("run_number", lit(table.next_update)))
    return table.current().drop("run_number")
