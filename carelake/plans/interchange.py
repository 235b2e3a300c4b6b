"""Export tables as batch files for other systems, and read them back so the round trip can be checked for data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.operators.joins import union_all
from carelake.session import map_concurrently
from carelake.sources.tables import FORMATS, read_raw, write_table
from carelake.sources.workspace import output_folder


def export_and_reload(df: DataFrame, table: str, output_dir: str) -> DataFrame:
    """Write a table to ``<format>/<table>`` in every format and union the reloaded rows, tagged by ``source_format``."""
    spark = df.sparkSession

    def round_trip(file_format: str) -> DataFrame:
        write_table(df, f"{output_dir}/{file_format}/{table}", file_format)
        reloaded = read_raw(spark, f"{output_dir}/{file_format}", table)
        return reloaded.select(lit(file_format).alias("source_format"), "*")

    return union_all(map_concurrently(spark, round_trip, FORMATS))


def raw_folder_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export emergency visits as Parquet, CSV and JSON Lines, and return the rows read back from each format."""
    visits = read_raw(spark, data_dir, "emergency_visits")
    return export_and_reload(
        visits, "emergency_visits", output_folder(spark, output_dir)
    ).select(
        "source_format",
        "visit_id",
        "hospital_id",
        "arrival_datetime",
        "discharge_datetime",
        "triage_level",
        "chief_complaint",
        "admitted_flag",
    )
