"""Patient insurance coverage history, stored as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelake.functions.temporal import day_start
from carelake.operators.versions import (
    init_scd2_history,
    greatest_per_key,
    merge_scd2_versions,
)
from carelake.sources.snapshots import SnapshotTable
from carelake.sources.tables import read_table
from carelake.sources.workspace import output_folder

COVERAGE_COLUMNS = ("insurance_provider", "insurance_plan_type")


class HistoryTable:
    """A stored SCD2 table. A merge rewrites the current versions; closed versions are append-only."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, tracked_columns: Sequence[str]
    ):
        self.key = key
        self.tracked = tracked_columns
        self._table = SnapshotTable(spark, path, "scd_is_current")

    def merge(self, batch: DataFrame, effective_date: date) -> None:
        """Merge a batch with one row per key as of the start of ``effective_date``, skipping dates already applied."""
        batch_id = effective_date.toordinal()
        if self._table.has_applied(batch_id):
            return
        current = self._table.slices("true")
        if current:
            df = merge_scd2_versions(
                self._table.read(current),
                batch,
                self.key,
                self.tracked,
                day_start(effective_date),
            )
        else:
            df = init_scd2_history(batch, day_start(effective_date))
        self._table.commit(df, replacing=current, batch=batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def get_latest_coverage(claims: DataFrame) -> DataFrame:
    """Return the coverage from each patient's most recently submitted claim."""
    order_by = ["submission_date", "claim_id"]
    latest = greatest_per_key(
        claims.select("patient_id", *order_by, *COVERAGE_COLUMNS),
        ["patient_id"],
        order_by,
    )
    return latest.drop(*order_by)


def patient_history_scd2(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_year: int = 2021,
    last_year: int = 2024,
) -> DataFrame:
    """Build each patient's SCD2 coverage history from claims in yearly batches.

    Each batch takes effect on 1 January of the following year. The first batch also includes all earlier claims,
    and the last batch all later ones. An interrupted run resumes at the batch it was merging.
    """
    claims = read_table(spark, data_dir, "insurance_claims")
    history = HistoryTable(
        spark,
        f"{output_folder(spark, output_dir)}/cover_history",
        "patient_id",
        COVERAGE_COLUMNS,
    )
    submission_date = col("submission_date")
    for year in range(first_year, last_year + 1):
        next_year_start = date(year + 1, 1, 1)
        batch = (
            claims
            if year == first_year
            else claims.filter(submission_date >= date(year, 1, 1))
        )
        batch = (
            batch
            if year == last_year
            else batch.filter(submission_date < next_year_start)
        )
        history.merge(get_latest_coverage(batch), next_year_start)
    validity_columns = ("scd_valid_from", "scd_valid_to", "scd_is_current")
    return history.read().select(
        "patient_id", "scd_version", *COVERAGE_COLUMNS, *validity_columns
    )
