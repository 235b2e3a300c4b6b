"""Helpers for building small tables and for comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.catalog import Job, load_equivalent_sql
from carelake.sources.schemas import SCHEMAS
from carelake.sources.workspace import create_small_dataframe

# Maps each sample table to its non-null columns.
SAMPLE_TABLES = {
    "patients": "patient_id",
    "admissions": "admission_id",
    "diagnoses": "diagnosis_id",
    "lab_results": "result_id",
    "icu_vitals": "event_id broker_time topic_offset topic_partition",
    "clinical_notes": "note_id clinical_text note_datetime note_type patient_id",
    "clinical_terms": "term_id concept kind phrase",
    "appointments": """appointment_id appointment_date appointment_status appointment_type doctor_id hospital_id
        patient_id specialization""",
    "billing": "invoice_id billing_date gross_amount patient_id payment_status service_date service_type",
    "insurance_claims": "claim_id claim_amount claim_status insurance_provider patient_id submission_date",
    "emergency_visits": "visit_id arrival_datetime hospital_id patient_id",
    "bed_utilization": "bed_id hospital_id occupancy_status ward",
    "staff_schedule": "schedule_id employee_id end_time shift_date shift_type start_time",
    "patient_feedback": "feedback_id patient_id survey_date",
}


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the table's declared schema, filling omitted columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in schema
    ]
    rows = list(rows)
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"Unknown column in a row of {table}"
    return pa.Table.from_pylist(rows, pa.schema(tz_naive_fields))


def make_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        (row.values() for row in arrow_table(table, rows).to_pylist()),
        SCHEMAS[table],
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as one Parquet file, and return the data directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


def append_batch_file(folder: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet batch file to a table to simulate an upstream feed, and return the data directory."""
    (folder / table).mkdir(parents=True, exist_ok=True)
    staging_path = folder / table / "_writing"
    pq.write_table(arrow_table(table, rows), staging_path)
    staging_path.rename(
        staging_path.with_name(
            f"batch-{len(list(staging_path.parent.iterdir()))}.parquet"
        )
    )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_json(path: Path):
    return json.loads(path.read_text())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in `data_dir`, and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    # Sort on non-numeric values first so that floating-point error does not reorder distinct rows.
    non_numeric_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | Decimal | int)
    ]
    numeric_values = [
        float(f"{value:.7g}") if abs(value) > 1e-9 else 0.0
        for value in row
        if isinstance(value, float | Decimal | int)
    ]
    return repr(non_numeric_values), numeric_values


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | Decimal | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(spark: SparkSession, job: Job, data_dir: str) -> None:
    columns, expected = run_sql(data_dir, load_equivalent_sql(job))
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores, dtype=float)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)
