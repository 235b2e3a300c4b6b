"""Record timestamp expressions for the raw tables, used for freshness and retention checks."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from carelake.functions.temporal import text_date, text_time

# Maps each table to its record time column and the parser for that column.
_RECORD_TIME_COLUMNS = {
    "patients": ("registration_date", text_date),
    "admissions": ("admit_date", text_time),
    "diagnoses": ("diagnosis_date", text_date),
    "lab_results": ("collection_datetime", text_time),
    "icu_vitals": ("broker_time", col),
    "clinical_notes": ("note_datetime", col),
    "billing": ("billing_date", col),
}


def record_time(table: str) -> Column:
    """Return a raw table's record timestamp. Dates are cast to midnight and unparseable strings become null."""
    column, parse = _RECORD_TIME_COLUMNS[table]
    return parse(column).cast("timestamp")
