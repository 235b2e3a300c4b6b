"""Keyword classification of radiology findings and triage queues for urgent unsigned reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, to_date

from carelake.functions.numeric import ColumnOrName, column, case_when, is_true
from carelake.functions.phrases import contains_any
from carelake.notes.vocabulary import TEXT_COLUMN
from carelake.operators.joins import union_all
from carelake.operators.ordered import with_rank
from carelake.sources.tables import read_table
from carelake.sources.workspace import materialise

NORMAL, UNSPECIFIC, INFECTIOUS, SUSPICIOUS, MALIGNANT = range(5)

# Keywords per finding class, in precedence order: the first class that matches the report is used.
FINDING_KEYWORDS = {
    NORMAL: ("normal", "no acute", "unremarkable", "clear"),
    MALIGNANT: ("cancer", "malignant", "malignancy", "tumor", "mass", "carcinoma"),
    SUSPICIOUS: ("suspicious", "birads 4", "birads 5", "nodule", "lesion"),
    INFECTIOUS: ("pneumonia", "consolidation", "infiltrate", "effusion", "opacity"),
}


def finding_class(report: ColumnOrName) -> Column:
    """Return a report's finding class, from 0 to 4. Null or blank reports are classified as normal."""
    is_blank = ~is_true(column(report).rlike(r"(?U)\S"))
    keyword_cases = (
        (contains_any(lower(report), keywords), severity)
        for severity, keywords in FINDING_KEYWORDS.items()
    )
    return case_when([(is_blank, NORMAL), *keyword_cases], UNSPECIFIC)


def radiology_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all radiology notes and rank unsigned suspicious or malignant ones per hospital, oldest first."""
    classified = materialise(
        read_table(spark, data_dir, "clinical_notes")
        .filter(col("note_type") == "Radiology")
        .select(
            "note_id",
            "hospital_id",
            "note_datetime",
            finding_class(TEXT_COLUMN).alias("finding_class"),
            (~is_true("is_signed")).alias("pending"),
        )
        .withColumn("urgent", col("pending") & (col("finding_class") >= SUSPICIOUS))
    )
    oldest_first = ["note_datetime", "note_id"]
    queues = with_rank(
        classified.filter("urgent"),
        ["hospital_id"],
        oldest_first,
        to_date("note_datetime"),
        "queue_position",
    )
    return union_all([queues, classified.filter(~col("urgent"))]).drop("note_datetime")
