"""Full-text search over notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lower, size, split

from carelake.functions.numeric import all_of
from carelake.notes.vocabulary import TEXT_COLUMN, note_metadata_columns
from carelake.sources.tables import read_table


def filter_notes_by_keywords(notes: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return notes that contain all keywords (whole-word, case-insensitive), with the total match count as ``hits``."""
    keywords = sorted({word.lower() for word in words})
    if not keywords:
        raise ValueError("A search needs at least one word")
    # A cheap substring prefilter drops most notes before tokenisation.
    candidates = notes.withColumn(TEXT_COLUMN, lower(TEXT_COLUMN)).filter(
        all_of(col(TEXT_COLUMN).contains(word) for word in keywords)
    )
    hits = F.filter(
        split(TEXT_COLUMN, r"[^\p{L}\p{N}]+"), lambda token: token.isin(keywords)
    )
    return (
        candidates.select(*note_metadata_columns(notes), hits.alias("hits"))
        .filter(size(array_distinct("hits")) == len(keywords))
        .withColumn("hits", size("hits").cast("long"))
    )


def note_keyword_search(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = ("sepsis", "lactate")
) -> DataFrame:
    """Find notes that contain all the given words. There is no stemming, and negation is ignored."""
    notes = read_table(spark, data_dir, "clinical_notes")
    return filter_notes_by_keywords(
        notes.select(
            "note_id", "patient_id", "note_type", "note_datetime", TEXT_COLUMN
        ),
        words,
    )
