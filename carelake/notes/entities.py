"""Entity extraction from notes (conditions, medications, lab tests, severity) with negation detection for conditions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from carelake.functions.numeric import is_true
from carelake.functions.phrases import extract_phrases, preceded_by
from carelake.notes.results import read_notes, upsert_by_note
from carelake.notes.vocabulary import (
    TEXT_COLUMN,
    Vocabulary,
    explode_term_matches,
    note_metadata_columns,
    read_vocabulary,
)

ENTITY_KINDS = ("condition", "medication", "lab_test", "severity")

# A condition is negated if it starts within this many characters after the end of a negation phrase.
NEGATION_WINDOW = 60

ENTITIES_TYPE = "array<struct<entity_type: string, concept: string, entity: string, mentions: bigint>>"


def with_entities(notes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each note's text with ``entities``: each surface form of a concept and its mention count."""
    entity_vocabulary = vocabulary.of_kind(*ENTITY_KINDS)
    after_negation = preceded_by(
        vocabulary.of_kind("negation").phrases, NEGATION_WINDOW
    )
    match_cols = {
        "all": extract_phrases(TEXT_COLUMN, entity_vocabulary.phrases),
        "negated": extract_phrases(
            TEXT_COLUMN, vocabulary.of_kind("condition").phrases, after_negation
        ),
    }

    def collect_mentions(entity_type: Column, count: Column) -> Column:
        fields = (
            entity_type.alias("entity_type"),
            "concept",
            col("written").alias("entity"),
            count.alias("mentions"),
        )
        return collect_list(when(count > 0, struct(*fields)))

    metadata_cols = note_metadata_columns(notes)
    affirmed = collect_mentions(col("kind"), col("found") - col("negated"))
    negated = collect_mentions(lit("negated_finding"), col("negated"))
    return (
        explode_term_matches(
            notes.withColumns(match_cols), entity_vocabulary, list(match_cols)
        )
        .groupBy(*metadata_cols, "kind", "concept", "written")
        .agg(
            count_if((col("search") == "all") & col("kind").isNotNull()).alias("found"),
            count_if((col("search") == "negated") & (col("kind") == "condition")).alias(
                "negated"
            ),
        )
        .groupBy(*metadata_cols)
        .agg(sort_array(concat(affirmed, negated)).alias("entities"))
    )


def distinct_entity_texts(entity_type: str) -> Column:
    """Return the distinct texts of a note's entities of the given type."""
    return array_distinct(
        F.filter("entities", lambda entry: entry.entity_type == entity_type).entity
    )


def note_entities(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None
) -> DataFrame:
    """Extract entities from notes, optionally for one run date, and return one row per stored note and entity.

    Upserts one row per note into ``note_entities``, with its entities as JSON, its conditions and medications, and the
    vocabulary version. Notes with null or invalid UTF-8 text are marked as unprocessed instead of failing the job.
    """
    vocabulary = read_vocabulary(spark, data_dir)
    notes_df = (
        read_notes(spark, data_dir, "note_year", run_date=run_date)
        .withColumn("processed", is_true(is_valid_utf8(TEXT_COLUMN)))
        .withColumn(TEXT_COLUMN, when(col("processed"), col(TEXT_COLUMN)))
    )
    records_df = with_entities(notes_df, vocabulary).select(
        "note_id",
        "note_year",
        to_json("entities").alias("entities_json"),
        distinct_entity_texts("condition").alias("conditions"),
        distinct_entity_texts("medication").alias("medications"),
        "processed",
        lit(vocabulary.version).alias("vocabulary_version"),
    )
    stored_df = upsert_by_note(records_df, output_dir, "note_entities")
    return stored_df.select(
        "note_id", inline(from_json("entities_json", ENTITIES_TYPE))
    )
