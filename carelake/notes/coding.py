"""Keyword-based ICD-10 code suggestions for clinical notes, and their evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    from_json,
    get,
    length,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from carelake.functions.numeric import zero_if_null
from carelake.functions.phrases import extract_phrases
from carelake.notes.entities import distinct_entity_texts, with_entities
from carelake.notes.results import read_notes, upsert_by_note
from carelake.notes.vocabulary import (
    TEXT_COLUMN,
    Vocabulary,
    explode_term_matches,
    note_metadata_columns,
    read_vocabulary,
)
from carelake.operators.joins import salted_join
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder, materialise

MAX_SUGGESTIONS = 5

# Shorter notes are treated as stubs and are not coded.
MIN_CODED_CHARACTERS = 50

SUGGESTIONS_TYPE = "array<struct<icd10_code: string, confidence: double>>"


def with_suggestions(
    notes: DataFrame, vocabulary: Vocabulary, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Replace each note's text with ``suggestions``, sorted by descending confidence and then vocabulary order.

    A code's confidence is the fraction of its keywords found in the note, and must meet the code's threshold.
    """
    keywords = vocabulary.of_kind("icd_keyword")
    metadata_cols = note_metadata_columns(notes)
    confidence = col("keywords_found") / col("phrases")
    candidate = when(
        confidence >= col("weight"),
        struct((-confidence).alias("doubt"), "list_order", "concept"),
    )
    suggestions = transform(
        F.slice(sort_array(collect_list(candidate)), 1, limit),
        lambda entry: struct(
            entry.concept.alias("icd10_code"), (-entry.doubt).alias("confidence")
        ),
    )
    matches_df = notes.withColumn(
        "keywords", array_distinct(extract_phrases(TEXT_COLUMN, keywords.phrases))
    )
    return (
        explode_term_matches(matches_df, keywords, ["keywords"])
        .groupBy(*metadata_cols, "concept")
        .agg(count_distinct("phrase").alias("keywords_found"))
        .join(keywords.concept_table(notes.sparkSession), "concept", "left")
        .groupBy(*metadata_cols)
        .agg(suggestions.alias("suggestions"))
    )


def note_icd_coding(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Suggest up to five codes per note, optionally for one run date, and return one row per stored note and rank.

    Upserts one row per note into ``note_codes``, with its codes and confidences as JSON.
    """
    notes_df = read_notes(spark, data_dir, "note_year", run_date=run_date)
    coded_df = with_suggestions(notes_df, read_vocabulary(spark, data_dir))
    records_df = coded_df.select(
        "note_id", "note_year", to_json("suggestions").alias("suggestions_json")
    )
    return (
        upsert_by_note(records_df, output_dir, "note_codes")
        .select(
            "note_id",
            posexplode(from_json("suggestions_json", SUGGESTIONS_TYPE)).alias(
                "place", "suggestion"
            ),
        )
        .select("note_id", (col("place") + 1).alias("suggestion_rank"), "suggestion.*")
    )


def note_icd_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and exact-match rate of suggestions against the stay's recorded codes, by note type."""
    notes_df = read_notes(spark, data_dir, "admission_id", "note_type").filter(
        col("admission_id").isNotNull()
    )
    coded_df = with_suggestions(notes_df, read_vocabulary(spark, data_dir))
    suggested_df = materialise(
        coded_df.withColumn("codes", col("suggestions.icd10_code")).drop("suggestions")
    )
    # collect_set is bounded by the size of the code system, regardless of how many diagnosis rows a stay has.
    ground_truth_df = (
        read_table(spark, data_dir, "diagnoses")
        .filter(col("admission_id").isNotNull() & col("icd10_code").isNotNull())
        .groupBy("admission_id")
        .agg(collect_set("icd10_code").alias("truth"))
    )

    def count_hits_at_k(k: int) -> Column:
        return size(array_intersect(F.slice("codes", 1, k), "truth"))

    hits = count_hits_at_k(MAX_SUGGESTIONS)
    return (
        salted_join(suggested_df, ground_truth_df, "admission_id")
        .filter(col("truth").isNotNull())
        .groupBy("note_type")
        .agg(
            count("*").alias("notes"),
            avg(count_hits_at_k(1)).alias("precision_at_1"),
            avg(count_hits_at_k(3) / 3).alias("precision_at_3"),
            avg(hits / size("truth")).alias("recall_at_5"),
            avg(((hits == size("truth")) & (hits == size("codes"))).cast("int")).alias(
                "exact_match"
            ),
        )
    )


def note_auto_coding_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Code all notes and summarise confidence and entity counts by top-ranked diagnosis code.

    Each note's top three codes and entity counts are written to ``auto_coded_notes`` as CSV.
    """
    vocabulary = read_vocabulary(spark, data_dir)
    notes_df = read_notes(spark, data_dir, "patient_id").filter(
        length(TEXT_COLUMN) >= MIN_CODED_CHARACTERS
    )
    entities_df = with_entities(
        notes_df.drop("patient_id"),
        vocabulary.of_kind("condition", "medication", "negation"),
    )
    top_suggestion = get("suggestions", 0)
    coded_df = (
        with_suggestions(notes_df, vocabulary, limit=3)
        .join(entities_df, "note_id")
        .select(
            "note_id",
            "patient_id",
            top_suggestion.icd10_code.alias("top_icd"),
            zero_if_null(top_suggestion.confidence).alias("confidence"),
            array_join("suggestions.icd10_code", " ").alias("top_three_codes"),
            size(distinct_entity_texts("condition")).alias("conditions"),
            size(distinct_entity_texts("medication")).alias("medications"),
        )
    )
    return (
        store(coded_df, f"{output_folder(spark, output_dir)}/auto_coded_notes", "csv")
        .groupBy("top_icd")
        .agg(
            count("*").alias("notes"),
            count_distinct("patient_id").alias("patients"),
            *(
                avg(name).alias(f"avg_{name}")
                for name in ("confidence", "conditions", "medications")
            ),
        )
    )
