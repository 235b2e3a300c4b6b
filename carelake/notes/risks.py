"""Extraction of social and behavioural risk factors from notes, with derived scores and model features."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    collect_list,
    count_if,
    exists,
    inline,
    least,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from carelake.functions.numeric import bucket_exclusive, zero_if_null
from carelake.functions.phrases import (
    contains_any,
    not_preceded_by,
    extract_number_before,
    extract_phrases,
)
from carelake.notes.results import read_notes
from carelake.notes.vocabulary import (
    TEXT_COLUMN,
    Vocabulary,
    explode_term_matches,
    note_metadata_columns,
    read_vocabulary,
)
from carelake.sources.tables import store
from carelake.sources.workspace import output_folder

# A risk factor match is ignored if one of these cues occurs in the window immediately before it.
NEGATION_CUES = (
    "denies",
    "denied",
    "no ",
    "not ",
    "without",
    "negative for",
    "absence of",
    "rules out",
)
NEGATION_WINDOW_CHARS = 80

PACK_YEARS = "pack_years"

# Exclusive upper score bound for each category.
RISK_CATEGORIES = {"Low": 20, "Moderate": 45, "High": 70}

# Factors that are social determinants of health (SDOH).
SOCIAL_FACTORS = ("homelessness", "food_insecurity", "transportation_barrier")

LIFESTYLE_FLAGS = (
    "smoking_history",
    "alcohol_use",
    "drug_use",
    "family_history",
    "obesity",
    "sedentary",
    "poor_diet",
    "medication_noncompliance",
)

MAX_MAIN_FACTORS = 5


def with_risk_factors(notes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each note's text with its ``factors``, sorted by descending weight, and its ``pack_years``.

    A factor is present if at least one of its phrases occurs without negation and none of its veto phrases occurs.
    """
    factors = vocabulary.of_kind("risk_factor")
    not_negated = not_preceded_by(NEGATION_CUES, NEGATION_WINDOW_CHARS)
    pack_year_phrases = [
        term.phrase for term in factors.terms if term.concept == PACK_YEARS
    ]

    # Rescan the text for veto phrases or the pack-year value only if the first pass found a relevant match.
    mentions_pack_years = exists(
        "affirmed", lambda match: contains_any(lower(match), pack_year_phrases)
    )
    vetoes = when(
        size("affirmed") > 0,
        extract_phrases(TEXT_COLUMN, vocabulary.of_kind("risk_veto").phrases),
    )
    with_matches = notes.withColumn(
        "affirmed", extract_phrases(TEXT_COLUMN, factors.phrases, not_negated)
    ).withColumns(
        {
            "vetoes": vetoes,
            PACK_YEARS: when(
                mentions_pack_years,
                extract_number_before(TEXT_COLUMN, pack_year_phrases, not_negated),
            ),
        }
    )

    def has_match(search: str, kind: str) -> Column:
        return count_if((col("search") == search) & (col("kind") == kind)) > 0

    passthrough_columns = [*note_metadata_columns(notes), PACK_YEARS]
    factor = struct(
        (-zero_if_null("weight")).alias("lightness"),
        "list_order",
        col("concept").alias("factor"),
        "weight",
    )
    return (
        explode_term_matches(
            with_matches,
            vocabulary.of_kind("risk_factor", "risk_veto"),
            ["affirmed", "vetoes"],
        )
        .groupBy(*passthrough_columns, "concept")
        .agg(
            (
                has_match("affirmed", "risk_factor") & ~has_match("vetoes", "risk_veto")
            ).alias("present")
        )
        .join(factors.concept_table(notes.sparkSession), "concept", "left")
        .groupBy(*passthrough_columns)
        .agg(sort_array(collect_list(when(col("present"), factor))).alias("factors"))
    )


def note_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per note and affirmed risk factor, including the number of pack-years where stated."""
    notes = with_risk_factors(
        read_notes(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return notes.select("note_id", PACK_YEARS, inline("factors")).select(
        "note_id",
        "factor",
        "weight",
        when(col("factor") == PACK_YEARS, col(PACK_YEARS)).alias(PACK_YEARS),
    )


def note_risk_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each note's risk score (0 to 100), risk category and top factors to the ``note_risks`` table.

    The score reaches 100 when the weights add up to half the number of factors in the vocabulary.
    """
    vocabulary = read_vocabulary(spark, data_dir)
    num_known_factors = max(1, len(vocabulary.of_kind("risk_factor").by_concept()))
    factor_names = col("factors.factor")
    total_weight = aggregate(
        "factors", lit(0.0), lambda acc, factor: acc + zero_if_null(factor.weight)
    )
    scores = (
        with_risk_factors(read_notes(spark, data_dir, "patient_id"), vocabulary)
        .withColumn(
            "risk_score",
            F.round(least(200 * total_weight / num_known_factors, lit(100.0)), 6),
        )
        .select(
            "note_id",
            "patient_id",
            "risk_score",
            bucket_exclusive("risk_score", RISK_CATEGORIES, "Critical").alias(
                "risk_category"
            ),
            size(factor_names).alias("n_risk_factors"),
            array_join(F.slice(factor_names, 1, MAX_MAIN_FACTORS), ", ").alias(
                "top_drivers"
            ),
            array_contains(factor_names, "smoking_current").alias("smoking_current"),
            array_contains(factor_names, "med_noncompliance").alias("noncompliant"),
            array_contains(factor_names, "fall_risk").alias("fall_risk"),
            exists(factor_names, lambda name: name.startswith("family_hx")).alias(
                "family_hx"
            ),
            exists(factor_names, lambda name: name.isin(*SOCIAL_FACTORS)).alias(
                "sdoh_flag"
            ),
        )
    )
    return store(scores, f"{output_folder(spark, output_dir)}/note_risks")


def note_lifestyle_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight lifestyle flags per note as lightweight model features. Scans the text once and ignores negation."""
    lifestyle = read_vocabulary(spark, data_dir).of_kind("lifestyle")
    phrases_by_concept = defaultdict(list)
    for phrase, term in lifestyle.implied_terms():
        phrases_by_concept[term.concept].append(phrase)

    def build_flag(concept: str) -> Column:
        return exists(
            "found", lambda phrase: phrase.isin(phrases_by_concept[concept])
        ).alias(concept)

    matches = transform(
        extract_phrases(TEXT_COLUMN, lifestyle.phrases), lambda match: lower(match)
    )
    notes = read_notes(spark, data_dir, "patient_id").withColumn("found", matches)
    return notes.select("note_id", "patient_id", *map(build_flag, LIFESTYLE_FLAGS))
