"""Note summarisation: extractive summaries, key findings and critical keywords."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode_outer,
    get,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from carelake.functions.keys import prepend_key_hash
from carelake.functions.numeric import zero_if_null
from carelake.functions.phrases import build_phrase_pattern, split_sentences
from carelake.notes.results import read_notes, upsert_by_note
from carelake.notes.vocabulary import (
    TEXT_COLUMN,
    note_metadata_columns,
    read_vocabulary,
)

# A text segment must exceed these lengths to qualify as a summary sentence or a finding, respectively.
SENTENCE_LENGTH_THRESHOLD = 15
FINDING_LENGTH_THRESHOLD = 20

MAX_FINDINGS = 5

# Target text size per task. Counting and sorting the tokens takes roughly 70 times this much memory.
TASK_TEXT_BYTES = 4_000_000

# Keywords that mark a sentence as a finding.
FINDING_MARKERS = (
    "elevated",
    "decreased",
    "abnormal",
    "critical",
    "urgent",
    "rule out",
    "consistent with",
    "suggestive of",
    "diagnosis",
    "recommend",
    "ordered",
    "started",
    "initiated",
    "increased",
    "worsening",
)

# Critical keywords in descending order of severity.
CRITICAL_KEYWORDS = (
    "sepsis",
    "hemorrhage",
    "stroke",
    "MI",
    "STEMI",
    "arrest",
    "critical",
    "urgent",
    "elevated troponin",
    "respiratory failure",
    "hypotension",
    "altered mental",
)

_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _filter_longer_than(segments: Column | str, length_threshold: int) -> Column:
    return F.filter(segments, lambda segment: length(segment) > length_threshold)


def _repartition_by_text_size(notes: DataFrame) -> DataFrame:
    """Repartition notes by id, deriving the partition count from total text size, with at least one per core.

    By default Spark sizes partitions by compressed bytes, which is a poor estimate of the tokenised size.
    """
    text_bytes = notes.agg(F.sum(octet_length(TEXT_COLUMN))).first()[0] or 0
    num_cores = notes.sparkSession.sparkContext.defaultParallelism
    return notes.repartition(
        max(num_cores, math.ceil(text_bytes / TASK_TEXT_BYTES)), "note_id"
    )


def _score_sentences(notes: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each sentence's index (``place``) and ``score``, its TF-IDF cosine similarity to the whole note.

    The corpus is the note's sentences plus its full text. Tokens never span segments, so full-text counts are
    the sum over all segments. Segments too short to be sentences are grouped under a null ``place``.
    """
    tokens = F.filter(
        regexp_extract_all(lower("piece"), lit(_TOKEN_PATTERN), 0),
        lambda token: ~token.isin(stop_words),
    )
    token_counts = (
        notes.select(
            "note_id", "sentence_count", posexplode("pieces").alias("place", "piece")
        )
        .withColumn(
            "place", when(length("piece") > SENTENCE_LENGTH_THRESHOLD, col("place"))
        )
        .select(
            "note_id", "sentence_count", "place", explode_outer(tokens).alias("token")
        )
        .groupBy("note_id", "sentence_count", "token", "place")
        .agg(count("token").alias("count"))
    )
    token_window = Window.partitionBy(prepend_key_hash("note_id", "token"))
    num_documents = col("sentence_count") + 1
    document_frequency = count("place").over(token_window) + 1
    weights = token_counts.withColumns(
        {
            "rarity": 1 + log((1 + num_documents) / (1 + document_frequency)),
            "count_in_note": F.sum("count").over(token_window),
        }
    )
    sentence_tfidf = col("count") * col("rarity")
    note_tfidf = col("count_in_note") * col("rarity")
    dot_products = weights.groupBy("note_id", "place").agg(
        F.sum(sentence_tfidf * note_tfidf).alias("dot"),
        F.sum(sentence_tfidf * sentence_tfidf).alias("square"),
    )
    note_squared_norm = F.sum("dot").over(Window.partitionBy("note_id"))
    cosine = zero_if_null(try_divide("dot", sqrt("square") * sqrt(note_squared_norm)))
    return dot_products.select(
        "note_id", "place", F.round(cosine, 9).alias("score")
    ).filter(col("place").isNotNull())


def with_summary(
    notes: DataFrame, stop_words: Sequence[str], sentences: int = 4
) -> DataFrame:
    """Replace each note's text with its ``sentence_count`` and a ``summary`` of its top sentences in original order.

    Notes with at most ``sentences`` sentences use their full text as the summary. Notes are measured and then
    repartitioned by id, so token counting is partition-local and the text per task stays bounded as the table grows.
    """
    segmented = (
        _repartition_by_text_size(notes)
        .withColumn("pieces", split_sentences(TEXT_COLUMN))
        .withColumn(
            "sentence_count",
            size(_filter_longer_than("pieces", SENTENCE_LENGTH_THRESHOLD)),
        )
    )
    rank_window = Window.partitionBy("note_id").orderBy(desc("score"), desc("place"))
    top_sentences = (
        _score_sentences(
            segmented.filter(col("sentence_count") > sentences), stop_words
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= sentences)
        .groupBy("note_id")
        .agg(sort_array(collect_list("place")).alias("places"))
    )
    summary = concat(
        array_join(transform("places", lambda index: get("pieces", index)), ". "),
        lit("."),
    )
    return segmented.join(top_sentences, "note_id", "left").select(
        *note_metadata_columns(notes),
        "sentence_count",
        coalesce(summary, TEXT_COLUMN).alias("summary"),
    )


def with_key_findings(notes: DataFrame) -> DataFrame:
    """Replace each note's text with its first findings, critical keyword count, most severe keyword and word count."""
    sentences = _filter_longer_than(
        split_sentences(TEXT_COLUMN), FINDING_LENGTH_THRESHOLD
    )
    findings = F.filter(
        sentences,
        lambda sentence: sentence.rlike(build_phrase_pattern(FINDING_MARKERS)),
    )
    critical_matches = [
        when(col("lowered").contains(word.lower()), word) for word in CRITICAL_KEYWORDS
    ]
    return (
        notes.withColumn("lowered", lower(TEXT_COLUMN))
        .withColumn("dangers", array_compact(array(*critical_matches)))
        .select(
            *note_metadata_columns(notes),
            array_join(F.slice(findings, 1, MAX_FINDINGS), " | ").alias("key_findings"),
            size("dangers").alias("risk_count"),
            get("dangers", 0).alias("top_risk"),
            regexp_count(TEXT_COLUMN, lit(r"\S+")).alias("word_count"),
        )
    )


def note_extractive_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    sentences: int = 4,
) -> DataFrame:
    """Upsert extractive summaries into ``note_summaries``, for all notes or only those from ``run_date``."""
    stop_words = read_vocabulary(spark, data_dir).of_kind("stop_word").phrases
    summaries = with_summary(
        read_notes(spark, data_dir, "note_year", run_date=run_date),
        stop_words,
        sentences,
    )
    return upsert_by_note(summaries, output_dir, "note_summaries").drop("note_year")


def note_key_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert key findings, critical keywords and word counts into ``note_findings``, for all notes or one day's."""
    findings = with_key_findings(
        read_notes(spark, data_dir, "note_year", run_date=run_date)
    )
    return upsert_by_note(findings, output_dir, "note_findings").drop("note_year")
