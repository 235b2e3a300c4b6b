"""Header-based section segmentation of clinical notes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    replace,
)

from carelake.functions.phrases import build_phrase_pattern, strip_whitespace
from carelake.notes.results import read_notes
from carelake.notes.vocabulary import (
    TEXT_COLUMN,
    Vocabulary,
    note_metadata_columns,
    read_vocabulary,
)

# Sections whose headers are often written without a colon.
COLON_OPTIONAL_SECTIONS = ("assessment", "plan")

# Section content is truncated to this length.
MAX_CONTENT_CHARS = 500

# Content ends at the next line that starts with a letter. Indented lines and list items are continuation lines.
_CONTENT_PATTERN = rf"(?:[^\n]|\n(?![A-Za-z])){{0,{MAX_CONTENT_CHARS}}}+"


def sections(notes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per note and detected ``section``, with the ``content`` after the section's first header.

    A single pass extracts every passage that starts with a header; each section then takes its first match.
    """
    terms = vocabulary.of_kind("section").terms
    colon_required = {
        term.concept: term.concept not in COLON_OPTIONAL_SECTIONS for term in terms
    }

    def build_header_pattern(needs_colon: bool, section: str | None = None) -> str:
        header_phrases = [
            t.phrase
            for t in terms
            if colon_required[t.concept] == needs_colon and section in (None, t.concept)
        ]
        return rf"{build_phrase_pattern(header_phrases)}\s*+[:：]{'' if needs_colon else '?+'}\s*+"

    def extract_content(section: str) -> Column:
        header_pattern = rf"^{build_header_pattern(colon_required[section], section)}"
        first_passage = get(
            F.filter("passages", lambda passage: passage.rlike(header_pattern)), 0
        )
        return regexp_extract(first_passage, f"{header_pattern}({_CONTENT_PATTERN})", 1)

    # Several headers may match at the same offset, so capture enough text for the longest one plus its content.
    max_header_length = max((len(term.phrase) for term in terms), default=0)
    capture_pattern = (
        rf"(?s:.{{0,{max_header_length}}}+\s*+[:：]?+\s*+.{{0,{MAX_CONTENT_CHARS}}}+)"
    )
    passage_pattern = f"(?={build_header_pattern(True)}|{build_header_pattern(False)})(?=({capture_pattern}))"
    contents = map_from_arrays(
        lit(list(colon_required)), array(*map(extract_content, colon_required))
    )
    return (
        notes.withColumn(
            "passages", regexp_extract_all(TEXT_COLUMN, lit(passage_pattern), 1)
        )
        .select(
            *note_metadata_columns(notes),
            explode(contents.cast("map<string, string>")).alias("section", "content"),
        )
        .filter(col("content").isNotNull())
        .withColumn(
            "content", strip_whitespace(replace("content", lit("\n"), lit(" ")))
        )
    )


def note_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every note into sections by header, such as chief complaint, exam and plan."""
    return sections(read_notes(spark, data_dir), read_vocabulary(spark, data_dir))
