"""Tests for clinical note processing. All notes and terms are synthetic."""

from datetime import date, datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from carelake.notes.coding import note_auto_coding_report, note_icd_coding
from carelake.notes.entities import note_entities
from carelake.notes.radiology import radiology_triage
from carelake.notes.risks import (
    note_lifestyle_flags,
    note_risk_factors,
    note_risk_scores,
)
from carelake.notes.search import note_keyword_search
from carelake.notes.sections import note_sections
from carelake.notes.summaries import (
    note_extractive_summary,
    note_key_findings,
    with_summary,
)
from carelake.sources.snapshots import SnapshotTable
from tests import brute_force
from tests.support import arrow_table, assert_same_rows, read_rows, write_tables

# Covers nested, overlapping and duplicate phrases, phrases shared by several concepts, mixed case and punctuation.
TERMS = [
    dict(zip(("term_id", "kind", "concept", "phrase", "weight"), (term_id, *term)))
    for term_id, term in enumerate(
        [
            ("condition", "chest", "chest", None),
            ("condition", "angina", "Chest pain", None),
            ("condition", "angina", "chest pain", None),
            ("condition", "pain", "pain", None),
            ("condition", "sign", "sign", None),
            ("condition", "naught", "no", None),
            ("condition", "nothing", "", None),
            ("condition", "oedema", "œdème", None),
            ("lab_test", "film", "chest X-ray", None),
            ("lab_test", "potassium", "K+", None),
            ("lab_test", "potassium", "(k+) level", None),
            ("medication", "relief", "pain relief", None),
            ("severity", "repeated", "la la", None),
            ("negation", "negation", "no", None),
            ("negation", "negation", "no sign of", None),
            ("negation", "negation", "r/o", None),
            ("negation", "negation", "zero pain today", None),
            ("risk_factor", "pack_years", "pack-year", 0.7),
            ("risk_factor", "pack_years", "pack-years", None),
            ("risk_factor", "smoking_current", "smoker", 0.2),
            ("risk_factor", "smoking_current", "smokes", 0.9),
            ("risk_factor", "family_hx_cancer", "smoker mother", 0.7),
            ("risk_factor", "homelessness", "no fixed abode", None),
            ("risk_veto", "smoking_current", "never smoker", None),
            ("lifestyle", "smoking_history", "smoker", None),
            ("lifestyle", "family_history", "smoker mother", None),
            ("icd_keyword", "R07.9", "chest", 0.5),
            ("icd_keyword", "R07.9", "CHEST", 0.1),
            ("icd_keyword", "R07.9", "chest pain", None),
            ("icd_keyword", "I20.9", "chest pain", 0.0),
            ("icd_keyword", "I20.9", "", 0.0),
            ("icd_keyword", "R52", "pain", None),
            ("section", "physical_exam", "Exam", None),
            ("section", "physical_exam", "Examination", None),
            ("section", "plan", "Plan", None),
            ("section", "plan", "Plan of care", None),
            ("section", "labs", "Lab exam", None),
            ("stop_word", "stop_word", "of", None),
        ]
    )
]

FILLERS = [
    "denies",
    "piano",
    "12",
    "3.5",
    "1.2.3",
    "é",
    "x" * 25,
    "🙂" * 20,
    "urgent",
    "sepsis",
    "lactate",
    "a b c d e f g h i",
]
SEPARATORS = [" "] * 8 + [
    "",
    "_",
    "-",
    "\n",
    "\r\n",
    "\n  ",
    ". ",
    "?!",
    ":",
    " ：\t",
    "𐐀",
]


def make_note(number: int, text: str | None, day: int = 1) -> dict:
    return {
        "note_id": f"N{number:04}",
        "note_datetime": datetime(2024, 5, day),
        "clinical_text": text,
    }


@pytest.fixture(scope="module")
def notes() -> list[dict]:
    rng = Random(1)
    words = [term["phrase"] for term in TERMS] + FILLERS * 2

    def generate_text() -> str:
        sampled_words = rng.choices(words, k=rng.choice([0, 1, 5, 30, 120]))
        return "".join(
            rng.choice([word, word, word.upper()]) + rng.choice(SEPARATORS)
            for word in sampled_words
        )

    edge_cases = [
        f"r/o{filler * gap} pain" for gap in (59, 60) for filler in ("-", "🙂")
    ]
    edge_cases += [
        f"denies{filler * gap} smoker" for gap in (73, 74) for filler in ("-", "🙂")
    ]
    edge_cases += [
        f"not 9 pack-years{'-' * 80} 1.2.3\npack-years, 7 pack-year",
        "Plan " + "é" * 600,
        "pain " * 12_000 + "K+",
    ]
    return [
        make_note(number, text)
        for number, text in enumerate(
            [*edge_cases, *(generate_text() for _ in range(400))]
        )
    ]


@pytest.fixture(scope="module")
def awkward_data(notes, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("notes"), clinical_notes=notes, clinical_terms=TERMS
    )


def test_entities_match_brute_force(spark, notes, awkward_data):
    expected = [
        (note["note_id"], *row)
        for note in notes
        for row in brute_force.entities(note["clinical_text"], TERMS)
    ]
    assert_same_rows(note_entities(spark, awkward_data), expected)


def test_risk_factors_match_brute_force(spark, notes, awkward_data):
    expected = [
        (note["note_id"], *row)
        for note in notes
        for row in brute_force.risk_factors(note["clinical_text"], TERMS)
    ]
    assert_same_rows(note_risk_factors(spark, awkward_data), expected)


@pytest.mark.parametrize("data", ["awkward_data", "rough_data"])
def test_summaries_match_brute_force_tf_idf(spark, request, data):
    data_dir = request.getfixturevalue(data)
    terms = read_rows(data_dir, "clinical_terms")
    all_notes = read_rows(data_dir, "clinical_notes")
    stop_words = {
        term["phrase"].lower() for term in terms if term["kind"] == "stop_word"
    }
    expected = [
        (
            note["note_id"],
            *brute_force.extractive_summary(note["clinical_text"], stop_words),
        )
        for note in all_notes
    ]
    assert_same_rows(note_extractive_summary(spark, data_dir), expected)


@pytest.mark.parametrize("count", [0, 1_000, 4_000])
def test_summary_partition_size_stays_bounded_as_note_count_grows(
    spark, monkeypatch, count
):
    text = " ".join(f"The wound was dressed on day {day}." for day in range(10, 16))
    monkeypatch.setattr("carelake.notes.summaries.TASK_TEXT_BYTES", 100 * len(text))
    df = spark.range(count).select(
        col("id").cast("string").alias("note_id"), lit(text).alias("clinical_text")
    )
    partitions = with_summary(df, ["the"]).rdd.glom().collect()
    assert all(len(rows) <= 150 for rows in partitions)
    expected = brute_force.extractive_summary(text, {"the"})
    assert_same_rows(
        (row for rows in partitions for row in rows),
        [(str(number), *expected) for number in range(count)],
    )


def test_daily_runs_append_notes_and_reruns_overwrite_them(spark, tmp_path):
    def run_coding(texts: list[str], day: int):
        input_notes = [
            make_note(number, text, day=number + 1) for number, text in enumerate(texts)
        ]
        data_dir = write_tables(
            tmp_path / f"in-{texts[0]}-{day}",
            clinical_notes=input_notes,
            clinical_terms=TERMS,
        )
        return note_icd_coding(
            spark, data_dir, output_dir=str(tmp_path), run_date=date(2024, 5, day)
        )

    first = ("N0000", 1, "R07.9", 0.5)
    second = ("N0001", 1, "R07.9", 0.5)
    assert_same_rows(run_coding(["chest", "chest"], day=1), [first])
    assert_same_rows(run_coding(["chest", "chest"], day=2), [first, second])
    assert_same_rows(run_coding(["amended", "chest"], day=1), [second])


def test_unreadable_notes_are_flagged_and_valid_notes_are_processed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", clinical_terms=TERMS)
    # The second text is deliberately invalid UTF-8.
    texts = pa.array([b"pain relief", b"pain \xff", None, b""]).view(pa.string())
    table = arrow_table(
        "clinical_notes", [make_note(number, None) for number in range(4)]
    )
    pq.write_table(
        table.drop_columns("clinical_text").append_column("clinical_text", texts),
        f"{data_dir}/clinical_notes.parquet",
    )

    note_entities(spark, data_dir, output_dir=str(tmp_path))
    stored_rows = (
        SnapshotTable(spark, f"{tmp_path}/note_entities", "note_year")
        .read()
        .orderBy("note_id")
        .collect()
    )
    assert [
        (row.processed, row.conditions, row.medications) for row in stored_rows
    ] == [
        (True, ["pain"], ["pain relief"]),
        (False, [], []),
        (False, [], []),
        (True, [], []),
    ]
    assert len({row.vocabulary_version for row in stored_rows}) == 1


def test_coding_report_exports_codes_per_note(spark, tmp_path):
    input_notes = [
        make_note(0, "Chest pain since the morning, eased by pain relief at home."),
        make_note(1, "chest pain"),
    ]
    data_dir = write_tables(
        tmp_path / "in", clinical_notes=input_notes, clinical_terms=TERMS
    )
    note_auto_coding_report(spark, data_dir, output_dir=str(tmp_path))
    exported_df = spark.read.csv(f"{tmp_path}/auto_coded_notes", header=True)
    assert_same_rows(
        exported_df.select("note_id", "top_three_codes", "conditions", "medications"),
        [("N0000", "R07.9 I20.9", "3", "1")],
    )


def test_urgent_reports_are_queued_per_hospital_oldest_first(spark, tmp_path):
    reports = [
        ("A MASSive lesion", "H1", 9, None, (4, 2)),
        ("small nodule", "H1", 2, False, (3, 1)),
        ("small nodule", "H1", 1, True, (3, None)),
        ("BIRADS 4", None, 9, False, (3, 1)),
        ("abnormal mass", "H1", 1, False, (0, None)),
        ("effusion", "H1", 1, False, (2, None)),
        ("old fracture", "H1", 1, False, (1, None)),
        (" \n", "H1", 1, False, (0, None)),
    ]
    input_notes = [
        make_note(number, text, day)
        | {"note_type": "Radiology", "hospital_id": hospital, "is_signed": signed}
        for number, (text, hospital, day, signed, _) in enumerate(reports)
    ]
    triaged_df = radiology_triage(
        spark, write_tables(tmp_path, clinical_notes=input_notes)
    ).orderBy("note_id")
    assert [
        (row.finding_class, row.queue_position) for row in triaged_df.collect()
    ] == [report[-1] for report in reports]


def test_headers_at_same_offset_produce_separate_sections(spark, tmp_path):
    headers = {"assessment": "assessment", "plan": "assessment and plan"}
    terms = [
        {"term_id": n, "kind": "section", "concept": c, "phrase": p}
        for n, (c, p) in enumerate(headers.items())
    ]
    notes = [
        make_note(0, "Assessment and plan: " + "x" * 600),
        make_note(1, "Assessment and plan:\nRest\nDone"),
    ]
    assert_same_rows(
        note_sections(
            spark, write_tables(tmp_path, clinical_notes=notes, clinical_terms=terms)
        ).drop("note_id"),
        [
            ("assessment", "and plan: " + "x" * 490),
            ("plan", "x" * 500),
            ("assessment", "and plan:"),
            ("plan", "Rest"),
        ],
    )
