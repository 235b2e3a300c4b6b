"""All personal data and credentials in these tests are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.learning import BoostedTrees, Calibration, sigmoid
from carelake.llm.pii import detect_pii
from carelake.llm.pii_candidates import propose
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.tables import read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

FRAGMENTS = [
    *"@.-_+ ()\né",
    "a",
    "b.c",
    "0",
    "1.2",
    "255",
    "256",
    "0001",
    "555",
    "4111",
    "1111",
    "411111111111",
]


def brute_force_strict_pii(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "a@b.c", "1.2.3.4", "4111111111111111"]),
        max_size=25,
    ).map("".join)
)
def test_strict_spans_match_reference_regexes(text):
    assert propose(text)[0] == brute_force_strict_pii(text)


def test_redacts_based_on_format_and_context(spark, detector):
    expected_redactions = {
        "🙂 write to ann.lee@mail.example.org, or 10.0.0.7": "🙂 write to [EMAIL], or [IP]",
        "pay with 4111 1111 1111 1111\nring +1 (202) 555-0143.": "pay with [CARD]\nring [PHONE].",
        "ask ann [at] example [dot] org today": "ask [EMAIL] today",
        "or josé.müller@example.org": "or [EMAIL]",
        "we are on (202) 555-0143 all day": "we are on [PHONE] all day",
        "please call 2025550143 soon": "please call [PHONE] soon",
        "whose SSN is 219-09-9999": "whose SSN is [NATIONAL_ID]",
        "who was born 1984-03-12 in town": "who was born [BIRTH_DATE] in town",
        f'token = "{"3fa85f64b17c09de2c96" * 2}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "your order 2025550143 has left",
        "published 1984-03-12",
        f"see commit {'3fa85f64b17c09de2c96' * 2}",
    ]
    non_pii_texts += [
        "the war of 1914-1918",
        "at 12:30:45 sharp",
        "licence version 4.0.",
        *EDGE_CASE_TEXTS,
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)] * 2
    result_df = detect_pii(
        documents(spark, [(None, text) for text, _ in cases]), detector
    )
    assert_same_rows(result_df.select("text", "redacted_text"), cases)


def test_recall_and_false_positive_rate_on_held_out_examples(
    spark, medium_data, detector
):
    synthetic_df = generate_synthetic_examples(
        read_corpus(spark, medium_data, "documents"), 2000, seed=1
    )
    rows = detect_pii(
        synthetic_df.withColumnRenamed("spans", "truth"), detector
    ).collect()
    detected = [
        any(
            span.start <= true_span.start and true_span.end <= span.end
            for span in row.spans
        )
        for row in rows
        for true_span in row.truth
    ]
    assert np.mean(detected) > 0.97
    assert (
        np.mean([row.spans != row.strict_spans for row in rows if not row.truth]) < 0.02
    )


@pytest.mark.parametrize("filler", ["a", "7", "1.", "1 ", "a@", "+1", "f:"])
def test_scans_long_repetitive_input_in_linear_time(filler):
    assert ("email", 1, 8) in propose(" a@b.org " + filler * 100_000)[0]


def test_boosted_trees_learn_xor_and_calibration_recovers_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 4))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 0.5)
    trees = BoostedTrees.fit(features[:4000], labels[:4000])
    assert ((trees(features[4000:]) > 0) == labels[4000:]).mean() > 0.97
    calibration = Calibration.fit(
        features[:, 0], rng.random(6000) < sigmoid(2 * features[:, 0] - 1)
    )
    assert calibration.weights == pytest.approx([-1, 2], abs=0.15)
