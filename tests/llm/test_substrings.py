from random import Random

import pytest

from carelake.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = ascii_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


def dedup(spark, rows, *options):
    return remove_repeated_passages(documents(spark, rows), *options).drop(
        "text", "removed_spans"
    )


@pytest.mark.parametrize(
    ("window", "minimiser_words", "heavy_runs"),
    [(20, 4, 512), (20, 4, 0), (5, 5, 20), (7, 1, 20)],
)
def test_matches_brute_force_regardless_of_minimiser_splitting(
    spark, window, minimiser_words, heavy_runs
):
    rng = Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, n % 30)}\n{passage}\t{random_text(rng, n // 2)}"
            for n in range(60)
        ),
        *(apply_random_edits(rng, original, n_edits) for n_edits in range(12)),
        *(random_text(rng, 300, vocabulary=2) for _ in range(5)),
        "echo " * 3000,
        f"{random_text(rng, 30_000)} {original.upper()} {original}",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        dedup(spark, rows, window, minimiser_words, heavy_runs),
        brute_force_substring_dedup(rows, window),
    )


def test_keeps_repeated_passage_one_word_shorter_than_window(spark):
    passage = random_text(Random(2), 20)
    rows = [
        (1, f"a {passage} b"),
        (2, f"c {passage.partition(' ')[2]} d"),
        (3, f"e f {passage} g"),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.removed_spans for row in result] == [[], [], [(2, 22)]]
    assert result[2].kept_text == "e f g"


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a = random_text(Random(3), 30)
    text_b = random_text(Random(4), 25)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (None, text_a),
    ]
    unchanged_rows = [
        (1, 30, 0, text_a),
        (1, 30, 0, text_a),
        (2, 25, 0, text_b),
        (None, 25, 0, text_b),
        (None, 30, 0, text_a),
    ]
    assert_same_rows(
        dedup(spark, rows), [*unchanged_rows, (2, 30, 30, ""), (2, 30, 30, "")]
    )
