import re
from random import Random

import pytest

from carelake.llm.decontamination import BROADCAST_BYTES, find_contamination
from carelake.sources.workspace import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenise(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenise(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        width = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_matches_brute_force(spark, broadcast_bytes):
    rng = Random(1)
    questions = [random_text(rng, n_words) for n_words in (*range(1, 13), 40, 40)] + [
        random_text(rng, 60, 2),
        "la " * 30,
    ]
    items = [
        *enumerate([*questions, "Élan VITAL", "?!", None]),
        (3, questions[3]),
        (100, questions[12]),
    ]
    items.append((None, random_text(rng, 12)))
    texts = [
        *EDGE_CASE_TEXTS,
        "élan vital",
        "Élan, vital!",
        "la " * 5000,
        random_text(rng, 3000, 2),
        items[-1][1],
    ]
    for question in questions:
        reformatted = question.upper().replace(" ", ",\n_")
        texts += [
            question,
            f"{random_text(rng, 9)} {reformatted} x",
            apply_random_edits(rng, question, 2),
            question.partition(" ")[2],
        ]
    # An n-gram must not match across the boundary between consecutive documents.
    texts += [
        " ".join(part)
        for part in (questions[12].split()[:9], questions[12].split()[9:18])
    ]
    docs = documents(spark, [(None, text) for text in texts * 2], partitions=1)
    result_df = find_contamination(
        docs,
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [(text, *brute_force_contamination(text, items)) for text in texts] * 2
    assert_same_rows(result_df.drop("doc_id", "hit_spans"), expected)


def test_finds_shared_ngram_at_every_item_offset(spark):
    item_words = random_text(Random(2), 200).split()
    docs = documents(
        spark,
        [
            (start, f"a b {' '.join(item_words[start : start + 10])} c")
            for start in range(191)
        ],
    )
    result_df = find_contamination(
        docs, create_small_dataframe(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert [row.hit_spans for row in result_df.collect()] == [[(2, 12)]] * 191


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, -1], ids=["broadcast", "joined"]
)
def test_empty_benchmark_reports_no_contamination(spark, broadcast_bytes):
    docs = documents(spark, [(1, "some words")])
    items_df = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    result_df = find_contamination(docs, items_df, broadcast_bytes=broadcast_bytes)
    assert_same_rows(result_df, [(1, "some words", 2, 0, [], [], False)])
