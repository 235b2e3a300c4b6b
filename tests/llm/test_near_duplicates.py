from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.near_duplicates import (
    _PartitionedSimilarityJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from carelake.llm.set_skipping import SkippingJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_near_duplicates(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = ascii_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
    neighbours = {
        a: {b for b in shingles if is_similar(shingles[a], shingles[b], threshold)}
        - {a}
        for a in shingles
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        component_ids = {
            doc_id: min(component_ids[node] for node in (doc_id, *neighbours[doc_id]))
            for doc_id in shingles
        }
    return [
        (doc_id, len(shingles[doc_id]), len(neighbours[doc_id]), component_ids[doc_id])
        for doc_id in shingles
    ]


def find_similar_pairs(
    sets: list[set], threshold: Fraction, join_cls: type = SkippingJoin
) -> list[tuple[int, int]]:
    sizes = np.array(list(map(len, sets)))
    tokens = np.concatenate(list(map(sorted, sets)))
    links = join_cls(sizes, sizes, tokens, tokens, threshold).links(
        sizes > 0, sizes > 0
    )
    return sorted(
        (probe, neighbour) for probe, neighbours in links for neighbour in neighbours
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_skipping_join_returns_each_similar_pair_exactly_once(sets, threshold_tenths):
    sets, threshold = sorted(sets, key=len), Fraction(threshold_tenths, 10)
    pairs = [(i, j) for i in range(len(sets)) for j in range(i)]
    assert find_similar_pairs(sets, threshold) == [
        (a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold)
    ]


def test_skipping_join_reuses_overlap_counts_for_similar_sets():
    computed_overlaps = []

    class SpyJoin(SkippingJoin):
        def _complete(self, overlaps, leader, candidates):
            computed_overlaps.extend(candidates[overlaps[candidates] < 0])
            super()._complete(overlaps, leader, candidates)

    similar_sets = [set(range(200)) - {missing} for missing in range(100)]
    assert (
        len(find_similar_pairs(similar_sets, Fraction(85, 100), SpyJoin))
        == 100 * 99 // 2
    )
    assert len(computed_overlaps) == 99


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(4, "0.85", 512), (5, "0.8", 8), (1, "0.5", 20)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, block_sets
):
    rng = Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 70)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        "Two  WORDS",
        "two words",
        "two words more",
        "É",
        "é",
    ]
    texts += ["go " * 40, "go " * 9]
    texts += [
        apply_random_edits(rng, original, rng.randrange(7)) for _ in range(70)
    ] + [original.upper()] * 20
    texts += [f"{passage} {random_text(rng, rng.randrange(20))}" for _ in range(30)]
    texts += [
        long_text := random_text(rng, 8000),
        apply_random_edits(rng, long_text, 50),
        *(random_text(rng, 40) for _ in range(20)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), width, float(threshold), block_sets
    )
    assert_same_rows(
        clusters_df.drop("text"),
        brute_force_near_duplicates(rows, width, Fraction(threshold)),
    )


def test_deduplicates_across_distant_blocks_of_skewed_bucket(spark):
    rng = Random(4)
    passage = random_text(rng, 100)
    suffixes = [random_text(rng, 20) for _ in range(40)]
    # The shared passage makes all texts candidates, but a text with a long suffix only matches the one sharing it.
    texts = [
        f"{passage} {suffix}{ending}" for suffix in suffixes for ending in ("", " end")
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(6, 22))}" for _ in range(80)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = {
        (component_id,)
        for *_, component_id in brute_force_near_duplicates(rows, 5, Fraction("0.8"))
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows), block_sets=4).select("doc_id"),
        expected,
    )


def test_deduplicates_large_cluster_without_joining_all_block_pairs(spark, monkeypatch):
    joined_block_counts = []
    original_links = _PartitionedSimilarityJoin._links

    def spy_links(join, blocked_df, start, end):
        joined_block_counts.extend(
            n_blocks for (n_blocks,) in blocked_df.select(end - start).collect()
        )
        return original_links(join, blocked_df, start, end)

    monkeypatch.setattr(_PartitionedSimilarityJoin, "_links", spy_links)
    original = random_text(Random(5), 100)
    docs = documents(
        spark, [(doc_id, f"{original} copy{doc_id}") for doc_id in range(400)]
    )
    assert_same_rows(drop_near_duplicates(docs, block_sets=20).select("doc_id"), [(0,)])
    assert max(joined_block_counts) == 3


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (n, " ".join(f"{prefix}{i}" for i in range(n)))
        for prefix, n in zip("aabb", (17, 20, 21, 25))
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows), 1, 0.85)
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"),
        [(17, 17), (20, 17), (21, 21), (25, 25)],
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = random_text(Random(2), 100)
    text_b = random_text(Random(3), 100)
    rows = [
        (5, text_a),
        (3, text_a + " end"),
        (3, text_a + " end"),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (7, ""),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, (9, None)]))
    assert_same_rows(
        deduplicated_df,
        [(3, text_a + " end"), (None, text_b), (7, ""), (8, ""), (9, None)],
    )
