"""Detect benchmark contamination in training text using winnowing (Schleimer, Wilkerson and Aiken).

In each sliding window of words, the n-gram with the minimum hash is selected as a *fingerprint*. Two texts that
share a full window select the same n-gram from it, so joining on fingerprints has no false negatives. Each
candidate match is then extended word by word to eliminate false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from carelake.llm import batches
from carelake.llm.batches import counts_to_offsets, owners, expand_ranges, to_utf8_bytes
from carelake.llm.tables import total_text_bytes
from carelake.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    sliding_reduce,
)
from carelake.sources.workspace import materialise

# Broadcast threshold for benchmark text, giving an index of about 100 MB. Larger benchmarks use a shuffle join.
BROADCAST_BYTES = 12 * 1024 * 1024

_HIT_BATCH_SIZE = 100_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_CONTAMINATION_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start: int, end: int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 6,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find all document spans that match ``window`` consecutive words of a benchmark item, or an entire shorter item.

    Words are split on ASCII punctuation and whitespace, and ASCII letters are lowercased. Adds ``n_words``,
    ``n_hit`` (number of matched words), ``hit_spans`` (half-open ranges of matched word positions), ``item_ids``
    (distinct matched ids, as sorted strings) and ``contaminated``.

    Documents and items that are null or have no words never match. Duplicate documents get the same result and
    duplicate items count once. Items with a null id still count towards matched words. An empty benchmark flags
    no documents.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError("A gram needs at least one word and must fit in a window")
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter(col("text") != "")
    if total_text_bytes(items) <= broadcast_bytes:
        index_bc = batches.broadcast_model(
            docs.sparkSession, _ItemIndex(*items.toArrow().columns, window, ngram_size)
        )
        result_df = batches.with_computed_columns(
            docs,
            ["text"],
            lambda texts: index_bc.value.search(texts),
            _CONTAMINATION_SCHEMA,
        )
    else:
        result_df = _search_by_join(docs, items, window, ngram_size)
    return result_df.withColumn("contaminated", col("n_hit") > 0)


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(to_utf8_bytes(texts), NOT_ALPHANUMERIC, lower=True)


def winnow(
    words: TokenizedTexts, hashes: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, word position and text index of each fingerprint. Ties in a window go to the leftmost n-gram."""
    ngram_size = min(ngram_size, window)
    ngrams = ngram_hashes(hashes, ngram_size)
    sort_keys = (ngrams & ~_LOW_32_BITS_MASK) | np.arange(len(ngrams), dtype=np.uint64)
    starts, text_indices = words.gram_starts(window)
    positions = (
        sliding_reduce(sort_keys, window - ngram_size + 1, np.minimum)[starts]
        & _LOW_32_BITS_MASK
    ).astype(np.int64)
    is_new = np.diff(positions, prepend=-1) != 0
    return (
        ngrams[positions[is_new]].view(np.int64),
        positions[is_new],
        text_indices[is_new],
    )


def _item_fingerprints(
    words: TokenizedTexts, window: int, ngram_size: int
) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Yield sorted item fingerprints per window size. Items shorter than ``window`` use their word count as the size."""
    hashes = words.hashes()
    window_sizes = np.minimum(words.counts, window)
    for size in np.unique(window_sizes[window_sizes > 0]).tolist():
        fingerprints, positions, item_indices = winnow(words, hashes, size, ngram_size)
        selected = np.flatnonzero(window_sizes[item_indices] == size)
        selected = selected[np.argsort(fingerprints[selected])]
        yield size, fingerprints[selected], positions[selected], item_indices[selected]


class _ItemIndex:
    """An in-memory index of benchmark items, holding their words and sorted fingerprints."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int, ngram_size: int):
        self._gram = ngram_size
        self._words = _words(texts)
        self._ids = pc.unique(ids.drop_null()).sort()
        self._id_of_item = pc.index_in(ids, self._ids).fill_null(-1).to_numpy()
        self._fingerprints = list(_item_fingerprints(self._words, window, ngram_size))

    def search(self, texts: pa.Array) -> tuple:
        words = _words(texts)
        hit_mask = np.zeros(len(words), bool)
        doc_item_pairs = np.empty((0, 2), np.int64)
        for doc_indices, item_indices, starts, ends in self._shared_spans(words):
            hit_mask[expand_ranges(starts, ends - starts)] = True
            new_pairs = np.column_stack([doc_indices, self._id_of_item[item_indices]])
            doc_item_pairs = np.unique(
                np.concatenate([doc_item_pairs, new_pairs[new_pairs[:, 1] >= 0]]),
                axis=0,
            )
        offsets = counts_to_offsets(
            np.bincount(doc_item_pairs[:, 0], minlength=len(texts))
        )
        item_ids = pa.LargeListArray.from_arrays(
            offsets, self._ids.take(doc_item_pairs[:, 1])
        )
        return (
            words.counts,
            words.count_by_text(hit_mask),
            words.spans(hit_mask),
            item_ids,
        )

    def _shared_spans(self, words: TokenizedTexts) -> Iterator[list[np.ndarray]]:
        hashes = words.hashes()
        for window, item_fingerprints, item_pos, item_idx in self._fingerprints:
            doc_fingerprints, doc_pos, doc_idx = winnow(
                words, hashes, window, self._gram
            )
            lower_bounds = np.searchsorted(item_fingerprints, doc_fingerprints)
            matched = np.flatnonzero(
                item_fingerprints[np.minimum(lower_bounds, len(item_fingerprints) - 1)]
                == doc_fingerprints
            )
            counts = (
                np.searchsorted(item_fingerprints, doc_fingerprints[matched], "right")
                - lower_bounds[matched]
            )
            for chunk in batches.slice_by_size(counts, _HIT_BATCH_SIZE):
                doc_hits, item_hits = np.repeat(
                    matched[chunk], counts[chunk]
                ), expand_ranges(lower_bounds[matched[chunk]], counts[chunk])
                candidates = (
                    doc_idx[doc_hits],
                    doc_pos[doc_hits],
                    item_idx[item_hits],
                    item_pos[item_hits],
                )
                # Every shared window contains its own fingerprint hit, so extending up to one window each way is enough.
                starts = doc_pos[doc_hits] - self._agreeing(
                    words, *candidates, range(-1, -window, -1)
                )
                ends = doc_pos[doc_hits] + self._agreeing(
                    words, *candidates, range(window)
                )
                yield [
                    values[ends - starts >= window]
                    for values in (doc_idx[doc_hits], item_idx[item_hits], starts, ends)
                ]

    def _agreeing(
        self,
        words: TokenizedTexts,
        doc_idx: np.ndarray,
        doc_pos: np.ndarray,
        item_idx: np.ndarray,
        item_pos: np.ndarray,
        steps: range,
    ) -> np.ndarray:
        """For each hit, count the consecutive offsets in ``steps`` at which the document and item words match."""
        match_lengths = np.zeros(len(doc_pos), np.int64)
        active = np.arange(len(doc_pos))
        for step in steps:
            for tokens, text_idx, start_pos in (
                (words, doc_idx, doc_pos),
                (self._words, item_idx, item_pos),
            ):
                pos = start_pos[active] + step
                active = active[
                    (tokens.offsets[text_idx[active]] <= pos)
                    & (pos < tokens.offsets[text_idx[active] + 1])
                ]
            is_match = pc.equal(
                words.take(doc_pos[active] + step),
                self._words.take(item_pos[active] + step),
            )
            active = active[is_match.to_numpy(zero_copy_only=False)]
            match_lengths[active] += 1
        return match_lengths


def _search_by_join(
    docs: DataFrame, items: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Find each document's candidate items with a shuffle join on fingerprints, then verify the matches."""

    def fingerprint_items(keys: pa.Array, texts: pa.Array) -> Sequence:
        groups = _item_fingerprints(_words(texts), window, ngram_size)
        return _stack_fingerprints(
            keys,
            [
                (size, fingerprints, item_idx)
                for size, fingerprints, _, item_idx in groups
            ],
        )

    def fingerprint_docs(keys: pa.Array, texts: pa.Array) -> Sequence:
        words = _words(texts)
        hashes = words.hashes()
        return _stack_fingerprints(
            keys,
            [
                (size, *winnow(words, hashes, size, ngram_size)[::2])
                for size in window_sizes
            ],
        )

    def verify_candidates(texts: pa.Array, candidates: pa.ListArray) -> tuple:
        distinct_items = (
            pa.Table.from_struct_array(candidates.flatten())
            .group_by(["item_id", "text"])
            .aggregate([])
        )
        return _ItemIndex(
            distinct_items["item_id"], distinct_items["text"], window, ngram_size
        ).search(texts)

    join_key = batches.text_key()
    schema_template = "{} binary, window int, fingerprint long"
    items = items.distinct().select(join_key.alias("item"), "item_id", "text")
    item_fingerprints_df = batches.map_slices(
        items.select("item", "text"), fingerprint_items, schema_template.format("item")
    ).distinct()
    window_sizes = [
        row.window for row in item_fingerprints_df.select("window").distinct().collect()
    ]
    doc_fingerprints_df = batches.map_slices(
        docs.select(join_key.alias("key"), "text"),
        fingerprint_docs,
        schema_template.format("key"),
    )
    pairs_df = (
        doc_fingerprints_df.join(item_fingerprints_df, ["fingerprint", "window"])
        .select("key", "item")
        .distinct()
    )
    candidates_df = (
        pairs_df.join(items, "item")
        .groupBy("key")
        .agg(collect_list(struct("item_id", "text")))
    )
    # Materialising the candidates forces a new shuffle, so Spark can split partitions skewed by heavily duplicated text.
    joined_df = batches.with_joined_columns(
        docs, join_key, materialise(candidates_df.toDF("key", "item_ids"))
    )
    return batches.with_computed_columns(
        joined_df, ["text", "item_ids"], verify_candidates, _CONTAMINATION_SCHEMA
    )


def _stack_fingerprints(
    keys: pa.Array, groups: list[tuple[int, np.ndarray, np.ndarray]]
) -> Sequence:
    if not groups:
        return [], [], []
    window_sizes, fingerprints, text_indices = zip(*groups)
    return (
        keys.take(np.concatenate(text_indices)),
        np.array(window_sizes)[owners(list(map(len, fingerprints)))],
        np.concatenate(fingerprints),
    )
