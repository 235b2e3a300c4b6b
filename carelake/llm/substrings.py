"""Exact substring deduplication using super-k-mer partitioning, as in genomic k-mer counters.

The *minimiser* of a window of words is the minimum hash of its n-grams. Identical windows have the same minimiser,
and consecutive windows usually share one. Each such *run* of windows (a super-k-mer) is shuffled to its minimiser's
bucket as a single string, which takes 3x the text size instead of 20x. Each bucket is then sorted to group
identical windows. Hashes are used only for partitioning; windows are compared by their words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, struct, xxhash64

from carelake.llm import batches
from carelake.llm.batches import counts_to_offsets, expand_ranges, to_utf8_bytes
from carelake.llm.dictionaries import build_dictionary, excerpt
from carelake.llm.tables import (
    sample_documents,
    get_shuffle_partitions,
    total_text_bytes,
)
from carelake.llm.words import TokenizedTexts, ngram_hashes, sliding_reduce

# Target input text size per bucket. A task holds one bucket in memory at a time.
BUCKET_TEXT_BYTES = 4 * 1024 * 1024

# Minimisers with more runs than this are split to reduce skew. Counts are estimated, which only affects partitioning.
HOT_MINIMISER_RUNS = 512
_SAMPLE_ONE_IN = 16
_MAX_HOT_MINIMISERS = 1_000_000

_MAX_RUN_LENGTH = 1024
_PACKING_BYTES = 4 * 1024 * 1024

# More buckets mean fewer runs per payload. A compression dictionary lets even a single run compress well.
_DICTIONARY_BYTES = 256 * 1024
_DICTIONARY_TEXTS = 1_500

_RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("windows", "<i2")]
)
_POSITION_FIELDS = ("doc_id", "variant", "start")
_SPANS_SCHEMA = "doc_id long, variant int, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    minimiser_words: int = 4,
    skew_threshold: int = HOT_MINIMISER_RUNS,
) -> DataFrame:
    """Remove every word in a ``window`` of consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences in the input are ordered
    by ``doc_id``, then by position in the text. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (half-open ranges of word positions) and ``kept_text`` (the remaining words, joined by single spaces).

    Nothing is removed from a text that is null, empty or shorter than a window. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by their hash. Rows with a null
    id cannot be ordered, so they have no words removed and do not cause removals from other rows.
    """
    if not 1 <= minimiser_words <= window:
        raise ValueError("A minimiser needs at least one word and must fit in a window")
    spark = docs.sparkSession
    keyed_docs = (
        docs.filter(col("doc_id").isNotNull())
        .select(_document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    scheme = _MinimiserScheme(
        window,
        minimiser_words,
        max(get_shuffle_partitions(spark), total_text_bytes(docs) // BUCKET_TEXT_BYTES),
    )
    hot_minimisers = batches.broadcast_model(
        spark, _find_hot_minimisers(keyed_docs, scheme, skew_threshold)
    )
    samples = sample_documents(
        docs.select("doc_id", excerpt()), _DICTIONARY_TEXTS
    ).toArrow()["text"]
    dictionary = build_dictionary(to_utf8_bytes(samples), _DICTIONARY_BYTES)
    span_schema = batches.arrow_schema(_SPANS_SCHEMA)

    def pack_runs(doc_ids: pa.Array, variants: pa.Array, texts: pa.Array) -> list[list]:
        compress = zstandard.ZstdCompressor(
            5, zstandard.ZstdCompressionDict(dictionary)
        ).compress
        # Deduplicate rows so each document's runs are shuffled only once per batch.
        doc_keys, first_indices = np.unique(
            [doc_ids.to_numpy(), variants.to_numpy()], axis=1, return_index=True
        )
        payloads = list(
            scheme.parcels(
                *doc_keys,
                TokenizedTexts(to_utf8_bytes(texts.take(first_indices))),
                hot_minimisers.value,
                compress,
            )
        )
        return [[payload[i] for payload in payloads] for i in range(3)]

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        runs, phrases = (
            b"".join(map(decompress, to_utf8_bytes(bucket[name])))
            for name in ("runs", "phrases")
        )
        spans = scheme.repeated_spans(
            np.frombuffer(runs, _RUN_DTYPE), phrases.split(b"\n")[:-1]
        )
        return pa.table(batches.to_batch(spans, span_schema))

    payloads = batches.map_slices(
        keyed_docs,
        pack_runs,
        "bucket long, runs binary, phrases binary",
        limit=_PACKING_BYTES,
    )
    spans = payloads.groupBy("bucket").applyInArrow(find_duplicate_spans, _SPANS_SCHEMA)
    spans_by_doc = spans.groupBy(struct("doc_id", "variant").alias("key")).agg(
        collect_set(struct("start", "end")).alias("removed_spans")
    )
    output_schema = "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string"
    docs_with_spans = batches.with_joined_columns(docs, _document_key(), spans_by_doc)
    return batches.with_computed_columns(
        docs_with_spans, ["text", "removed_spans"], _remove_spans, output_schema
    )


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )


@dataclass(frozen=True)
class _MinimiserScheme:
    window: int
    minimiser_words: int
    buckets: int

    def runs(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word position, window count and minimiser of each run."""
        min_hashes = sliding_reduce(
            ngram_hashes(hashes, self.minimiser_words),
            self.window - self.minimiser_words + 1,
            np.minimum,
        )
        starts, text_indices = words.gram_starts(self.window)
        minimisers = min_hashes[starts]
        is_run_start = (starts - words.offsets[text_indices]) % _MAX_RUN_LENGTH == 0
        is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
        run_offsets = np.flatnonzero(is_run_start)
        return (
            starts[run_offsets],
            np.diff(run_offsets, append=len(starts)),
            minimisers[run_offsets],
        )

    def parcels(
        self,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        words: TokenizedTexts,
        hot_minimisers: np.ndarray,
        compress: Callable,
    ) -> Iterator[tuple]:
        """Yield one payload per bucket with the compressed positions and text of this batch's runs.

        Duplicate runs within the batch are detected map-side. Only their positions are shuffled, to an arbitrary
        bucket, so even a passage shared by a third of the corpus reaches its bucket only once per batch. The
        remaining runs of hot minimisers are split into single windows, each partitioned by its own hash.
        """
        hashes = words.hashes()
        joined_text = to_utf8_bytes(
            batches.join_runs(
                words.take(np.arange(len(words))), np.array([0, len(words)]), b" "
            )
        )[0]
        byte_offsets = counts_to_offsets(words.lengths() + 1)

        def deduplicate_runs(
            starts: np.ndarray, window_counts: np.ndarray, keys: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            fields = (
                doc_ids[text_indices],
                variants[text_indices],
                starts - words.offsets[text_indices],
                window_counts,
            )
            runs = np.rec.fromarrays(fields, dtype=_RUN_DTYPE).view(np.ndarray)
            bounds = (
                byte_offsets[starts].tolist(),
                (byte_offsets[starts + window_counts + self.window - 1] - 1).tolist(),
            )
            phrases = np.array(
                [joined_text[start:end] for start, end in zip(*bounds)], object
            )
            is_duplicate = _sort_and_flag_repeats(
                pa.array(phrases, pa.large_binary())
                .dictionary_encode()
                .indices.to_numpy(),
                runs,
            )
            phrases[is_duplicate] = b""
            return (
                runs,
                phrases,
                np.where(
                    is_duplicate, (starts // _MAX_RUN_LENGTH).astype(np.uint64), keys
                ),
                is_duplicate,
            )

        starts, window_counts, minimisers = self.runs(words, hashes)
        *run_columns, is_duplicate = deduplicate_runs(starts, window_counts, minimisers)
        should_split = np.isin(minimisers, hot_minimisers) & ~is_duplicate
        window_starts = expand_ranges(starts[should_split], window_counts[should_split])
        *window_columns, _ = deduplicate_runs(
            window_starts,
            np.ones_like(window_starts),
            ngram_hashes(hashes, self.window)[window_starts],
        )
        runs, phrases, keys = (
            np.concatenate([run_col[~should_split], window_col])
            for run_col, window_col in zip(run_columns, window_columns)
        )

        bucket_ids = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        for indices in (
            np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1)
            if len(order)
            else []
        ):
            yield bucket_ids[indices[0]], compress(runs[indices].tobytes()), compress(
                b"\n".join([*phrases[indices], b""])
            )

    def repeated_spans(
        self, runs: np.ndarray, phrases: list[bytes]
    ) -> list[np.ndarray]:
        """Return the word ranges of a bucket's duplicate windows, excluding each first occurrence."""
        is_known_duplicate = np.array([not phrase for phrase in phrases])
        words = TokenizedTexts(phrases)
        starts, run_indices = words.gram_starts(self.window)
        # A cheap sort by hash prunes windows with a unique hash. The remaining candidates are sorted by their words.
        is_candidate = _duplicate_hash_mask(
            ngram_hashes(words.hashes(), self.window)[starts]
        )
        starts = starts[is_candidate]
        run_indices = run_indices[is_candidate]
        windows = runs[run_indices]
        windows["start"] += starts - words.offsets[run_indices]
        windows["windows"] = 1

        word_positions = np.flatnonzero(
            batches.build_coverage_mask(starts, starts + self.window, len(words))
        )
        word_ids = np.zeros(len(words) + self.window, np.int32)
        word_ids[word_positions] = (
            words.take(word_positions).dictionary_encode().indices.to_numpy()
        )
        window_keys = np.lib.stride_tricks.sliding_window_view(word_ids, self.window)[
            starts
        ].view(f"V{4 * self.window}")

        duplicates = np.concatenate(
            [
                runs[is_known_duplicate],
                windows[_sort_and_flag_repeats(window_keys.ravel(), windows)],
            ]
        )
        run_ends = duplicates["start"] + duplicates["windows"]
        is_continuation = np.zeros(len(duplicates), bool)
        is_continuation[1:] = (
            duplicates["start"][1:] == run_ends[:-1]
        ) & _fields_equal(duplicates[1:], duplicates[:-1], _POSITION_FIELDS[:2])
        return [
            *(duplicates[name][~is_continuation] for name in _POSITION_FIELDS),
            run_ends[~np.roll(is_continuation, -1)] + self.window - 1,
        ]


def _fields_equal(
    left: np.ndarray, right: np.ndarray, fields: tuple[str, ...]
) -> np.ndarray:
    return np.logical_and.reduce([left[name] == right[name] for name in fields])


def _duplicate_hash_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    has_duplicate = np.zeros(len(hashes), bool)
    has_duplicate[order[adjacent_matches]] = has_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return has_duplicate


def _sort_and_flag_repeats(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sort by key and position, and return a mask of the keys that also occur at an earlier position."""
    order = np.lexsort([positions[name] for name in reversed(_POSITION_FIELDS)])
    _, first_indices, group_ids = np.unique(
        keys[order], return_index=True, return_inverse=True
    )
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~_fields_equal(
        positions[order], positions[order[first_indices[group_ids]]], _POSITION_FIELDS
    )
    return is_duplicate


def _find_hot_minimisers(
    keyed_docs: DataFrame, scheme: _MinimiserScheme, skew_threshold: int
) -> np.ndarray:
    def count_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(to_utf8_bytes(texts))
        return np.unique(
            scheme.runs(words, words.hashes())[2].view(np.int64), return_counts=True
        )

    sampled_docs = keyed_docs.filter(
        pmod(xxhash64("doc_id"), lit(_SAMPLE_ONE_IN)) == 0
    ).select("text")
    counts = batches.map_slices(sampled_docs, count_runs, "minimiser long, runs long")
    estimated_counts = counts.groupBy("minimiser").agg(
        (F.sum("runs") * _SAMPLE_ONE_IN).alias("runs")
    )
    hot_minimisers = (
        estimated_counts.filter(col("runs") > skew_threshold)
        .orderBy(desc("runs"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    return hot_minimisers.toArrow()["minimiser"].to_numpy().view(np.uint64)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    words = TokenizedTexts(to_utf8_bytes(texts))
    text_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = batches.build_coverage_mask(starts, ends, len(words))
    return (
        words.counts,
        words.count_by_text(is_removed),
        words.spans(is_removed),
        words.joined(~is_removed),
    )
