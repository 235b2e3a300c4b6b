"""Build shingle sets for a corpus's distinct texts, ordered rarest first by exact document frequency.

Texts are hash-partitioned into groups of a fixed target size. Each group pre-aggregates its shingle counts, which
are summed by bucket and joined back to the groups. This limits skew: even a shingle or text shared by a third of
the corpus reaches any task only once per group or batch.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from carelake.llm import batches
from carelake.llm.batches import counts_to_offsets, to_utf8_bytes
from carelake.llm.tables import get_shuffle_partitions, total_text_bytes
from carelake.llm.words import TokenizedTexts, ngram_hashes

GROUP_TEXT_BYTES = 6 * 1024 * 1024

_TEXTS_SCHEMA = "key binary, copies long, first_id long, packed binary"
_COUNTS_SCHEMA = "bucket long, group long, tags binary, counts binary"
_TOTALS_SCHEMA = "group long, bucket long, totals binary"
_SETS_SCHEMA = "key binary, copies long, first_id long, size long, shingles array<long>"


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text with its ``key``, number of ``copies``, ``first_id`` and shingle set ``size``.

    ``shingles`` holds the 64-bit hashes of the shingles shared with other texts, rarest first. Shingles unique to
    the text can't contribute to any overlap and would sort first. If they alone prevent the set from reaching the
    Jaccard ``threshold`` with any other set, as they do for most texts, the array is empty.
    """
    num_groups = max(
        get_shuffle_partitions(docs.sparkSession),
        total_text_bytes(docs) // GROUP_TEXT_BYTES,
    )
    counts_schema, totals_schema, sets_schema = map(
        batches.arrow_schema, (_COUNTS_SCHEMA, _TOTALS_SCHEMA, _SETS_SCHEMA)
    )

    def count_shingles(texts: pa.Table) -> pa.Table:
        bucket_ids, *payloads = _ShingleGroup(texts, width, num_groups).counts()
        return pa.table(
            batches.to_batch(
                [bucket_ids, np.full_like(bucket_ids, texts["group"][0]), *payloads],
                counts_schema,
            )
        )

    def sum_counts(counts: pa.Table) -> pa.Table:
        key_columns = (counts[name].to_numpy() for name in ("group", "bucket"))
        return pa.table(
            batches.to_batch([*key_columns, _sum_shingle_counts(counts)], totals_schema)
        )

    def sort_shingles(texts: pa.Table, totals: pa.Table) -> pa.Table:
        frequencies = _decompress_integers(totals.sort_by("bucket")["totals"])
        return pa.table(
            batches.to_batch(
                _ShingleGroup(texts, width, num_groups).sets(frequencies, threshold),
                sets_schema,
            )
        )

    keyed_df = docs.select(
        batches.text_key().alias("key"), col("doc_id").cast("long"), "text"
    )
    texts_df = batches.map_slices(
        keyed_df, _deduplicate_and_compress, _TEXTS_SCHEMA, limit=GROUP_TEXT_BYTES
    )
    texts_df = texts_df.withColumn("group", pmod(xxhash64("key"), lit(num_groups)))
    totals_df = (
        texts_df.groupBy("group")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_counts, _TOTALS_SCHEMA)
    )
    return (
        texts_df.groupBy("group")
        .cogroup(totals_df.groupBy("group"))
        .applyInArrow(sort_shingles, _SETS_SCHEMA)
    )


def _merge_duplicates(texts: pa.Table) -> list[pa.Array]:
    aggregations = [("copies", "sum"), ("first_id", "min"), ("packed", "one")]
    merged = texts.group_by("key", use_threads=False).aggregate(aggregations)
    return [
        column.combine_chunks()
        for column in merged.select(["key", *map("_".join, aggregations)]).columns
    ]


def _deduplicate_and_compress(
    keys: pa.Array, doc_ids: pa.Array, texts: pa.Array
) -> list:
    table = pa.table(
        {
            "key": keys,
            "copies": np.ones(len(keys), np.int64),
            "first_id": doc_ids,
            "packed": to_utf8_bytes(texts),
        }
    )
    *metadata_columns, distinct_texts = _merge_duplicates(table)
    return [
        *metadata_columns,
        list(
            map(
                zstandard.ZstdCompressor(level=1).compress,
                to_utf8_bytes(distinct_texts),
            )
        ),
    ]


def _compress_integers(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    chunks = batches.cut(
        np.minimum(values, 2**32 - 1).astype("<u4").tobytes(), 4 * offsets
    )
    return list(map(zstandard.ZstdCompressor(level=1).compress, to_utf8_bytes(chunks)))


def _decompress_integers(payloads: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, to_utf8_bytes(payloads))),
        "<u4",
    )


def _sum_shingle_counts(counts: pa.Table) -> list[bytes]:
    """Sum a bucket's counts by 32-bit shingle tag. In a rare collision, both shingles share one total in all groups."""
    tags = to_utf8_bytes(counts["tags"])
    _, shingle_indices = np.unique(
        np.frombuffer(b"".join(tags), "<u4"), return_inverse=True
    )
    totals = np.bincount(
        shingle_indices, _decompress_integers(counts["counts"])
    ).astype(np.int64)
    return _compress_integers(
        totals[shingle_indices], counts_to_offsets(list(map(len, tags))) // 4
    )


def _iter_shingle_hashes(
    words: TokenizedTexts, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shingle hashes and their text indices. A text with fewer than ``width`` words forms a single shingle."""
    hashes, (starts, text_indices) = words.hashes(), words.gram_starts(width)
    yield ngram_hashes(hashes, width)[starts], text_indices
    for length in range(1, width):
        short_indices = np.flatnonzero(words.counts == length)
        yield ngram_hashes(
            hashes[
                batches.expand_ranges(
                    words.offsets[short_indices], words.counts[short_indices]
                )
            ],
            length,
        )[::length], short_indices


class _ShingleGroup:
    """The distinct shingle hashes of a group of texts in ascending order, with the shingle-to-text mapping."""

    def __init__(self, texts: pa.Table, width: int, buckets: int):
        *self._figures, compressed_texts = _merge_duplicates(texts)
        words = TokenizedTexts(
            list(
                map(
                    zstandard.ZstdDecompressor().decompress,
                    to_utf8_bytes(compressed_texts),
                )
            ),
            lower=True,
        )
        hashes, text_indices = map(
            np.concatenate, zip(*_iter_shingle_hashes(words, width))
        )
        self._texts = len(compressed_texts)
        self._buckets = buckets
        self._hashes, shingle_indices = np.unique(hashes, return_inverse=True)
        pairs = np.sort(shingle_indices * self._texts + text_indices)
        self._shingle, self._text = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], self._texts
        )

    def counts(self) -> tuple[np.ndarray, pa.Array, list[bytes]]:
        """Return buckets with their shingle tags and counts. A hash's high 32 bits set its bucket; the low 32 are its tag."""
        shift = np.uint64(32)
        bucket_ids = (
            (self._hashes >> shift) * np.uint64(self._buckets) >> shift
        ).astype(np.int64)
        offsets = np.append(
            np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
        )
        tags = batches.cut(self._hashes.astype("<u4").tobytes(), 4 * offsets)
        return (
            bucket_ids[offsets[:-1]],
            tags,
            _compress_integers(np.bincount(self._shingle), offsets),
        )

    def sets(self, frequencies: np.ndarray, threshold: Fraction) -> list:
        frequency = frequencies[self._shingle]
        sizes, shared_counts = (
            np.bincount(indices, minlength=self._texts)
            for indices in (self._text, self._text[frequency > 1])
        )
        is_candidate = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        pair_indices = np.flatnonzero((frequency > 1) & is_candidate[self._text])
        pair_indices = pair_indices[
            np.lexsort((frequency[pair_indices], self._text[pair_indices]))
        ]
        hashes = self._hashes[self._shingle[pair_indices]].view(np.int64)
        return [
            *self._figures,
            sizes,
            pa.LargeListArray.from_arrays(
                counts_to_offsets(shared_counts * is_candidate), hashes
            ),
        ]
