"""Word tokenization of text batches into flat arrays, with 64-bit word and n-gram hashes."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from carelake.llm.batches import (
    cut,
    join_runs,
    counts_to_offsets,
    owners,
    expand_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# SplitMix64 constants.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the width per pass. The final two sub-windows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position. Hashes that cross a text boundary are invalid."""
    return sliding_reduce(
        hashes, width, lambda left, right: _mix_hash_bits(left * _GOLDEN + right)
    )


class TokenizedTexts:
    """A batch of texts split into words on ``separators``, with batch-wide word indices. A space is always a separator.

    Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        # Pad with trailing spaces so every word can be read in 8-byte blocks.
        data = b" ".join([b"", *texts, b" " * 8])
        self._data = data.lower() if lower else data
        is_word_byte = np.frombuffer(
            self._data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.offsets = (
            np.searchsorted(
                self._edges,
                counts_to_offsets([len(text) + 1 for text in texts]),
                "right",
            )
            // 2
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def lengths(self) -> np.ndarray:
        return self._edges[1::2] - self._edges[::2]

    def take(self, positions: np.ndarray) -> pa.LargeBinaryArray:
        return cut(self._data, np.append(self._edges, len(self._data))).take(
            2 * positions
        )

    def joined(self, mask: np.ndarray) -> pa.LargeStringArray:
        """For each text, join the words selected by ``mask`` with single spaces."""
        texts = join_runs(
            self.take(np.flatnonzero(mask)), counts_to_offsets(mask)[self.offsets], b" "
        )
        return texts.view(pa.large_string())

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(mask)[self.offsets])

    def spans(self, mask: np.ndarray) -> pa.LargeListArray:
        """Return the maximal runs of words selected by ``mask``, as half-open word ranges relative to each text."""
        is_continuation = np.append(mask, False) & np.append(False, mask)
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        offsets = np.searchsorted(starts, self.offsets)
        text_offsets = np.repeat(self.offsets[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.LargeListArray.from_arrays(offsets, spans)

    def gram_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every n-gram of ``width`` words that fits within one text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return expand_ranges(self.offsets[:-1], ngram_counts), owners(ngram_counts)

    def hashes(self) -> np.ndarray:
        """Hash each word over all of its bytes."""
        starts, lengths = self._edges[::2], self.lengths()
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_blocks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return _mix_hash_bits(
                (
                    uint64_view[byte_offsets]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                + remaining_bytes.astype(np.uint64) * _GOLDEN
            )

        hashes = hash_blocks(starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_blocks)
        block_offsets = 8 * expand_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes
