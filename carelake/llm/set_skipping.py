"""Exact Jaccard similarity join over one bounded block of sets, using set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join":

- Index-level skipping. Each token's posting list is split into blocks by set size, each sorted by token position.
  Blocks that fail the length filter are skipped, as is the rest of a block once an entry fails the position filter.
- Answer-level skipping. The matches of a probed set are highly similar to it. Their overlaps with their own
  candidates are derived incrementally from its overlaps, using only the few tokens that differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from carelake.llm.batches import counts_to_offsets, owners, expand_ranges


class SkippingJoin:
    """Similarity join over sets numbered by ascending size, with ``tokens`` flattened and each set in global token order.

    Each set stores ``counts`` of its ``sizes`` tokens; the omitted tokens are unique to that set and sort first.
    A pair is emitted only if its first common token is in ``owned_tokens``, which avoids duplicates across blocks.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
        owned_tokens: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._counts = counts
        self._offsets = counts_to_offsets(counts)
        self._threshold = threshold
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._is_owned = np.isin(vocabulary, owned_tokens)
        self._marks = np.zeros(len(vocabulary), bool)
        self._sets = owners(counts)
        self._positions = expand_ranges(sizes - counts, counts)
        self._holders = self._sets[np.argsort(self._tokens)]
        self._holder_counts = np.bincount(self._tokens)
        self._holder_offsets = counts_to_offsets(self._holder_counts)

    def links(
        self, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield probe set IDs, each with the similar indexed sets that have a lower ID."""
        index = self._build_index(is_indexed)
        is_pending = is_probe.copy()
        for probe_id in np.flatnonzero(is_probe)[::-1].tolist():
            if not is_pending[probe_id] or not len(
                candidates := self._candidates(probe_id, index)
            ):
                continue
            overlaps = np.full(len(self._sizes), -1)
            self._complete(overlaps, probe_id, candidates)
            yield probe_id, candidates[
                self._is_similar(probe_id, candidates, overlaps[candidates])
            ]

            related_ids = self._holders_of(self._prefix(probe_id))
            related_ids = np.unique(
                related_ids[is_pending[related_ids] & (related_ids < probe_id)]
            )
            self._complete(overlaps, probe_id, related_ids)
            for match_id in related_ids[
                self._is_similar(probe_id, related_ids, overlaps[related_ids])
            ].tolist():
                is_pending[match_id] = False
                if len(candidates := self._candidates(match_id, index)):
                    self._complete(overlaps, probe_id, candidates)
                    derived_overlaps = (
                        overlaps[candidates]
                        + self._overlap_change(probe_id, match_id)[candidates]
                    )
                    yield match_id, candidates[
                        self._is_similar(match_id, candidates, derived_overlaps)
                    ]

    def _least_overlap(
        self, size: np.ndarray | int, other_size: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def _least_size(self, probe_id: int) -> int:
        return -(
            -self._threshold.numerator
            * self._sizes[probe_id]
            // self._threshold.denominator
        )

    def _is_similar(
        self, probe_id: int, other_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return overlaps >= self._least_overlap(
            self._sizes[probe_id], self._sizes[other_ids]
        )

    def _members(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _prefix(self, probe_id: int) -> np.ndarray:
        return self._members(probe_id)[
            : max(self._counts[probe_id] - self._least_size(probe_id) + 1, 0)
        ]

    def _holders_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._holders[
            expand_ranges(self._holder_offsets[tokens], self._holder_counts[tokens])
        ]

    def _build_index(self, is_indexed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the inverted index: sorted block keys (token, size), sorted entry keys (block, position) and set IDs."""
        size = self._sizes[self._sets]
        base = self._sizes[-1] + 1
        entries = np.flatnonzero(
            is_indexed[self._sets]
            & (self._positions <= size - self._least_overlap(size, size))
        )
        block_keys, block_ids = np.unique(
            self._tokens[entries] * base + size[entries], return_inverse=True
        )
        entry_keys = block_ids * base + self._positions[entries]
        order = np.argsort(entry_keys)
        return block_keys, entry_keys[order], self._sets[entries[order]]

    def _candidates(self, probe_id: int, index: tuple[np.ndarray, ...]) -> np.ndarray:
        block_keys, entry_keys, entry_sets = index
        size = self._sizes[probe_id]
        base = self._sizes[-1] + 1
        prefix = self._prefix(probe_id)
        first_blocks = np.searchsorted(
            block_keys, prefix * base + self._least_size(probe_id)
        )
        block_counts = (
            np.searchsorted(block_keys, prefix * base + size, "right") - first_blocks
        )
        block_ids = expand_ranges(first_blocks, block_counts)
        prefix_positions = owners(block_counts)

        # Position filter: from their first common token on, both sets need enough tokens to reach the minimum overlap.
        other_size = block_keys[block_ids] % base
        min_overlap = self._least_overlap(size, other_size)
        entry_starts = np.searchsorted(entry_keys, block_ids * base)
        entry_counts = (
            np.searchsorted(
                entry_keys, block_ids * base + other_size - min_overlap, "right"
            )
            - entry_starts
        )
        entry_counts[self._counts[probe_id] - prefix_positions < min_overlap] = 0

        other_ids, first_hits = np.unique(
            entry_sets[expand_ranges(entry_starts, entry_counts)], return_index=True
        )
        return other_ids[
            (other_ids < probe_id)
            & self._is_owned[
                prefix[np.repeat(prefix_positions, entry_counts)[first_hits]]
            ]
        ]

    def _within(self, tokens: np.ndarray, set_id: int) -> np.ndarray:
        members = self._members(set_id)
        self._marks[members] = True
        is_member = self._marks[tokens]
        self._marks[members] = False
        return is_member

    def _complete(
        self, overlaps: np.ndarray, probe_id: int, other_ids: np.ndarray
    ) -> None:
        """Compute any missing overlaps between the probe set and ``other_ids``, updating ``overlaps`` in place."""
        if len(other_ids := other_ids[overlaps[other_ids] < 0]):
            is_shared = self._within(
                self._tokens[
                    expand_ranges(self._offsets[other_ids], self._counts[other_ids])
                ],
                probe_id,
            )
            overlaps[other_ids] = np.add.reduceat(
                is_shared,
                counts_to_offsets(self._counts[other_ids])[:-1],
                dtype=np.int64,
            )

    def _overlap_change(self, probe_id: int, match_id: int) -> np.ndarray:
        """Return each set's overlap with the matched set minus its overlap with the probe set."""
        gained, lost = (
            np.bincount(
                self._holders_of(tokens[~self._within(tokens, other_id)]),
                minlength=len(self._sizes),
            )
            for tokens, other_id in (
                (self._members(match_id), probe_id),
                (self._members(probe_id), match_id),
            )
        )
        return gained - lost
