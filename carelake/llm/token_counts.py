"""Token counts per section or field, computed by mapping a document's tokens back to character offsets.

Tokenizing each section separately would split tokens that span a boundary, so the counts would not sum to the
model's input length. Instead, each document is encoded once and every token is attributed to exactly one section.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, lit, regexp_extract_all

from carelake.llm.batches import (
    join_runs,
    counts_to_offsets,
    owners,
    expand_ranges,
    broadcast_model,
    to_strings,
    to_utf8_bytes,
    with_computed_columns,
)
from carelake.llm.bpe import BytePairTokenizer

ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")


def paragraph_sections(text_col: str = "text") -> Column:
    """Split text into one section per line, including its trailing line breaks."""
    return regexp_extract_all(text_col, lit(r"[^\n]+\n*|\n+"), 0)


def field_sections(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build an array with one section per column. Each separator belongs to the preceding field."""
    parts = [concat_ws("", name, lit(separator)) for name in columns[:-1]]
    return array(*parts, concat_ws("", columns[-1]))


def attribute_tokens(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count each document's tokens and attribute them to its sections.

    ``sections`` is an array of strings that concatenate to the document, by default ``paragraph_sections("text")``.
    Adds ``n_tokens`` and ``sections``, which holds each section's ``start`` and ``end`` character offsets, its
    ``n_tokens``, and ``n_crossing``, the number of those tokens that cross a section boundary. ``rule`` assigns such a
    token to the section with the ``majority`` of its characters (the earlier one on a tie), or to the ``first`` or
    ``last`` section it overlaps.

    Null or empty documents and sections have no tokens. Duplicate rows get the same counts. Sections stay in
    their document's row regardless of its length, so the interval join needs no shuffle.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)
    output_schema = f"n_tokens long, sections array<struct<{', '.join(f'{name}: long' for name in _SECTION_FIELDS)}>>"
    docs_with_sections = docs.withColumn(
        "sections", paragraph_sections() if sections is None else sections
    )
    return with_computed_columns(
        docs_with_sections,
        ["sections"],
        lambda batch: _assign_tokens_to_sections(
            batch, broadcast_tokenizer.value, rule
        ),
        output_schema,
    )


def _assign_tokens_to_sections(
    sections: pa.ListArray, tokenizer: BytePairTokenizer, rule: str
) -> tuple[pa.Array, pa.Array]:
    """Assign tokens to sections. Character offsets are batch-wide, so tokens and sections each form one sorted list."""
    section_counts = sections.value_lengths().fill_null(0).to_numpy()
    section_texts = pa.array(to_strings(sections.flatten()), pa.large_string())
    offsets = counts_to_offsets(section_counts)
    texts = to_utf8_bytes(join_runs(section_texts.cast(pa.large_binary()), offsets))
    token_ids = tokenizer.encode(texts)
    starts, ends = _character_spans(
        b"".join(texts),
        counts_to_offsets(tokenizer.byte_lengths[token_ids.flatten().to_numpy()]),
    )

    bounds = counts_to_offsets(pc.utf8_length(section_texts).to_numpy())
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    crossing = np.flatnonzero(first != last)
    assigned_sections = last if rule == "last" else first
    if rule == "majority":
        assigned_sections[crossing] = _max_overlap_sections(
            starts[crossing], ends[crossing], first[crossing], last[crossing], bounds
        )

    doc_starts = np.repeat(bounds[offsets[:-1]], section_counts)
    token_counts = (
        np.bincount(indices, minlength=len(section_texts))
        for indices in (assigned_sections, assigned_sections[crossing])
    )
    section_stats = pa.StructArray.from_arrays(
        [bounds[:-1] - doc_starts, bounds[1:] - doc_starts, *token_counts],
        _SECTION_FIELDS,
    )
    return token_ids.value_lengths(), pa.LargeListArray.from_arrays(
        offsets, section_stats
    )


def _character_spans(
    data: bytes, byte_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte offsets to character spans. A partially covered character is included in the span."""
    char_offsets = counts_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return char_offsets[byte_bounds[:-1] + 1] - 1, char_offsets[byte_bounds[1:]]


def _max_overlap_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    section_counts = last - first + 1
    token_indices = owners(section_counts)
    section_indices = expand_ranges(first, section_counts)
    overlap = np.minimum(ends[token_indices], bounds[section_indices + 1]) - np.maximum(
        starts[token_indices], bounds[section_indices]
    )
    return section_indices[
        np.lexsort((section_indices, -overlap, token_indices))[
            counts_to_offsets(section_counts)[:-1]
        ]
    ]
