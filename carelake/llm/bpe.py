"""Byte-level BPE encoding and decoding. Encoding uses a priority queue of merge ranks over a linked list of symbols."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from carelake.llm.batches import (
    cut,
    join_runs,
    counts_to_offsets,
    broadcast_model,
    to_strings,
    to_utf8_bytes,
    with_computed_columns,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches token ids for up to this many short text pieces, using about 100 MB.
_CACHED_PIECES = 700_000
_LONGEST_CACHED_PIECE = 64

# Mask of bytes that can end a UTF-8 whitespace character. The highest whitespace code point is U+3000.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Byte-level pre-tokenization pattern for ASCII text. Non-ASCII text needs the tokenizers library's Unicode tables.
_ASCII_PRETOKENIZE_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)

_MERGED_SENTINEL = -1

# A heap entry is one integer: the merge rank in the high bits and the left symbol's position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 bytes map to themselves; the rest are stored from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {byte: byte for byte in visible_bytes} | dict(enumerate(remapped_bytes, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    if "merges" not in model or any(unsupported_options):
        raise ValueError(
            "Only byte-level BPE without normalisation or word affixes is supported"
        )


def _build_word_boundary_table(special_tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary regardless of context."""
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_boundary = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    is_boundary[~_MAY_END_SPACE, ord(" ")] = True
    for token in special_tokens:
        is_boundary[list(token[:-1]), list(token[1:])] = False
    return is_boundary.ravel()


class BytePairTokenizer:
    """A BPE tokenizer that loads a ``tokenizers`` JSON file and produces the same token ids as that library.

    Special token strings in the input are encoded as those tokens. No tokens are inserted, and there is no
    truncation or padding.
    """

    def __init__(self, path: str | None = None):
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merged = array("i", (merged_id for _, _, merged_id in merges))
        # Bit-shifted merge ranks, indexed by left then right symbol. The trailing empty dict is for _MERGED_SENTINEL.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank << _POSITION_BITS
        self._byte_ids = [
            vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)
        ]
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        sorted_special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, sorted_special_tokens)) or b"(?!)")
        )
        self._ends_word = _build_word_boundary_table(self._special_ids)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache: dict[bytes, bytes] = {}

        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token for token, token_id in self._special_ids.items()
        }
        # The extra trailing entry is the placeholder for out-of-vocabulary ids.
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.byte_lengths = pc.binary_length(self._strings).to_numpy()

    def merge(self, word: bytes) -> bytes:
        """Apply BPE merges to a word in O(n log n) time and return its packed token ids.

        Merges apply lowest rank first, with ties going to the leftmost pair. Each merge unlinks its right symbol
        and pushes the two new pairs onto the heap. The current heap entry is tracked per symbol, so stale entries
        are skipped when popped (lazy deletion).
        """
        ranks = self._ranks
        merged_by_rank = self._merged
        length = len(word)
        # Both ends of the linked list point to a single sentinel, which never takes part in a merge.
        symbols = [*map(self._byte_ids.__getitem__, word), _MERGED_SENTINEL]
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 2))
        active_entries, heap = [None] * (length + 1), []
        for pos, (left, right) in enumerate(pairwise(symbols)):
            if (rank := ranks[left].get(right)) is not None:
                active_entries[pos] = entry = rank + pos
                heap.append(entry)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & _POSITION_MASK
            if active_entries[pos] is not entry:
                continue
            prev_pos = prev_links[pos]
            right_pos = next_links[pos]
            symbols[pos] = merged_id = merged_by_rank[entry >> _POSITION_BITS]
            symbols[right_pos] = _MERGED_SENTINEL
            next_links[pos] = next_pos = next_links[right_pos]
            prev_links[next_pos] = pos
            active_entries[prev_pos] = active_entries[pos] = active_entries[
                right_pos
            ] = None
            if (rank := ranks[symbols[prev_pos]].get(merged_id)) is not None:
                active_entries[prev_pos] = entry = rank + prev_pos
                heappush(heap, entry)
            if (rank := ranks[merged_id].get(symbols[next_pos])) is not None:
                active_entries[pos] = entry = rank + pos
                heappush(heap, entry)
        return array(
            "i", [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]
        ).tobytes()

    def _remember(self, key: bytes, ids: bytes) -> bytes:
        if len(self._cache) >= _CACHED_PIECES:
            # Evict the newest half of the cache, since frequent words tend to be cached first.
            for _ in range(_CACHED_PIECES // 2):
                self._cache.popitem()
        if len(key) <= _LONGEST_CACHED_PIECE:
            self._cache[key] = ids
        return ids

    def _words(self, text: bytes) -> list[bytes]:
        if text.isascii():
            return _ASCII_PRETOKENIZE_PATTERN.findall(text)
        decoded = text.decode(errors="replace")
        return [
            decoded[start:end].encode()
            for _, (start, end) in self._splitter.pre_tokenize_str(decoded)
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        """Encode arbitrary text as token ids packed into 32-bit integers."""
        if piece.removeprefix(b" ").isalpha():
            return self._remember(piece, self.merge(piece))
        packed_ids = []
        for i, part in enumerate(self._special.split(piece)):
            if i % 2:
                packed_ids.append(array("i", [self._special_ids[part]]).tobytes())
                continue
            for word in self._words(part):
                packed_ids.append(
                    self._cache.get(word) or self._remember(word, self.merge(word))
                )
        return self._remember(piece, b"".join(packed_ids))

    def encode(self, texts: Sequence[bytes]) -> pa.LargeListArray:
        """Return the token ids for each text.

        There is always a word boundary before a space that follows a visible character, and between an ASCII
        letter and an ASCII non-letter. Texts are split at these boundaries and each distinct piece is encoded once.
        """
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = cut(data, boundaries).dictionary_encode()
        packed_ids = [
            self._cache.get(piece) or self._encode_piece(piece)
            for piece in to_utf8_bytes(pieces.dictionary)
        ]
        offsets_and_ids = counts_to_offsets(
            list(map(len, packed_ids))
        ) // 4, np.frombuffer(b"".join(packed_ids), np.int32)
        ids = pa.LargeListArray.from_arrays(*offsets_and_ids).take(pieces.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray | pa.LargeListArray) -> list[str]:
        """Decode each list of token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        return to_strings(
            join_runs(
                token_bytes,
                counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            )
        )


def encode_texts(
    docs: DataFrame, tokenizer: BytePairTokenizer, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. With ``and_decode``, also add the round-trip ``decoded_text``.

    Null or empty text produces no ids. Rows are encoded independently, so duplicate rows get identical ids and no
    shuffle is needed. Merges of equal rank are applied left to right. There is no limit on word length.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(to_utf8_bytes(texts))
        return [ids, tokenizer_bc.value.decode(ids)] if and_decode else [ids]

    added_schema = (
        "token_ids array<int>, decoded_text string"
        if and_decode
        else "token_ids array<int>"
    )
    return with_computed_columns(docs, ["text"], encode_batch, added_schema)


def decode_ids(rows: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column. Null lists, null ids and unknown ids produce no text."""
    tokenizer_bc = broadcast_model(rows.sparkSession, tokenizer)
    return with_computed_columns(
        rows,
        ["token_ids"],
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "decoded_text string",
    )
