import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import bpe
from carelake.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from carelake.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    field_sections,
)
from carelake.sources.workspace import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    "the",
    "aaa",
    "12",
    "é",
    "!",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=4)
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_encoding_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids) == texts


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        random_text(Random(1), 50_000),
        "x",
        "one<|endoftext|> two",
    ]
    rows = decode_ids(
        encode_texts(documents(spark, enumerate(texts)), tokenizer), tokenizer
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library_tokenizer.encode(row.text or "").ids
        assert row.decoded_text == (row.text or "")


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library_tokenizer
):
    partial_emoji_ids = library_tokenizer.encode("🙂").ids[:1]
    df = create_small_dataframe(
        spark,
        [(None,), ([64, None, -1, 10**6, 65],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    decoded = [row.decoded_text for row in decode_ids(df, tokenizer).collect()]
    assert decoded == ["", "ab", library_tokenizer.decode(partial_emoji_ids)]


def test_full_cache_stays_bounded_without_changing_ids(monkeypatch, library_tokenizer):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 50)
    small_cache_tokenizer = BytePairTokenizer()
    text = random_text(Random(3), 2000)
    assert small_cache_tokenizer.encode([text.encode()]).to_pylist() == [
        library_tokenizer.encode(text).ids
    ]
    assert len(small_cache_tokenizer._cache) <= 50


def test_added_token_is_not_split_on_whitespace(tmp_path, library_tokenizer):
    extended = type(library_tokenizer).from_str(library_tokenizer.to_str())
    text = "one<next turn> two, next turn."
    extended.add_special_tokens(["<next turn>"])
    extended.save(path := str(tmp_path / "extended.json"))
    assert BytePairTokenizer(path).encode([text.encode()]).to_pylist() == [
        extended.encode(text).ids
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def brute_force_attribution(
    parts: list[str], offsets: list[tuple[int, int]], rule: str
) -> list[tuple]:
    char_to_section = [i for i, part in enumerate(parts) for _ in part]
    section_stats = [
        [len("".join(parts[:n])), len("".join(parts[: n + 1])), 0, 0]
        for n in range(len(parts))
    ]
    for start, end in offsets:
        sections = char_to_section[start:end]
        section = {
            "first": sections[0],
            "last": sections[-1],
            "majority": max(sections, key=sections.count),
        }[rule]
        section_stats[section][2] += 1
        section_stats[section][3] += sections[0] != sections[-1]
    return list(map(tuple, section_stats))


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_library_offsets(spark, tokenizer, library_tokenizer, rule):
    rng = Random(2)
    rows = [(None,), ([],), ([None, ""],)]
    for text in [
        "Understanding  naïve 日本語 🙂 tokenization\n\nrequires international patience. "
        * 3
    ] * 20:
        boundaries = [
            0,
            *sorted(rng.choices(range(len(text)), k=rng.randrange(60))),
            len(text),
        ]
        rows.append(
            ([text[start:end] for start, end in zip(boundaries, boundaries[1:])],)
        )
    df = create_small_dataframe(spark, rows, "parts array<string>")
    for row in attribute_tokens(df, tokenizer, df.parts, rule).collect():
        parts = [part or "" for part in row.parts or ()]
        offsets = library_tokenizer.encode("".join(parts)).offsets
        assert row.n_tokens == len(offsets)
        assert row.sections == brute_force_attribution(parts, offsets, rule)


def test_paragraph_and_field_sections_cover_document(spark, tokenizer):
    df = create_small_dataframe(
        spark,
        [("Hello", None, "\none\n\ntwo")],
        "title string, lead string, text string",
    )
    assert [
        section[:2] for section in attribute_tokens(df, tokenizer).first().sections
    ] == [(0, 1), (1, 6), (6, 9)]
    by_field = attribute_tokens(
        df, tokenizer, field_sections(["title", "lead", "title"], " ")
    ).first()
    assert by_field.sections == [(0, 6, 2, 0), (6, 7, 0, 0), (7, 12, 1, 1)]
