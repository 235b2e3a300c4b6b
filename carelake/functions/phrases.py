"""Literal phrase matching with Java regular expressions, evaluated in the JVM.

Matching is case-insensitive and respects word boundaries: no letter, digit or underscore may adjoin the phrase.
"""

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
)

from carelake.functions.numeric import ColumnOrName, any_of, column

ASCII_SPACE = " \t\n\r\f\v"

# Java measures lookbehinds in UTF-16 code units unless the pattern contains a character above U+FFFF.
# Both character classes include one so that an emoji counts as a single character.
_ANY_CHAR = "[\\x00-\U0010ffff]"
_WORD_CHAR = "[\\p{L}\\p{N}_\U00010400]"

_NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
_WORD_START = f"(?<!{_WORD_CHAR})"
_WORD_END = f"(?!{_WORD_CHAR})"
_NEVER_MATCH = "(?!)"

_BRANCHES_PER_TEST = 5


def is_word_character(character: str) -> bool:
    return character.isalnum() or character == "_"


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches the longest phrase. Empty phrases never match.

    Common prefixes are merged into a trie, so the cost per character barely grows with the number of phrases.
    """
    unique_phrases = sorted({phrase.lower() for phrase in phrases if phrase})
    if not unique_phrases:
        return _NEVER_MATCH
    return f"(?{'i' if all(map(str.isascii, unique_phrases)) else 'iu'}:{_build_trie_pattern(unique_phrases)})"


def _escape_regex(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def _build_trie_pattern(phrases: list[str]) -> str:
    if len(phrases) == 1:
        return _escape_regex(phrases[0])
    prefix = commonprefix(phrases)
    suffixes = [phrase[len(prefix) :] for phrase in phrases]
    branches = [
        (char, _build_trie_pattern(list(group)))
        for char, group in groupby(suffixes, lambda suffix: suffix[:1])
        if char
    ]
    alternatives = [branch for _, branch in branches]
    if len(branches) > _BRANCHES_PER_TEST:
        # Java tries alternatives sequentially; a lookahead on the next character skips several at once.
        chunks = (
            dict(branches[i : i + _BRANCHES_PER_TEST])
            for i in range(0, len(branches), _BRANCHES_PER_TEST)
        )
        alternatives = [
            f"(?=[{_escape_regex(''.join(chunk))}])(?:{'|'.join(chunk.values())})"
            for chunk in chunks
        ]
    return f"{_escape_regex(prefix)}(?:{'|'.join(alternatives)}{'|' if '' in suffixes else ''})"


def _build_occurrence_pattern(phrases: Iterable[str], lookaround: str) -> str:
    # Only the character before the phrase is consumed, so matches may overlap.
    return (
        f"{_NON_WORD_CHAR}(?=({build_phrase_pattern(phrases)}){_WORD_END}){lookaround}"
    )


def _prepend_space(text: ColumnOrName) -> Column:
    return concat(lit(" "), text)


def extract_phrases(
    text: ColumnOrName, phrases: Iterable[str], lookaround: str = ""
) -> Column:
    """Extract the longest matching phrase at each position that satisfies ``lookaround``, preserving case."""
    return regexp_extract_all(
        _prepend_space(text), lit(_build_occurrence_pattern(phrases, lookaround)), 1
    )


def extract_number_before(
    text: ColumnOrName, phrases: Iterable[str], lookaround: str = ""
) -> Column:
    """Extract the whitespace-separated number before the first match that satisfies ``lookaround``, or null."""
    number_pattern = r"(?:(?=\d)(?<!\d)(\d++(?:\.\d++)?)\s*(?=\s))?"
    return regexp_extract(
        _prepend_space(text),
        number_pattern + _build_occurrence_pattern(phrases, lookaround),
        1,
    ).try_cast("double")


def preceded_by(cues: Iterable[str], max_gap: int) -> str:
    """Build a lookbehind matching positions inside a cue phrase or at most ``max_gap`` characters after it."""
    cues = sorted(filter(None, cues), key=len)
    after_cue = f"(?<={_WORD_START}{build_phrase_pattern(cues)}{_WORD_END}{_ANY_CHAR}{{0,{max_gap}}})"
    within_cue = [
        f"(?<={_WORD_START}(?={build_phrase_pattern(cue_group)}{_WORD_END}){_ANY_CHAR}{{0,{length - 1}}})"
        for length, cue_group in groupby(cues, len)
    ]
    return f"(?:{'|'.join([after_cue, *within_cue])})"


def not_preceded_by(cues: Iterable[str], window_size: int) -> str:
    """Build a lookbehind rejecting any cue in the preceding ``window_size`` characters, even inside a word."""
    return "".join(
        f"(?<!{build_phrase_pattern(cue_group)}{_ANY_CHAR}{{0,{window_size - length}}})"
        for length, cue_group in groupby(sorted(cues, key=len), len)
    )


def contains_any(lowercase_text: ColumnOrName, phrases: Iterable[str]) -> Column:
    """Check whether any phrase is a substring of lowercase text. Much cheaper than a regex for a few phrases."""
    return any_of(column(lowercase_text).contains(phrase.lower()) for phrase in phrases)


def strip_whitespace(text: ColumnOrName) -> Column:
    return btrim(text, lit(ASCII_SPACE))


def split_sentences(text: ColumnOrName) -> Column:
    """Split text on runs of ``.``, ``!`` and ``?``, and trim each sentence."""
    return transform(
        split(text, r"[.!?]+"), lambda sentence: strip_whitespace(sentence)
    )
