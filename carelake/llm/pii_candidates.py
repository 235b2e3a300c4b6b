"""PII span matching: strict patterns, high-recall candidate patterns, and feature extraction."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "secret",
)


class Span(NamedTuple):
    """A half-open range of code points."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    characters = re.sub("[^0-9A-Z]+", "", value)[:34]
    return (
        int(
            "0"
            + "".join(
                str(int(character, 36)) for character in characters[4:] + characters[:4]
            )
        )
        % 97
    )


def _has_valid_octets(value: str) -> bool:
    return all(
        int("0" + octet.lstrip("0")[:4]) <= 255 for octet in re.findall("[0-9]+", value)
    )


# Patterns and validators for formats that are always treated as PII. A pattern's second alternative consumes
# runs of characters in which no match can start, which keeps the search linear.
_STRICT_MATCHERS = {
    "email": (
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
    ),
    "ip": (r"([0-9]++(?:\.[0-9]++){3})|[0-9]++", _has_valid_octets),
    "card": (
        r"([0-9](?:[ -]?[0-9])++)",
        lambda value: 13 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
_STRICT_MATCHERS = {
    kind: (re.compile(pattern), is_valid)
    for kind, (pattern, is_valid) in _STRICT_MATCHERS.items()
}

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?)"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot )"
_DIGIT_GROUPS_PATTERN = r"(?<![\w+])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])"

# Candidate patterns are tuned for recall, so several may match identical or overlapping spans.
_CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,6}}",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    ("card", r"(?<!\w)[0-9]{13,19}(?!\w)"),
    ("card", r"(?<!\w)[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?!\w)"),
    ("phone", _DIGIT_GROUPS_PATTERN),
    (
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("national_id", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"),
    (
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![0-9])",
    ),
    (
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}",
    ),
]
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]

# Every span contains one of these characters and no line break, so lines without them can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@\[({]")

# Keywords that typically precede each PII kind, or non-sensitive numbers ("harmless").
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach correo courriel",
    "ip": "ip address host client login server",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer tin",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth dob birthday geboren naissance nacimiento",
    "secret": "token secret password key apikey bearer authorization",
    "harmless": "order invoice tracking isbn serial sku part ref ticket total amount population version build "
    "commit checksum sha md id timestamp published updated released install",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARACTERS = 40


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def propose(text: str) -> tuple[list[Span], list[Span]]:
    """Return the strict pattern matches, ordered by kind and then start, and the remaining candidate spans."""
    line_ranges = list(_iter_candidate_lines(text))
    strict = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_MATCHERS.items()
        for line_range in line_ranges
        for match in pattern.finditer(text, *line_range)
        if match[1] and is_valid(match[1])
    ]
    candidates = {
        Span(kind, *match.span())
        for line_range in line_ranges
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, *line_range)
    }
    return strict, sorted(candidates.difference(strict))


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + 2]
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    digit_groups = re.findall("[0-9]+", value) or [""]
    context_words = re.findall(r"[^\W\d_]+", before.lower())[-3:]
    digits = "".join(digit_groups)
    format_features = (
        *(span.kind == kind for kind in PII_KINDS),
        *map(
            len,
            (
                value,
                digits,
                digit_groups,
                digit_groups[0],
                digit_groups[-1],
                set(value),
            ),
        ),
        *map(value.count, " -.:(_"),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        value.startswith("+"),
        value[-1].isalpha(),
        int(digits[:1] or -1),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        span.kind == "ip" and _has_valid_octets(value),
    )
    context_features = (
        not _CONTEXT_KEYWORD_SETS[span.kind].isdisjoint(context_words),
        not _CONTEXT_KEYWORD_SETS["harmless"].isdisjoint(context_words),
        any(
            not _CONTEXT_KEYWORD_SETS[kind].isdisjoint(context_words)
            for kind in PII_KINDS
            if kind != span.kind
        ),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.rstrip().endswith(("#", "$", "€", "£", "/")),
        before.rstrip(" .-")[-1:].isdigit(),
        after.lstrip(" .-:")[:1].isdigit(),
    )
    return [float(feature) for feature in format_features + context_features]
