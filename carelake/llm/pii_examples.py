"""Generate synthetic PII detector training examples for unannotated corpora.

Fake PII and non-PII hard negatives are injected into text from the corpus, with and without preceding context
keywords. All values are synthetic.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring, translate, xxhash64

from carelake.llm.batches import map_slices, to_strings
from carelake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from carelake.llm.tables import sample_documents
from carelake.settings import SEED
from carelake.sources.workspace import materialise_and_count

NUM_EXAMPLES = 8_000
_NUM_SOURCE_DOCUMENTS = 400

# Format placeholders: each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "&": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Formats by PII kind. Unambiguous formats are PII in any context; ambiguous ones only after a context keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## @ ~~~~~~~.net",
        "~~é~~@~~~ü~~.de",
        "~~~~~ñ.##@~~~~#.~~~~~~.es",
    ),
    "ip": (
        "2001:^^^:^^^^::^^^^",
        "2a0#:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "1##[.]%#[.]1##[.]%#",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0049 %# #######",
    ),
    "national_id": ("%##-##-####", "1##-##-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00 &&&& #### #### #### ##",
        "FR00#######################",
    ),
    "secret": (
        "~~_~~~~_************************",
        "~~~_************************************",
    ),
}
_AMBIGUOUS_FORMATS = {
    "card": ("################", "####.####.####.####"),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0%-1#", "1#/0%/19##", "2#.0%.200#"),
    "secret": ("^" * 32, "^" * 40, "^" * 64, "*" * 24, "*" * 42 + "=="),
}
_NON_PII_FORMATS = (
    *(fmt for formats in _AMBIGUOUS_FORMATS.values() for fmt in formats),
    "978-#-###-#####-#",
    "1############",
    "202#-0%-1# 1#:3#:4#",
    "19##-20##",
    "% ### ###",
    "%#.######",
    "%.#.%##.9##",
    "1#:2#:3#",
    "## ## ## ## ## ##",
    "&&##&&&&########",
    "~~~~~~@%.##.#",
    "~~~~-~~~~~~-~~~~~-~~~~-202#",
    "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
)
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{} is ", "{} no. ", '{} = "', "{}=")


def _generate_value(kind: str, formats: tuple[str, ...], rng: Random) -> str:
    value = "".join(
        rng.choice(_ALPHABETS.get(character, character))
        for character in rng.choice(formats)
    )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    # A mistyped card number is still sensitive, so only some are given a valid Luhn check digit.
    if kind == "card" and rng.random() < 0.3:
        return next(
            candidate
            for digit in string.digits
            if passes_luhn(extract_digits(candidate := value[:-1] + digit))
        )
    return value


def _inject_value(source_text: str, rng: Random) -> tuple[str, list[dict]]:
    kind = "harmless" if rng.random() < 0.4 else rng.choice(list(CONTEXT_KEYWORDS))
    has_keyword = rng.random() < 0.5 or kind not in (*_UNAMBIGUOUS_FORMATS, "harmless")
    formats = (
        _UNAMBIGUOUS_FORMATS.get(kind, ())
        + _AMBIGUOUS_FORMATS.get(kind, ()) * has_keyword
        or _NON_PII_FORMATS
    )
    prefix = (
        rng.choice(_PREFIX_TEMPLATES).format(rng.choice(CONTEXT_KEYWORDS[kind].split()))
        if has_keyword
        else ""
    )
    value = _generate_value(kind, formats, rng)
    offset = rng.randrange(len(source_text) + 1)
    left_context = f"{source_text[max(offset - 60, 0) : offset]} {prefix}"
    text = f"{left_context}{value}{rng.choice(('', '', '.', ','))} {source_text[offset : offset + 30]}"
    return text, (
        []
        if kind == "harmless"
        else [
            {"kind": kind, "start": len(left_context), "end": len(left_context + value)}
        ]
    )


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES, seed: int = SEED
) -> DataFrame:
    """Generate about ``num_examples`` snippets with ground-truth ``spans`` from documents sampled by ID hash.

    Digits and at signs are stripped from the source text first so that it contains no unlabelled PII.
    """
    excerpt = translate(
        substring(col("text").cast("string"), 1, 1000), string.digits + "@", ""
    )
    sampled_df = sample_documents(
        docs.select("doc_id", excerpt.alias("text")), _NUM_SOURCE_DOCUMENTS, seed
    )
    source_df, num_docs = materialise_and_count(
        sampled_df.select(xxhash64("doc_id", lit(seed)).alias("draw"), "text")
    )

    def generate_batch(seeds: pa.Array, texts: pa.Array) -> zip:
        text_rng_pairs = zip(to_strings(texts), map(Random, seeds.to_pylist()))
        return zip(
            *(
                _inject_value(text, rng)
                for text, rng in text_rng_pairs
                for _ in range(num_examples // num_docs or 1)
            )
        )

    return map_slices(
        source_df,
        generate_batch,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
