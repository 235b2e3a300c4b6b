"""Build Zstandard dictionaries from excerpts of a bounded sample of texts."""

from collections.abc import Sequence

import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, length, lit, substring

# Maximum characters taken from each text, so long texts don't dominate the sample.
_EXCERPT_CHARACTERS = 2048


def excerpt() -> Column:
    """Extract up to ``_EXCERPT_CHARACTERS`` characters from the middle of the ``text`` column."""
    text = col("text").cast("string")
    start = greatest((length(text) - _EXCERPT_CHARACTERS) / 2, lit(0)).cast("int") + 1
    return substring(text, start, lit(_EXCERPT_CHARACTERS)).alias("text")


def build_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, list(samples), k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using the samples as a raw content dictionary.
        return b" " + b"".join(samples)[:size]
