"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.workspace import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "x",
    "naïve 日本語 🙂 wide gap",
    "a\x00b \x0bc\x0c",
    "y" * 5000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 12
        ).split()
    return " ".join(words)


def ascii_words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]
