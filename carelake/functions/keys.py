"""Grouping keys for Spark's sort-based operators: windows and aggregations over strings or structs."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash of the keys, which preserves the grouping and makes sorting several times faster.

    Spark's sorter resolves most comparisons using an 8-byte prefix of the first key. IDs such as ADM000000123
    share a common prefix, and structs and arrays have no sort prefix at all.
    """
    return [xxhash64(*keys), *keys]
