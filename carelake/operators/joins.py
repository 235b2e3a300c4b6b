"""Joins for skewed fact tables, where one key, such as the placeholder patient, may hold a third of the rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# A key is hot if it exceeds this fraction of all rows, or the per-task row limit for a single key.
# Keys below the minimum row count are never worth salting.
HOT_KEY_FRACTION = 1 / 200
HOT_KEY_ROWS = 200_000
_MIN_HOT_KEY_ROWS = 500

# Maximum number of rows that these operators broadcast.
MAX_BROADCAST_ROWS = 100_000


def find_hot_keys(
    facts: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS, **aggregates: Column
) -> DataFrame:
    """Return the hot keys as ``_hot_key``, with their salt bucket count (``_shares``) and any extra aggregates.

    The limit bounds the broadcast size. Any key it excludes holds under 0.001% of the rows and needs no salting.
    """
    counts = facts.groupBy(col(key).alias("_hot_key")).agg(
        count("*").alias("rows"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    skew_threshold = greatest(count("*") * HOT_KEY_FRACTION, lit(_MIN_HOT_KEY_ROWS))
    rows_per_bucket = facts.agg(least(skew_threshold, lit(hot_rows))).scalar()
    hot_keys = counts.withColumn("_shares", ceil(col("rows") / rows_per_bucket)).filter(
        col("_shares") > 1
    )
    return broadcast(
        hot_keys.orderBy(desc("rows"), "_hot_key")
        .limit(MAX_BROADCAST_ROWS)
        .drop("rows")
    )


def with_salt_counts(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add the columns from ``find_hot_keys``. ``_shares`` is 1 for keys that aren't hot."""
    joined = df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
    return joined.withColumn("_shares", coalesce("_shares", lit(1))).drop("_hot_key")


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join a lookup table of any size, with one row per key, onto facts.

    Fact rows with a hot key, including null, are salted by a hash of their first column, which should be a
    row identifier. Only lookup rows with a hot key are replicated, once per salt bucket.
    """
    hot_keys = find_hot_keys(facts, key, hot_rows)
    salt = pmod(xxhash64(facts.columns[0]), col("_shares"))
    all_salts = explode(sequence(lit(0), col("_shares") - 1))
    salted_facts = (
        with_salt_counts(facts, key, hot_keys)
        .withColumn("_share", salt)
        .drop("_shares")
    )
    salted_lookup = (
        with_salt_counts(lookup, key, hot_keys)
        .withColumn("_share", all_salts)
        .drop("_shares")
    )
    lookup_columns = [name for name in lookup.columns if name != key]
    return salted_facts.join(salted_lookup, [key, "_share"], "left").select(
        *facts.columns, *lookup_columns
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join per-category aggregates, such as per test or insurer, onto facts, avoiding a shuffle if possible.

    Spark can't tell in advance that such an aggregate is small, so it is computed first and broadcast if it fits.
    Otherwise this falls back to a salted join.
    """
    collected = lookup.limit(broadcast_rows + 1).toArrow()
    if len(collected) > broadcast_rows:
        return salted_join(facts, lookup, key)
    lookup_columns = [name for name in lookup.columns if name != key]
    broadcast_lookup = broadcast(
        facts.sparkSession.createDataFrame(collected, lookup.schema)
    )
    return facts.join(broadcast_lookup, key, "left").select(
        *facts.columns, *lookup_columns
    )


def join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns of ``keys``."""
    key_struct = struct(*keys.columns)
    return df.join(
        keys.select(key_struct.alias("_key")), key_struct == col("_key"), how
    )


def join_summaries(
    base: DataFrame, summaries: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join summaries with one row per key onto a base table.

    Each fact table is aggregated before it is joined, which avoids join fan-out and key skew.
    """
    return reduce(
        lambda joined, summary: joined.join(summary, key, "left"), summaries, base
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_summaries(summaries: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Full outer join any number of summaries with one row per key, in a single shuffle. Null keys match."""
    unioned = union_all(summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
