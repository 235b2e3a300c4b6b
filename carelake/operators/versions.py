"""Record deduplication and slowly changing dimension (SCD) type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from carelake.functions.keys import prepend_key_hash
from carelake.functions.numeric import any_of, zero_if_null


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``precedence`` values. Nulls rank lowest.

    The remaining columns break ties, so the result is independent of input order. Partial aggregation reduces
    heavily duplicated keys before the shuffle.
    """
    tiebreakers = [name for name in rows.columns if name not in (*key, *precedence)]
    deduplicated = rows.groupBy(prepend_key_hash(*key)).agg(
        F.max(struct(*precedence, *tiebreakers)).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(rows.columns)


def init_scd2_history(batch: DataFrame, effective_at: Column) -> DataFrame:
    """Initialise an SCD2 history in which every row of the batch is the current version 1 of its key."""
    return batch.withColumns(
        _scd2_columns(lit(1), effective_at, lit(None).cast("timestamp"))
    )


def merge_scd2_versions(
    current: DataFrame,
    batch: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    effective_at: Column,
) -> DataFrame:
    """Merge a batch with one row per key into the current versions of an SCD2 history.

    Returns the rows that replace the current versions: unchanged, expired and newly inserted versions.
    A version expires if a tracked column differs (treating null as an empty string) and it became valid before
    ``effective_at``. Merging the same batch again, or an older one, is therefore a no-op.
    """
    attribute_cols = [name for name in batch.columns if name != key]
    existing = current.select(
        key, struct(*attribute_cols, "scd_version", "scd_valid_from").alias("old")
    )
    incoming = batch.select(key, struct(*attribute_cols).alias("new"))

    def as_string(side: str, name: str) -> Column:
        return coalesce(col(side)[name].cast("string"), lit(""))

    def build_version(
        side: str, version: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        fields = {name: col(side)[name] for name in attribute_cols} | _scd2_columns(
            version, valid_from, valid_to
        )
        return struct(*(value.alias(name) for name, value in fields.items()))

    has_changed = any_of(
        as_string("old", name) != as_string("new", name) for name in tracked_cols
    )
    should_expire = (
        col("new").isNotNull()
        & has_changed
        & (col("old.scd_valid_from") < effective_at)
    )
    old_version = build_version(
        "old",
        col("old.scd_version"),
        col("old.scd_valid_from"),
        when(should_expire, effective_at),
    )
    new_version = build_version(
        "new",
        zero_if_null("old.scd_version") + 1,
        effective_at,
        lit(None).cast("timestamp"),
    )
    versions = array(
        when(col("old").isNotNull(), old_version),
        when(col("old").isNull() | should_expire, new_version),
    )
    return (
        existing.join(incoming, key, "full")
        .select(key, inline(versions))
        .filter(col("scd_version").isNotNull())
    )


def _scd2_columns(
    version: Column, valid_from: Column, valid_to: Column
) -> dict[str, Column]:
    return {
        "scd_version": version,
        "scd_valid_from": valid_from,
        "scd_valid_to": valid_to,
        "scd_is_current": valid_to.isNull(),
    }
