"""Exact percentiles and modes for groups of any size.

Spark's ``percentile`` and ``mode`` buffer all distinct values of a group in the memory of one task.
Here the values are counted in a shuffle, a histogram locates the bounded block that contains each target rank,
and only those blocks are sorted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    min_by,
    struct,
    when,
)

from carelake.functions.numeric import any_of, finite_or_null
from carelake.operators.ordered import with_value_blocks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_columns(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value`` rows, so they can all be processed in one pass."""
    values = [col(name).cast(as_type).alias(name) for name in columns]
    return rows.select(*keep, *values).unpivot(
        list(keep), list(columns), "column_name", "value"
    )


def value_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return each group's distinct values, including null, as ``value`` with their counts as ``copies``."""
    return rows.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("copies")
    )


def percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a value, with a linearly interpolated percentile for each named fraction."""
    return percentiles_of_counts(value_counts(rows, keys, value_col), keys, fractions)


def percentiles_of_counts(
    counts: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Compute ``percentiles`` from the output of ``value_counts``.

    Each group needs at most two blocks per fraction. If the caller sets ``few_groups``, the list of those
    blocks is broadcast to avoid shuffling the other values again.
    """
    values = counts.select(
        struct(*keys), finite_or_null(col("value").cast("double")), "copies"
    )
    values = values.toDF("group", "value", "copies").filter(col("value").isNotNull())
    values = with_value_blocks(values, ["group"], "value").withColumnRenamed(
        "value_block", "block"
    )
    ranks = {name: col("last_rank") * fraction for name, fraction in fractions.items()}
    target_blocks = _find_blocks_for_ranks(values, ranks.values())
    end_rank = col("first_rank") + F.sum("copies").over(
        Window.partitionBy("group", "block").orderBy("value")
    )
    return (
        values.join(
            broadcast(target_blocks) if few_groups else target_blocks,
            ["group", "block"],
        )
        .repartition("group")
        .withColumn("end_rank", end_rank)
        .groupBy("group")
        .agg(*(_interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()))
        .select("group.*", *ranks)
    )


def _find_blocks_for_ranks(values: DataFrame, ranks: Iterable[Column]) -> DataFrame:
    """Return the blocks containing a rank's floor or ceiling, with their ``first_rank`` and their group's ``last_rank``."""
    group_window = Window.partitionBy("group")
    size = col("size")
    first_rank = col("first_rank")
    return (
        values.groupBy("group", "block")
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "first_rank", F.sum(size).over(group_window.orderBy("block")) - size
        )
        .withColumn("last_rank", F.sum(size).over(group_window) - 1)
        .filter(
            any_of(
                (ceil(rank) >= first_rank) & (floor(rank) < first_rank + size)
                for rank in ranks
            )
        )
    )


def _interpolate_at_rank(rank: Column) -> Column:
    lower, upper = (
        F.min(when(index < col("end_rank"), col("value")))
        for index in (floor(rank), ceil(rank))
    )
    return lower + (upper - lower) * F.max(rank - floor(rank))


def column_percentiles(
    rows: DataFrame, columns: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute percentiles over whole columns, returning one row per ``column_name`` that has a value."""
    counts = value_counts(unpivot_columns(rows, columns), ["column_name"])
    return percentiles_of_counts(counts, ["column_name"], fractions, few_groups=True)


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has a value."""
    return (
        dict(column_percentiles(rows, columns, {"median": 0.5}).collect())
        if columns
        else {}
    )


def column_modes(
    rows: DataFrame, columns: Sequence[str], as_type: str = "string"
) -> dict:
    """Return the most frequent non-null value of each column that has one, breaking ties by the smallest value."""
    if not columns:
        return {}
    counts = value_counts(
        unpivot_columns(rows, columns, as_type=as_type).dropna(), ["column_name"]
    )
    mode = min_by("value", struct(-col("copies"), "value"))
    return dict(counts.groupBy("column_name").agg(mode).collect())
