"""Skew-resistant running totals, ranks and forward fill that avoid sorting a hot key in a single task.

A window partitioned by key sends all rows of a hot key to one task. These operators split each key's rows into
blocks along the sort order, apply the window within each block, and propagate one summary row per block to the
later blocks. The caller supplies ``block``: any expression that is non-decreasing in the sort order, such as the
hour of a timestamp, ``time_block``, or the ``value_block`` column added by ``with_value_blocks``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    last,
    lit,
    log,
    max_by,
    signum,
    struct,
    when,
    xxhash64,
)

from carelake.functions.keys import prepend_key_hash
from carelake.functions.numeric import ColumnOrName, clip, column, zero_if_null
from carelake.functions.temporal import MICROS_PER_DAY, micros_between
from carelake.operators.joins import (
    MAX_BROADCAST_ROWS,
    HOT_KEY_ROWS,
    find_hot_keys,
    with_salt_counts,
)
from carelake.sources.workspace import materialise

VALUE_BLOCK_ROWS = 100_000

# The shuffle, window and join key of a block. See ``prepend_key_hash`` for why the hash comes first.
_BLOCK_KEYS = ["_hash", "_block"]

# Events are skewed in time, so a hot key is split into many more blocks than it has salt buckets.
_BLOCKS_PER_SALT_BUCKET = 32

_BLOCKS_PER_E_FOLD = 1024

# Offset that makes the logarithm of even the smallest double positive.
_LOG_OFFSET = 750


def magnitude_block(value: ColumnOrName) -> Column:
    """Map finite numbers to order-preserving blocks, each 0.1% wide, so the boundaries need no pass over the data."""
    log_bucket = floor((log(F.abs(value)) + _LOG_OFFSET) * _BLOCKS_PER_E_FOLD)
    return zero_if_null(signum(value).cast("long") * log_bucket)


def with_value_blocks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    block_rows: int = VALUE_BLOCK_ROWS,
) -> DataFrame:
    """Materialise each key's distinct numbers with an order-preserving ``value_block`` of at most ``block_rows`` rows.

    Initial blocks come from ``magnitude_block``. Oversized blocks are repeatedly split into equal-width ranges between
    their minimum and maximum. Each split narrows a block at least 64-fold, so doubles need at most eight splits.
    """
    block_key = struct(*keys, "value_block")
    low = col("_low")
    high = col("_high")
    num_splits = ceil(col("_rows") / block_rows) * _BLOCKS_PER_SALT_BUCKET
    refined_block = array_append(
        "value_block",
        zero_if_null(floor((col(value_col) - low) / (high - low) * num_splits)),
    )
    blocked = materialise(
        df.withColumn("value_block", array(magnitude_block(value_col)))
    )
    while True:
        block_stats = blocked.groupBy(block_key).agg(
            count("*"), F.min(value_col), F.max(value_col)
        )
        oversized = block_stats.toDF("_place", "_rows", "_low", "_high").filter(
            (col("_rows") > block_rows) & (low < high)
        )
        if oversized.isEmpty():
            return blocked
        # The limit bounds the broadcast size. Any remaining blocks are split in a later pass.
        joined = blocked.join(
            broadcast(oversized.limit(MAX_BROADCAST_ROWS)),
            block_key == col("_place"),
            "left",
        )
        blocked = materialise(
            joined.withColumn("value_block", refined_block).select(blocked.columns)
        )


def with_block_length(
    df: DataFrame, key: str, time_col: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add ``_block_length`` to sparse events for ``time_block``. Hot keys get as many blocks as needed; others get one.

    A hot key's block length is capped at one day, even if outlier timestamps widen its time range.
    """
    joined = with_salt_counts(
        df,
        key,
        find_hot_keys(
            df, key, hot_rows, _span=micros_between(F.min(time_col), F.max(time_col))
        ),
    )
    block_length = clip(
        floor(col("_span") / (col("_shares") * _BLOCKS_PER_SALT_BUCKET)),
        1,
        MICROS_PER_DAY,
    )
    return joined.withColumn("_block_length", block_length).drop("_span", "_shares")


def time_block(micros: ColumnOrName) -> Column:
    return zero_if_null(floor(column(micros) / col("_block_length")))


def _in_blocks(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Pack the keys and the block into one struct, which is null-safe as a join key, unlike the individual fields."""
    group = struct(*keys) if keys else lit(0)
    blocked = df.withColumn(
        "_block", struct(group.alias("group"), block.alias("number"))
    )
    return blocked.withColumn("_hash", xxhash64("_block")).drop(*keys)


def _restore_key_columns(
    blocked: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return blocked.select(
        *(
            col("_block.group")[name].alias(name) if name in keys else name
            for name in columns
        )
    )


def _all_blocks_window() -> WindowSpec:
    return Window.partitionBy(*prepend_key_hash("_block.group"))


def _preceding_blocks_window() -> WindowSpec:
    return (
        _all_blocks_window()
        .orderBy("_block.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_block_window(order_by: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(_BLOCK_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    amount_cols: Sequence[str],
) -> DataFrame:
    """For each amount column, add the inclusive running total ``<amount>_so_far`` and the key's ``<amount>_total``."""
    blocked = _in_blocks(df, keys, block)
    block_sums = blocked.groupBy(_BLOCK_KEYS).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    block_offsets = block_sums.select(
        *_BLOCK_KEYS,
        *(
            zero_if_null(F.sum(name).over(_preceding_blocks_window())).alias(
                f"{name}_so_far"
            )
            for name in amount_cols
        ),
        *(
            F.sum(name).over(_all_blocks_window()).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far")
        + F.sum(name).over(_running_block_window(order_by))
        for name in amount_cols
    }
    added_columns = block_offsets.drop(*_BLOCK_KEYS).columns
    return _restore_key_columns(
        blocked.join(block_offsets, _BLOCK_KEYS).withColumns(running_totals),
        keys,
        [*df.columns, *added_columns],
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    name: str = "rank",
) -> DataFrame:
    """Add a 64-bit rank: 1 plus the number of rows with the same key that sort strictly earlier."""
    blocked = _in_blocks(df, keys, block)
    block_sizes = blocked.groupBy(_BLOCK_KEYS).agg(count("*").alias("_size"))
    block_offsets = block_sizes.select(
        *_BLOCK_KEYS,
        zero_if_null(F.sum("_size").over(_preceding_blocks_window())).alias("_earlier"),
    )
    rank = col("_earlier") + F.rank().over(
        Window.partitionBy(_BLOCK_KEYS).orderBy(*order_by)
    )
    return _restore_key_columns(
        blocked.join(block_offsets, _BLOCK_KEYS).withColumn(name, rank),
        keys,
        [*df.columns, name],
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    fill_cols: Mapping[str, str],
) -> DataFrame:
    """For each ``{new name: source column}``, add the source value, or the key's last preceding non-null value if null."""
    # The block summaries and the rows reuse the same shuffle, so the input is computed only once.
    blocked = _in_blocks(df, keys, block).repartition(*_BLOCK_KEYS)
    last_values = blocked.groupBy(_BLOCK_KEYS).agg(
        *(
            max_by(source, when(column(source).isNotNull(), struct(*order_by))).alias(
                name
            )
            for name, source in fill_cols.items()
        )
    )
    preceding_values = last_values.select(
        *_BLOCK_KEYS,
        *(
            last(name, ignorenulls=True).over(_preceding_blocks_window()).alias(name)
            for name in fill_cols
        ),
    )
    filled_values = {
        name: coalesce(
            last(source, ignorenulls=True).over(_running_block_window(order_by)), name
        )
        for name, source in fill_cols.items()
    }
    return _restore_key_columns(
        blocked.join(preceding_values, _BLOCK_KEYS).withColumns(filled_values),
        keys,
        [*df.columns, *fill_cols],
    )
