"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small bounding box, and a
reader that filters on any of the dimensions can prune most shards.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    floor,
    greatest,
    lit,
    struct,
)

from carelake.llm.batches import with_computed_columns
from carelake.llm.ordering import with_exclusive_prefix_sums
from carelake.session import map_concurrently
from carelake.sources.tables import write_table

BITS = 10


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of coordinates (Skilling, "Programming the Hilbert Curve")."""
    axes = coordinates.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


def _compute_quantile_levels(df: DataFrame, dimension: str, bits: int) -> pa.Table:
    """Return the minimum ``value`` of each ``level``. Levels use exact ranks, so skewed values span the whole axis."""
    counts_df = df.groupBy(col(dimension).alias("value")).agg(count("*").alias("rows"))
    ranked_df, (total_rows,) = with_exclusive_prefix_sums(
        counts_df, ["value"], ["rows"]
    )
    level = floor(
        (col("rows_before") + col("rows") / 2) / max(total_rows, 1) * 2**bits
    ).alias("level")
    levels_df = (
        ranked_df.filter(col("value").isNotNull())
        .groupBy(level)
        .agg(F.min("value").alias("value"))
    )
    return levels_df.toArrow().sort_by("level")


def _assign_levels(values: pa.Array, levels: pa.Table) -> np.ndarray:
    encoded = values.drop_null().dictionary_encode()
    level_indices = (
        np.searchsorted(
            levels["value"].to_numpy(),
            encoded.dictionary.to_numpy(zero_copy_only=False),
            "right",
        )
        - 1
    )
    coordinates = np.zeros(len(values), np.int64)
    coordinates[values.is_valid().to_numpy(zero_copy_only=False)] = levels[
        "level"
    ].to_numpy()[level_indices][encoded.indices]
    return coordinates


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    row_size: Column | None = None,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = BITS,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and ``slot`` (its zero-based position in the shard).

    Rows are sorted by Hilbert index and split into ranges of equal total ``row_size``. Each row is assigned by its
    midpoint, so a shard's size differs from the mean by less than the largest row. Without ``row_size``, row counts
    differ by at most one. A curve cell can span shards, so a hot source or language doesn't skew shard sizes.

    Nulls map to the low end of their dimension, and sizes that are null or below 1 count as 1. Rows in one cell are
    ordered by ``tie_breakers``, and duplicate rows get consecutive positions. Very small inputs leave some shards empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard and a dimension, and the curve index must fit in 63 bits"
        )
    level_tables = map_concurrently(
        df.sparkSession,
        lambda dimension: _compute_quantile_levels(df, dimension, bits),
        dimensions,
    )

    def compute_curve_index(*columns: pa.Array) -> list[np.ndarray]:
        return [
            hilbert_index(
                np.array(list(map(_assign_levels, columns, level_tables))), bits
            )
        ]

    indexed_df = with_computed_columns(
        df, dimensions, compute_curve_index, "curve_index long", limit=None
    )
    keyed_df = indexed_df.select(
        struct("curve_index", *tie_breakers).alias("place"),
        greatest(lit(1), lit(1) if row_size is None else row_size)
        .cast("long")
        .alias("size"),
        lit(1).alias("rows"),
        struct("*").alias("row"),
    )
    prefix_sums_df, (total_size, _) = with_exclusive_prefix_sums(
        keyed_df, ["place", "size"], ["size", "rows"]
    )
    doubled_midpoint = (2 * col("size_before") + col("size")).cast("decimal(20, 0)")
    sharded_df = prefix_sums_df.withColumn(
        "shard",
        call_function(
            "div", doubled_midpoint * num_shards, lit(2 * total_size or 1)
        ).cast("int"),
    )
    # Safe to broadcast: there is only one row per shard.
    offsets_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("rows_before").alias("first"))
    )
    output_cols = (
        col("row")[name].alias(name)
        for name in indexed_df.columns
        if name.lower() not in ("shard", "slot")
    )
    return sharded_df.join(offsets_df, "shard").select(
        *output_cols, "shard", (col("rows_before") - col("first")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write one partition per shard in slot order, then a manifest of per-shard min/max bounds. The path must be new."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_table(
        sorted_df,
        f"{path}/rows",
        partition_by=["shard"],
        mode="errorifexists",
        rebalance=False,
    )
    bounds = (
        struct(*(agg_func(name).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    manifest_df = (
        sharded_df.groupBy("shard")
        .agg(count("*"), *bounds)
        .toDF("shard", "n_rows", "least", "greatest")
    )
    # Store the schema in the manifest too, because an empty table has no files to infer it from.
    schema_placeholder = lit(None).cast(sharded_df.schema.toNullable())
    write_table(
        manifest_df.withColumn("row", schema_placeholder),
        f"{path}/manifest",
        mode="errorifexists",
    )


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read rows within the inclusive per-dimension ``bounds``, pruning non-overlapping shards before file listing."""
    manifest_df = spark.read.parquet(f"{path}/manifest")
    schema = manifest_df.schema["row"].dataType
    for name, (low, high) in bounds.items():
        manifest_df = manifest_df.filter(
            (col("greatest")[name] >= low) & (col("least")[name] <= high)
        )
    shard_paths = [
        f"{path}/rows/shard={row.shard}"
        for row in manifest_df.select("shard").collect()
    ]
    df = (
        spark.read.schema(schema)
        .option("basePath", f"{path}/rows")
        .parquet(*shard_paths)
        .select(*schema.names)
    )
    for name, (low, high) in bounds.items():
        df = df.filter(col(name).between(low, high))
    return df
