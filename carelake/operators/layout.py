"""Deterministic partitioning and ordering of training data."""

import math

from pyspark.sql import DataFrame

from carelake.sources.workspace import materialise

PARTITION_ROWS = 20_000

# With ``many_passes``, the partition count is capped at this number until partitions reach this many rows.
_FEW_PARTITIONS = 12
_LARGE_PARTITION_ROWS = 320_000


def repartition_deterministically(
    df: DataFrame, key: str, row_count: int, many_passes: bool = False
) -> DataFrame:
    """Materialise a DataFrame with a partitioning and sort order that depend only on its data.

    MLlib samples per partition, so the same seed reproduces a model only under the same layout. The partition
    count is proportional to the row count. Iterative algorithms (``many_passes``) get larger partitions, since
    launching a task and caching its result cost more than a pass over a small partition.
    """
    num_partitions = max(1, math.ceil(row_count / PARTITION_ROWS))
    if many_passes:
        num_partitions = min(
            num_partitions,
            max(_FEW_PARTITIONS, math.ceil(row_count / _LARGE_PARTITION_ROWS)),
        )
    return materialise(df.repartition(num_partitions, key).sortWithinPartitions(key))
