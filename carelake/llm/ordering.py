"""Row positions and prefix sums over a globally sorted DataFrame."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from carelake.sources.workspace import materialise


def with_exclusive_prefix_sums(
    df: DataFrame, sort_columns: Sequence[str], sum_columns: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Add ``<column>_before``, the sum over all preceding rows, for each of ``sum_columns``, and also return their totals.

    Rows are range-partitioned, sorted and materialised, so executor loss can't change the partition boundaries.
    Only per-partition sums are collected to the driver. ``sum_columns`` must contain non-null integers.
    """
    sorted_df = materialise(
        df.orderBy(*sort_columns).withColumn("_range", spark_partition_id())
    )
    partition_sums = sorted(sorted_df.groupBy("_range").sum(*sum_columns).collect())
    offsets = np.cumsum(
        [[0] * len(sum_columns), *(row[1:] for row in partition_sums)], axis=0
    )
    partition_ids = np.array([row[0] for row in partition_sums])

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = None
        for batch in batches:
            if running_totals is None:
                running_totals = offsets[
                    np.searchsorted(partition_ids, batch["_range"][0].as_py())
                ].copy()
            for i, name in enumerate(sum_columns):
                values = batch[name].to_numpy()
                batch = batch.append_column(
                    f"{name}_before",
                    pa.array(running_totals[i] + np.cumsum(values) - values),
                )
                running_totals[i] += values.sum()
            yield batch

    schema = sorted_df.withColumns(
        {f"{name}_before": lit(None).cast("long") for name in sum_columns}
    ).schema
    return (
        sorted_df.mapInArrow(add_prefix_sums, schema).drop("_range"),
        offsets[-1].tolist(),
    )
