"""Helpers for running vectorised code on Arrow batches of text in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# Approximate bytes of text a task processes at a time. Intermediate arrays need about 20x the size of the text.
SLICE_BYTES = 2 * 1024 * 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices, each totalling at most ``limit`` plus the size of its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        offsets = counts_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        is_text = not pa.types.is_primitive(values.type.value_type)
        return np.diff(
            counts_to_offsets(_row_bytes(values.flatten()))[offsets]
            if is_text
            else 4 * offsets
        )
    return pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()


def slices(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``limit`` bytes of the given text or list column."""
    return (
        batch[span]
        for batch in batches
        for span in slice_by_size(_row_bytes(batch.column(column)), limit)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_strings(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into a single array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def cut(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the segments of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def join_runs(
    values: pa.LargeBinaryArray, offsets: np.ndarray, separator: bytes = b""
) -> pa.LargeBinaryArray:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values),
        pa.scalar(separator, pa.large_binary()),
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    size_col: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice to any number of rows. ``func`` takes the slice's columns and returns those of ``schema``."""
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_batch(func(*batch.columns), output_schema)
            for batch in slices(batches, size_col, limit)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    schema: str,
    limit: int | None = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` and append the resulting columns, described by ``schema``.

    Each call receives about ``limit`` bytes of the first input column. Columns are passed to Arrow by position, so
    any column name is supported. A new column replaces an existing column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    col_names = [name.lower() for name in df.columns]
    passthrough_indices = [
        i for i, name in enumerate(col_names) if name not in added_schema.names
    ]
    input_indices = [col_names.index(name.lower()) for name in input_cols]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(fields)]
    )
    added_arrow_schema = arrow_schema(schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, input_indices[0], limit) if limit else batches:
            columns = to_batch(
                func(*map(batch.column, input_indices)), added_arrow_schema
            ).columns
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passthrough_indices), *columns],
                names=positional_schema.names,
            )

    result_df = df.toDF(*(f"_{i}" for i in range(len(col_names)))).mapInArrow(
        append_columns, positional_schema
    )
    return result_df.toDF(*(field.name for field in fields))


def text_key() -> Column:
    """Return a 128-bit hash key for the ``text`` column. Null is hashed as the empty string."""
    return substring(
        unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256)), 1, 16
    )


def with_joined_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, matching its ``key`` column to ``key``. Its other columns replace any of the same name."""
    added_cols = [name for name in lookup_df.columns if name != "key"]
    joined_df = df.select(key.alias("key"), struct("*").alias("_row")).join(
        lookup_df, "key", "left"
    )
    passthrough_cols = (
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_cols
    )
    return joined_df.select(*passthrough_cols, *added_cols)


class _PickleByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
