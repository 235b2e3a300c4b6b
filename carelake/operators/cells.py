"""Spatial partitioning: split points into cells with balanced row counts and route query rows to those cells.

Rows have a ``location`` (an array of doubles) and a ``space`` (a numeric id that separates independent point
sets). Cell boundaries adapt to the data, so dense regions get smaller cells and tasks stay balanced.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.functions.draws import uniform
from carelake.settings import SEED
from carelake.sources.workspace import materialise

CELL_ROWS = 4096

# Past this limit cells grow in size rather than number, which bounds the sample and the trees sent to every task.
MAX_CELLS = 2**16
_SAMPLES_PER_CELL = 16

# A row may be replicated to many cells, so rows are routed in small batches.
_ROUTING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SplitTree:
    """A k-d tree with internal nodes stored in heap order. Its leaves are the cells, numbered from left to right."""

    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: float) -> "SplitTree":
        """Bisect the sample until there are at least ``cells`` leaves. Every reachable leaf contains sample points."""
        depth = math.ceil(math.log2(max(cells, 1)))
        axes = np.zeros(2**depth - 1, dtype=int)
        thresholds = np.zeros(2**depth - 1)
        queue = deque([sample])
        for node in range(len(thresholds)):
            points = queue.popleft()
            axes[node], thresholds[node] = _find_median_split(points)
            left_mask = points[:, axes[node]] < thresholds[node]
            queue += [points[left_mask], points[~left_mask]]
        return cls(depth, axes, thresholds)

    def home(self, locations: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each location."""
        row_indices = np.arange(len(locations))
        nodes = np.zeros(len(locations), dtype=np.int64)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (locations[row_indices, self.axis[nodes]] >= self.cut[nodes])
            )
        return nodes - len(self.cut)


def _find_median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the highest-variance axis and its most balanced split value. If all points are equal, they all go left."""
    std_devs = np.std(points - points[0], axis=0) if len(points) else np.zeros(1)
    if not std_devs.any():
        return 0, np.inf
    values = np.sort(points[:, std_devs.argmax()])
    split_indices = np.flatnonzero(np.diff(values)) + 1
    return (
        std_devs.argmax(),
        values[split_indices[np.abs(split_indices - len(values) / 2).argmin()]],
    )


class BoundingBoxes:
    """Minimum bounding boxes of the points in each cell and each subtree of a split tree."""

    def __init__(self, tree: SplitTree, cells: np.ndarray, points: np.ndarray):
        low = np.full((2**tree.depth, points.shape[1]), np.inf)
        high = -low
        np.minimum.at(low, cells, points)
        np.maximum.at(high, cells, points)
        shapes = [(2**level, -1, points.shape[1]) for level in range(tree.depth + 1)]
        self._levels = [
            (low.reshape(shape).min(axis=1), high.reshape(shape).max(axis=1))
            for shape in shapes
        ]

    def reach(
        self,
        locations: np.ndarray,
        squared_radius: np.ndarray,
        ranks: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and cell indices of every pair where the cell's bounding box is within the row's radius.

        If ``ranks`` is given as ``(row_ranks, cell_ranks)``, a row only matches cells with a lower rank than its own.
        """
        row_indices = np.arange(len(locations))
        nodes = np.zeros(len(locations), dtype=np.int64)
        for level, (low, high) in enumerate(self._levels):
            if level:
                row_indices = np.repeat(row_indices, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            coords = locations[row_indices]
            squared_distance = np.square(
                np.maximum(0, np.maximum(low[nodes] - coords, coords - high[nodes]))
            ).sum(axis=1)
            # Empty boxes are at infinite distance and must be excluded even when the radius is infinite.
            in_range = (squared_distance <= squared_radius[row_indices]) & np.isfinite(
                squared_distance
            )
            if ranks is not None:
                row_ranks, cell_ranks = ranks
                in_range &= (
                    cell_ranks.reshape(len(low), -1).min(axis=1)[nodes]
                    < row_ranks[row_indices]
                )
            row_indices = row_indices[in_range]
            nodes = nodes[in_range]
        return row_indices, nodes


def to_location_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``location`` column of rows from a single space to a matrix."""
    values = pc.list_flatten(rows.column("location")).to_numpy()
    return values.reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 1))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. Uses differences, not dot products, so equal points give exactly 0."""
    distances = np.zeros((len(left), len(right)))
    for axis in range(left.shape[1]):
        distances += np.square(left[:, axis, None] - right[None, :, axis])
    return distances


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return ``(value, indices)`` for each distinct value, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def fit_split_trees(
    points: DataFrame, cell_rows: int = CELL_ROWS
) -> tuple[dict[int, SplitTree], int]:
    """Fit one tree per non-empty space on a bounded sample. Return the trees and the target rows per cell."""
    row_counts = dict(points.groupBy("space").count().collect())
    cell_rows = max(cell_rows, math.ceil(sum(row_counts.values()) / MAX_CELLS))
    trees = dict.fromkeys(row_counts, SplitTree.fit(np.zeros((0, 1)), 1))
    large_spaces = [
        space for space, row_count in row_counts.items() if row_count > cell_rows
    ]
    if large_spaces:
        is_sampled = (
            uniform("space", "location", seed=SEED) < _SAMPLES_PER_CELL / cell_rows
        )
        sample = (
            points.where(col("space").isin(large_spaces) & is_sampled)
            .select("space", "location")
            .toArrow()
        )
        for space, positions in positions_by_value(sample.column("space").to_numpy()):
            trees[space] = SplitTree.fit(
                to_location_matrix(sample.take(positions)),
                row_counts[space] / cell_rows,
            )
    return trees, cell_rows


def compute_bounding_boxes(
    points: DataFrame, trees: dict[int, SplitTree]
) -> dict[int, BoundingBoxes]:
    """Build each space's bounding boxes from the minimum and maximum coordinates in every cell."""
    extents = (
        points.select("space", "cell", posexplode("location").alias("axis", "value"))
        .groupBy("space", "cell", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .toArrow()
        .sort_by([("cell", "ascending"), ("axis", "ascending")])
    )
    boxes = {}
    for space, positions in positions_by_value(extents.column("space").to_numpy()):
        cell, axis, low, high = (
            extents.column(name).to_numpy()[positions]
            for name in ("cell", "axis", "low", "high")
        )
        corners = np.concatenate([low, high]).reshape(-1, axis.max() + 1)
        boxes[space] = BoundingBoxes(trees[space], np.tile(cell[axis == 0], 2), corners)
    return boxes


def replicate_to_cells(
    df: DataFrame, route: Callable[[int, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Replicate rows to each target ``cell``. ``route(space, batch)`` returns paired row indices and cell ids."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, positions in positions_by_value(
                batch.column("space").to_numpy()
            ):
                for start in range(0, len(positions), _ROUTING_BATCH_SIZE):
                    chunk = batch.take(positions[start : start + _ROUTING_BATCH_SIZE])
                    row_indices, cells = route(space, chunk)
                    yield chunk.take(row_indices).append_column(
                        "cell", pa.array(cells, pa.int64())
                    )

    return df.mapInArrow(route_batches, StructType(list(df.schema)).add("cell", "long"))


def assign_cells(df: DataFrame, trees: dict[int, SplitTree]) -> DataFrame:
    """Add the ``cell`` that contains each row. Rows whose space has no tree are dropped."""
    in_known_spaces = df.where(col("space").isin(list(trees)))
    if all(tree.depth == 0 for tree in trees.values()):
        return in_known_spaces.withColumn("cell", lit(0).cast("long"))
    return replicate_to_cells(
        in_known_spaces,
        lambda space, batch: (
            np.arange(batch.num_rows),
            trees[space].home(to_location_matrix(batch)),
        ),
    )


def cogroup_by_cell(
    queries: DataFrame,
    points: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    cell_rows: int,
) -> DataFrame:
    """Cogroup queries and points by cell and apply ``compare`` to each cell that has queries.

    To limit skew, cells with many queries are salted into several buckets, each with a full copy of the cell's points.
    """
    queries = materialise(queries)
    queries_per_bucket = 2 * cell_rows
    # One row per cell, so the size of this broadcast is bounded by ``MAX_CELLS``.
    bucket_counts = broadcast(
        queries.groupBy("space", "cell").agg(
            ceil(count("*") / queries_per_bucket).alias("shares")
        )
    )

    def group_by_salted_cell(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(bucket_counts, ["space", "cell"]).withColumn("share", salt)
        # Both sides may derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
        aliased = salted.select(*(col(name).alias(name) for name in salted.columns))
        return aliased.groupBy("space", "cell", "share")

    def compare_if_queried(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        return (
            compare(cell_queries, cell_points)
            if cell_queries.num_rows
            else to_arrow_schema(schema).empty_table()
        )

    query_salt = pmod(xxhash64(*queries.columns), col("shares"))
    all_salts = explode(sequence(lit(0), col("shares") - 1))
    cogrouped = group_by_salted_cell(queries, query_salt).cogroup(
        group_by_salted_cell(points, all_salts)
    )
    return cogrouped.applyInArrow(compare_if_queried, schema)
