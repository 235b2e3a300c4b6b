"""Exact k-nearest-neighbour join that avoids comparing all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from carelake.functions.keys import prepend_key_hash
from carelake.operators import cells
from carelake.operators.cells import (
    CELL_ROWS,
    BoundingBoxes,
    SplitTree,
    to_location_matrix,
    positions_by_value,
    squared_distances,
)
from carelake.sources.workspace import materialise

# Within a task, points are compared in blocks of about this size.
_BLOCK_POINTS = 128


def nearest_points(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    decimals: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each ``query`` with its ``k`` nearest ``point`` values and the ``distance`` to each.

    Both inputs have ``space`` and ``location``. A query matches only points in the same space, and may appear in
    several spaces. The distance is the mean squared difference of the coordinates, rounded to ``decimals``.
    Ties are broken by the smaller ``point_id``; ``point`` is an arbitrary payload returned for each neighbour.

    Each query first searches its own cell to get a search radius. It is replicated to other cells only if they
    overlap that radius.
    """
    # Among points at the same location, only the first k can ever be selected.
    location_window = Window.partitionBy(prepend_key_hash("space", "location")).orderBy(
        "point_id"
    )
    points = materialise(
        points.withColumn("copy", row_number().over(location_window))
        .filter(col("copy") <= k)
        .drop("copy")
    )
    trees, cell_rows = cells.fit_split_trees(points, cell_rows)
    has_multiple_cells = any(tree.depth for tree in trees.values())
    assigned_points = cells.assign_cells(points, trees)
    assigned_points = (
        materialise(assigned_points) if has_multiple_cells else assigned_points
    )

    query_fields = [queries.schema[name] for name in ("query", "space", "location")]
    point_fields = [points.schema[name] for name in ("point_id", "point")]
    schema = (
        StructType(query_fields + point_fields)
        .add("distance", "double")
        .add("radius", "double")
    )

    def find_candidates(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        cell_points = cell_points.sort_by("point_id")
        query_indices, point_indices, distances = _search_cell(
            to_location_matrix(cell_queries),
            to_location_matrix(cell_points),
            k,
            decimals,
        )
        is_last = np.diff(query_indices, append=-1) != 0
        radius = np.where(
            np.bincount(query_indices)[query_indices] == k, distances, np.inf
        )
        columns = [
            cell_queries.column(field.name).take(query_indices)
            for field in query_fields
        ]
        columns += [
            cell_points.column(field.name).take(point_indices) for field in point_fields
        ]
        return pa.table(
            [*columns, distances, pa.array(radius, mask=~is_last)], names=schema.names
        )

    candidates = cells.cogroup_by_cell(
        cells.assign_cells(queries, trees),
        assigned_points,
        find_candidates,
        schema,
        cell_rows,
    )
    if has_multiple_cells:
        candidates = materialise(candidates)
        queries_with_radius = candidates.dropna(subset="radius").select(
            "query", "space", "location", "radius"
        )
        replicated_queries = _replicate_to_neighbour_cells(
            queries_with_radius,
            trees,
            cells.compute_bounding_boxes(assigned_points, trees),
            decimals,
        )
        candidates = candidates.unionByName(
            cells.cogroup_by_cell(
                replicated_queries, assigned_points, find_candidates, schema, cell_rows
            )
        )
    rank = row_number().over(
        Window.partitionBy(prepend_key_hash("query")).orderBy("distance", "point_id")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= k)
        .select("query", "point", "distance")
    )


def _replicate_to_neighbour_cells(
    queries: DataFrame,
    trees: dict[int, SplitTree],
    boxes: dict[int, BoundingBoxes],
    decimals: int | None,
) -> DataFrame:
    """Replicate each query to the other cells within its ``radius``."""

    def find_target_cells(
        space: int, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        locations = to_location_matrix(batch)
        radius = batch.column("radius").to_numpy()
        rows, target_cells = boxes[space].reach(
            locations, _squared_radius(radius, locations, decimals)
        )
        is_other_cell = target_cells != trees[space].home(locations)[rows]
        return rows[is_other_cell], target_cells[is_other_cell]

    return cells.replicate_to_cells(queries, find_target_cells)


def _squared_radius(
    distance: np.ndarray, locations: np.ndarray, decimals: int | None
) -> np.ndarray:
    """Convert a distance to a squared Euclidean radius, padded to include every distance that rounds to it."""
    tolerance = 0.0 if decimals is None else 10.0**-decimals
    return (distance + tolerance) * locations.shape[1] * (1 + 1e-12)


def _search_cell(
    queries: np.ndarray, points: np.ndarray, k: int, decimals: int | None
) -> list[np.ndarray]:
    """Run the two-phase search in one cell. Return query indices, point indices and distances, by query then distance."""
    tree = SplitTree.fit(points, len(points) / _BLOCK_POINTS)
    point_blocks = tree.home(points)
    blocks = dict(positions_by_value(point_blocks))
    radius = np.full(len(queries), np.inf)

    def search_block(query_indices: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
        distances = (
            squared_distances(queries[query_indices], points[blocks[block]])
            / points.shape[1]
        )
        distances = distances if decimals is None else distances.round(decimals)
        if distances.shape[1] >= k:
            radius[query_indices] = np.minimum(
                radius[query_indices], np.partition(distances, k - 1, axis=1)[:, k - 1]
            )
        rows, columns = np.nonzero(distances <= radius[query_indices, None])
        return query_indices[rows], blocks[block][columns], distances[rows, columns]

    query_blocks = tree.home(queries)
    candidates = [
        search_block(query_indices, block)
        for block, query_indices in positions_by_value(query_blocks)
    ]
    rows, target_blocks = BoundingBoxes(tree, point_blocks, points).reach(
        queries, _squared_radius(radius, queries, decimals)
    )
    is_other_block = target_blocks != query_blocks[rows]
    rows, target_blocks = rows[is_other_block], target_blocks[is_other_block]
    candidates += [
        search_block(rows[positions], block)
        for block, positions in positions_by_value(target_blocks)
    ]

    query_indices, point_indices, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((point_indices, distances, query_indices))
    rank = np.arange(len(order)) - np.searchsorted(
        query_indices[order], query_indices[order]
    )
    return [
        values[order[rank < k]] for values in (query_indices, point_indices, distances)
    ]
