"""Exact density-based clustering (DBSCAN) whose cost doesn't grow with the number of neighbour pairs.

In a dense region nearly all points are neighbours of each other, so enumerating pairs would be quadratic.
Instead, most points are resolved within their own cell and only the rest are replicated to other cells:

1. In each cell, points with enough local neighbours are confirmed cores (``sure``). They form local clusters.
2. Each cell's largest local cluster (``main``) has one central representative (``envoy``). Representatives
   within the radius of each other merge their local clusters into groups.
3. Unresolved points are replicated to the cells within their radius: unconfirmed points and minor clusters to
   all of them, main clusters only to those of a larger group. The largest group is not replicated.
4. The resulting edges connect local clusters and the remaining cores into the final clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, lit, when
from pyspark.sql.types import StructType

from carelake.operators import cells
from carelake.operators.cells import (
    CELL_ROWS,
    BoundingBoxes,
    to_location_matrix,
    squared_distances,
)
from carelake.operators.components import connected_components
from carelake.operators.joins import salted_join
from carelake.session import run_concurrently
from carelake.sources.workspace import materialise

# Approximate limit on the number of entries in a distance matrix within a task.
_MAX_MATRIX_ENTRIES = 2**18

_DISTRICT_CELLS = 1024


def dbscan(
    rows: DataFrame,
    key: str,
    radius: float,
    min_points: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the ``point_role`` and ``cluster_id`` of rows with a unique ``key`` and a ``location``.

    A core point has at least ``min_points`` rows within the radius, including itself. A cluster's ID is its
    smallest core key, a border point takes the smallest adjacent cluster ID, and noise has no cluster.
    """
    id_type = rows.schema[key].dataType.simpleString()
    points = rows.groupBy("location").agg(
        F.min(key).alias("id"), count("*").alias("copies"), lit(0).alias("space")
    )
    points = materialise(points)
    trees, cell_rows = cells.fit_split_trees(points, cell_rows)
    assigned = cells.assign_cells(points, trees)
    added_fields = StructType.fromDDL(
        f"node {id_type}, sure boolean, main boolean, envoy boolean"
    )
    clustered_schema = StructType([*assigned.schema, *added_fields])
    clustered = materialise(
        assigned.groupBy("cell").applyInArrow(
            lambda cell: _cluster_cell(cell, radius, min_points), clustered_schema
        )
    )

    groups, boxes = run_concurrently(
        rows.sparkSession,
        lambda: _group_representatives(clustered, radius),
        lambda: cells.compute_bounding_boxes(clustered, trees),
    )
    group_edges = groups.select("node", "component").toDF("source", "target")
    cell_ranks = _rank_cells(
        groups.select("cell", "component").toArrow(),
        2 ** trees[0].depth if trees else 1,
    )

    cell_neighbours = cells.cogroup_by_cell(
        _replicate_to_candidate_cells(clustered, boxes, cell_ranks, radius),
        clustered,
        lambda queries, cell_points: _find_cell_neighbours(
            queries, cell_points, radius
        ),
        StructType.fromDDL(
            f"node {id_type}, sure boolean, neighbours bigint, touched array<{id_type}>"
        ),
        cell_rows,
    )
    roles = _assign_roles_and_clusters(
        materialise(cell_neighbours), group_edges, min_points
    )
    cluster_id = when(col("point_role").isNull(), col("node")).otherwise(
        col("cluster_id")
    )
    labels_by_location = clustered.join(roles, "node", "left").select(
        "location",
        coalesce("point_role", lit("core")).alias("point_role"),
        cluster_id.alias("cluster_id"),
    )
    return salted_join(
        rows.select(key, "location"), labels_by_location, "location"
    ).drop("location")


def _replicate_to_candidate_cells(
    clustered: DataFrame,
    boxes: dict[int, BoundingBoxes],
    cell_ranks: np.ndarray,
    radius: float,
) -> DataFrame:
    """Replicate each point to the cells that must be searched for its neighbours."""

    def find_target_cells(
        space: int, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        is_main = batch.column("main").to_numpy(zero_copy_only=False)
        ranks = np.where(is_main, cell_ranks[batch.column("home").to_numpy()], np.inf)
        padded_squared_radius = np.full(batch.num_rows, radius**2 * (1 + 1e-12))
        return boxes[space].reach(
            to_location_matrix(batch), padded_squared_radius, (ranks, cell_ranks)
        )

    return cells.replicate_to_cells(
        clustered.withColumnRenamed("cell", "home"), find_target_cells
    )


def _assign_roles_and_clusters(
    cell_neighbours: DataFrame, group_edges: DataFrame, min_points: int
) -> DataFrame:
    """Step 4: assign each node a role and cluster. Cores without edges are omitted; each is its own cluster."""
    non_cores = (
        cell_neighbours.filter(~col("sure"))
        .groupBy("node")
        .agg((F.sum("neighbours") < min_points).alias("sparse"))
        .filter("sparse")
    )
    edges_to_cores = materialise(
        cell_neighbours.select(
            col("node").alias("source"), explode("touched").alias("target")
        )
        .distinct()
        .join(non_cores.toDF("target", "sparse"), "target", "left_anti")
        .join(non_cores.toDF("source", "sparse"), "source", "left")
    )
    core_edges = (
        edges_to_cores.filter(col("sparse").isNull())
        .drop("sparse")
        .unionByName(group_edges)
    )
    clusters = materialise(connected_components(core_edges))
    borders = (
        edges_to_cores.filter("sparse")
        .join(clusters.toDF("target", "component"), "target", "left")
        .groupBy(col("source").alias("node"))
        .agg(F.min(coalesce("component", "target")).alias("cluster_id"))
    )
    role = when(col("cluster_id").isNull(), "noise").otherwise("border")
    non_core_labels = non_cores.join(borders, "node", "left").select(
        "node", "cluster_id", role.alias("point_role")
    )
    core_labels = clusters.toDF("node", "cluster_id").withColumn(
        "point_role", lit("core")
    )
    return core_labels.unionByName(non_core_labels)


def _rows_per_chunk(columns: int) -> int:
    return max(1, _MAX_MATRIX_ENTRIES // max(1, columns))


def _label_radius_components(locations: np.ndarray, radius: float) -> np.ndarray:
    """Label each point with the first index in its connected component. Visited points are not searched for again."""
    labels = np.arange(len(locations))
    unvisited = labels.copy()
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            chunk, frontier = np.split(frontier, [_rows_per_chunk(len(unvisited))])
            in_radius = (
                squared_distances(locations[chunk], locations[unvisited]) <= radius**2
            ).any(axis=0)
            labels[unvisited[in_radius]] = root
            frontier = np.concatenate([unvisited[in_radius], frontier])
            unvisited = unvisited[~in_radius]
    return labels


def _cluster_cell(cell: pa.Table, radius: float, min_points: int) -> pa.Table:
    """Step 1: cluster one cell. ``node`` is the smallest ID in a confirmed core's local cluster, else the point's own ID."""
    cell = cell.sort_by("id")
    locations = to_location_matrix(cell)
    weights = cell.column("copies").to_numpy()
    neighbour_counts = np.zeros_like(weights)
    unconfirmed = np.arange(cell.num_rows)
    offset = 0
    while len(unconfirmed) and offset < cell.num_rows:
        chunk = slice(offset, offset + _rows_per_chunk(len(unconfirmed)))
        neighbour_counts[unconfirmed] += (
            squared_distances(locations[unconfirmed], locations[chunk]) <= radius**2
        ) @ weights[chunk]
        unconfirmed = unconfirmed[neighbour_counts[unconfirmed] < min_points]
        offset = chunk.stop

    is_core = neighbour_counts >= min_points
    node_indices = np.arange(cell.num_rows)
    is_main = np.zeros_like(is_core)
    is_representative = np.zeros_like(is_core)
    if is_core.any():
        node_indices[is_core] = np.flatnonzero(is_core)[
            _label_radius_components(locations[is_core], radius)
        ]
        is_main = is_core & (
            node_indices == np.bincount(node_indices[is_core]).argmax()
        )
        centroid_distances = squared_distances(
            locations[is_main], locations[is_main].mean(axis=0, keepdims=True)
        )
        is_representative[np.flatnonzero(is_main)[centroid_distances.argmin()]] = True
    added_columns = {
        "node": cell.column("id").take(node_indices),
        "sure": is_core,
        "main": is_main,
        "envoy": is_representative,
    }
    return pa.table(dict(zip(cell.column_names, cell.columns)) | added_columns)


def _group_representatives(clustered: DataFrame, radius: float) -> DataFrame:
    """Step 2: find each representative's ``component`` using overlapping cell ranges. Step 3 finds any missed edges."""

    def build_edges(cell_range: pa.Table) -> pa.Table:
        nodes = cell_range.column("node")
        return pa.table(
            {
                "source": nodes,
                "target": nodes.take(
                    _label_radius_components(to_location_matrix(cell_range), radius)
                ),
            }
        )

    representatives = clustered.filter("envoy").select("cell", "node", "location")
    range_id = floor(col("cell") / _DISTRICT_CELLS)
    cell_ranges = representatives.withColumn(
        "district", explode(array(range_id, range_id + 1))
    ).groupBy("district")
    edges = cell_ranges.applyInArrow(
        build_edges,
        representatives.selectExpr("node AS source", "node AS target").schema,
    )
    components = representatives.drop("location").join(
        connected_components(edges), "node", "left"
    )
    return materialise(
        components.withColumn("component", coalesce("component", "node"))
    )


def _rank_cells(groups: pa.Table, cell_count: int) -> np.ndarray:
    """Rank cells by the size of their main cluster's group. Rank 0 is the group that spans the most cells."""
    _, group_indices, group_sizes = np.unique(
        groups.column("component").to_numpy(), return_inverse=True, return_counts=True
    )
    ranks = np.full(cell_count, cell_count)
    ranks[groups.column("cell").to_numpy()] = np.argsort(np.argsort(-group_sizes))[
        group_indices
    ]
    return ranks


def _find_cell_neighbours(
    queries: pa.Table, cell_points: pa.Table, radius: float
) -> pa.Table:
    """Step 3: count each query point's ``neighbours`` in the cell and list the distinct nodes they belong to."""
    cell_points = cell_points.sort_by("node")
    nodes = cell_points.column("node").combine_chunks().dictionary_encode()
    node_starts = np.flatnonzero(np.diff(nodes.indices.to_numpy(), prepend=-1))
    point_locations = to_location_matrix(cell_points)
    weights = cell_points.column("copies").to_numpy()
    query_locations = to_location_matrix(queries)
    chunk_size = _rows_per_chunk(len(point_locations))

    neighbour_counts = []
    adjacent_nodes = []
    adjacent_counts = [[0]]
    for start in range(0, len(query_locations), chunk_size):
        in_radius = (
            squared_distances(
                query_locations[start : start + chunk_size], point_locations
            )
            <= radius**2
        )
        node_in_radius = np.logical_or.reduceat(in_radius, node_starts, axis=1)
        neighbour_counts.append(in_radius @ weights)
        adjacent_nodes.append(np.nonzero(node_in_radius)[1])
        adjacent_counts.append(node_in_radius.sum(axis=1))
    offsets = np.concatenate(adjacent_counts).cumsum()
    return pa.table(
        {
            "node": queries.column("node"),
            "sure": queries.column("sure"),
            "neighbours": np.concatenate(neighbour_counts),
            "touched": pa.ListArray.from_arrays(
                offsets, nodes.dictionary.take(np.concatenate(adjacent_nodes))
            ),
        }
    )
