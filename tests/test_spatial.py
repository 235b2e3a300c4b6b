"""Test that nearest-neighbour search and DBSCAN are exact regardless of spatial partition size."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from carelake.operators import density
from carelake.operators.cells import BoundingBoxes, SplitTree
from carelake.operators.density import dbscan
from carelake.operators.neighbours import nearest_points
from carelake.sources.workspace import create_small_dataframe
from tests.brute_force import density_clusters
from tests.support import assert_same_rows

lattice_points = arrays(
    float, st.tuples(st.integers(1, 40), st.just(2)), elements=st.integers(-4, 4)
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    points=lattice_points,
    queries=lattice_points,
    cells=st.integers(1, 16),
    radius=st.sampled_from([0, 1, 3, np.inf]),
)
def test_candidate_cells_cover_all_points_within_query_radius(
    points, queries, cells, radius
):
    tree = SplitTree.fit(points, cells)
    cell_ids = tree.home(points)
    candidates = set(
        zip(
            *BoundingBoxes(tree, cell_ids, points).reach(
                queries, np.full(len(queries), radius**2)
            )
        )
    )
    within_radius = np.linalg.norm(queries[:, None] - points[None], axis=2) <= radius
    assert {
        (query, cell_ids[point]) for query, point in zip(*np.nonzero(within_radius))
    } <= candidates
    assert {cell for _, cell in candidates} | set(tree.home(queries)) <= set(cell_ids)


@pytest.mark.parametrize("cell_rows", [4, 60, 10_000])
def test_nearest_points_matches_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    cases = {
        "lattice with ties and copies": (
            rng.integers(0, 7, (150, 2)),
            rng.integers(0, 6, (500, 2)),
        ),
        "queries far from the points": (
            rng.normal(6, 1, (150, 3)),
            rng.normal(0, 1, (400, 3)),
        ),
        "fewer points than wanted": (
            rng.normal(size=(100, 1)),
            rng.normal(size=(2, 1)),
        ),
        "no points": (rng.normal(size=(3, 1)), np.zeros((0, 1))),
    }
    queries, points, expected = [], [], []
    for space, (query_coords, point_coords) in enumerate(cases.values()):
        ids = rng.permutation(len(point_coords)).tolist()
        points += [
            (space, coords.astype(float).tolist(), point_id, point_id)
            for coords, point_id in zip(point_coords, ids)
        ]
        for coords in query_coords.astype(float):
            nearest = sorted(
                zip(
                    np.square(point_coords - coords).mean(axis=1).round(9).tolist(), ids
                )
            )[:3]
            expected += [
                (len(queries), point_id, distance) for distance, point_id in nearest
            ]
            queries.append((space, coords.tolist(), len(queries)))
    neighbours_df = nearest_points(
        create_small_dataframe(
            spark, queries, "space int, location array<double>, query int"
        ),
        create_small_dataframe(
            spark, points, "space int, location array<double>, point_id int, point int"
        ),
        k=3,
        decimals=9,
        cell_rows=cell_rows,
    )
    assert_same_rows(neighbours_df, expected)


def edge_case_points() -> np.ndarray:
    rng = np.random.default_rng(2)
    angles = np.linspace(0, 1.9 * np.pi, 300)
    shapes = {
        "two dense blobs": np.vstack(
            [rng.normal(0, 0.8, (300, 2)), rng.normal((30, 0), 0.5, (200, 2))]
        ),
        "a thin chain around one of them": 12
        * np.column_stack([np.cos(angles), np.sin(angles)]),
        "scattered points": rng.uniform(40, 58, (350, 2)),
        "copies that are dense by themselves": np.full((5, 2), -30.0),
        "too few copies": np.full((4, 2), -40.0),
        "a border point exactly in reach of two clusters": [
            (70 + x, 0) for x in (-2, -2, -2, -1, 0, 1, 2, 2, 2)
        ],
    }
    return rng.permutation(np.vstack(list(shapes.values())))


@pytest.mark.parametrize("cell_rows", [8, 90, 10_000])
def test_dbscan_matches_brute_force(spark, cell_rows):
    locations = edge_case_points()
    ids = [f"P{n:04}" for n in range(len(locations))]
    expected = density_clusters(ids, locations, radius=1.0, min_points=5)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    points_df = create_small_dataframe(
        spark, zip(ids, locations.tolist()), "patient_id string, location array<double>"
    )
    assert_same_rows(dbscan(points_df, "patient_id", 1.0, 5, cell_rows), expected)


def test_dbscan_merges_cells_connected_only_by_representative_points(spark):
    square = np.random.default_rng(3).uniform(0, 0.5, (400, 2))
    two_squares = np.vstack([square, square + 10])
    points_df = create_small_dataframe(
        spark, enumerate(two_squares.tolist()), "id int, location array<double>"
    )
    assert_same_rows(
        dbscan(points_df, "id", 1.0, 5, cell_rows=100),
        [(n, "core", n // 400 * 400) for n in range(800)],
    )


def test_dbscan_preserves_clusters_when_representatives_span_many_cell_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(density, "_DISTRICT_CELLS", 2)
    locations = edge_case_points()
    points_df = create_small_dataframe(
        spark, enumerate(locations.tolist()), "id int, location array<double>"
    )
    expected = density_clusters(
        list(range(len(locations))), locations, radius=1.0, min_points=5
    )
    assert_same_rows(dbscan(points_df, "id", 1.0, 5, cell_rows=30), expected)
