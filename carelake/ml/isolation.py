"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that take few random splits to isolate."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from carelake.functions.draws import uniform
from carelake.operators.cells import to_location_matrix
from carelake.sources import files
from carelake.sources.tables import write_table

NUM_TREES = 200
ROWS_PER_TREE = 256

_MAX_DEPTH = math.ceil(math.log2(ROWS_PER_TREE))
_NUM_INTERNAL_NODES = 2**_MAX_DEPTH - 1
_TREE_SCHEMA = "tree int, axis array<int>, cut array<double>, path_length array<double>"


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Each matrix has one row per tree, with nodes in heap order.

    ``axis`` and ``cut`` hold each split's feature index and threshold. ``path_length`` holds each leaf's path
    length, normalised by the average path length.
    """

    axis: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, features: Column, path: str, seed: int
    ) -> "IsolationForest":
        """Build the trees in parallel, each on its own sample of the whole table, and save them to ``path``.

        ``features`` is an array of doubles. Trees sample from a shared pool as large as all their samples
        combined, so the table is read once and each row is hashed once.
        """
        row_count = max(df.count(), 1)
        pool_size = min(row_count, NUM_TREES * ROWS_PER_TREE)
        candidates = (
            df.filter(uniform(key, seed=seed, stream="pool") < pool_size / row_count)
            .select(
                key,
                features.alias("location"),
                explode(sequence(lit(0), lit(NUM_TREES - 1))).alias("tree"),
            )
            .select(
                "tree",
                "location",
                uniform(key, "tree", seed=seed, stream="tree").alias("draw"),
            )
            .filter(col("draw") < 1.5 * ROWS_PER_TREE / pool_size)
        )
        partitioned = candidates.repartition(
            min(NUM_TREES, df.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        write_table(
            partitioned.groupBy("tree").applyInArrow(
                lambda sample: _build_tree(sample, seed), _TREE_SCHEMA
            ),
            path,
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest | None":
        if not files.exists(spark, f"{path}/_SUCCESS"):
            return None
        trees = spark.read.schema(_TREE_SCHEMA).parquet(path).toArrow().sort_by("tree")
        return cls(
            *(
                np.array(trees.column(name).to_pylist())
                for name in ("axis", "cut", "path_length")
            )
        )

    def score(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``anomaly_score``: near 1 for easily isolated outliers, about 0.5 or less for inliers."""

        def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = 2.0 ** -self._mean_path_length(to_location_matrix(batch))
                yield batch.drop_columns("location").append_column(
                    "anomaly_score", pa.array(scores)
                )

        schema = StructType(list(df.schema)).add("anomaly_score", "double")
        return df.withColumn("location", features).mapInArrow(add_scores, schema)

    def _mean_path_length(self, points: np.ndarray) -> np.ndarray:
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        lengths = np.zeros(len(points))
        for split_features, thresholds, path_length in zip(
            self.axis, self.cut, self.path_length
        ):
            nodes = np.zeros(len(points), dtype=np.int64)
            for _ in range(_MAX_DEPTH):
                nodes = (
                    2 * nodes
                    + 1
                    + (values[row_offsets + split_features[nodes]] > thresholds[nodes])
                )
            lengths += path_length[nodes - _NUM_INTERNAL_NODES]
        return lengths / len(self.axis) if len(self.axis) else lengths + 1


def average_path_length(num_rows: int) -> float:
    """Return the expected number of splits needed to isolate one row in a sample of ``num_rows``."""
    return (
        max(num_rows - 1, 0)
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )


def _build_tree(candidates: pa.Table, seed: int) -> pa.Table:
    tree_id = candidates.column("tree")[0].as_py()
    sample = to_location_matrix(candidates.sort_by("draw").slice(0, ROWS_PER_TREE))
    rng = np.random.default_rng([seed, tree_id])
    split_features = np.zeros(_NUM_INTERNAL_NODES, np.int32)
    thresholds = np.full(_NUM_INTERNAL_NODES, np.inf)
    lengths = np.zeros(_NUM_INTERNAL_NODES + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        varying_features = (
            np.flatnonzero((points != points[:1]).any(axis=0))
            if depth < _MAX_DEPTH
            else ()
        )
        if len(varying_features) == 0:
            # All thresholds below a leaf are infinite, so rows end up in its leftmost descendant.
            lengths[((node + 1) << (_MAX_DEPTH - depth)) - 1 - _NUM_INTERNAL_NODES] = (
                depth + average_path_length(len(points))
            )
            continue
        split_features[node] = varying_features[rng.integers(len(varying_features))]
        values = points[:, split_features[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    normalised_lengths = (
        lengths / average_path_length(len(sample)) if len(sample) > 1 else lengths + 1
    )
    return pa.table(
        {
            "tree": pa.array([tree_id], pa.int32()),
            "axis": [split_features],
            "cut": [thresholds],
            "path_length": [normalised_lengths],
        }
    )
