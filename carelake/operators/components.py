"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from carelake.operators.joins import salted_join
from carelake.sources.workspace import MAX_BROADCAST_KEYS, materialise_and_count


def local_connected_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the minimum node id in their component. Runs locally within a task."""
    labels = np.arange(num_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[sources], labels[targets]),
            np.minimum(labels[sources], labels[targets]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def connected_components(
    edges: DataFrame, broadcast_threshold: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Label each ``node`` of the ``source``/``target`` edges with the minimum node id of its ``component``.

    Self-loops are ignored. The graph is contracted until no edges remain. Each iteration hashes every node and merges
    it into the lowest-hash node reachable within any single batch of edges. This shrinks even a long chain by a constant
    factor, so the iteration count is logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected Components at
    Scale via Local Contractions"). Merges are applied with a broadcast join if small enough, otherwise a salted join.
    """

    def relabel(
        pairs: DataFrame, join_key: str, labels: DataFrame, max_label_count: int
    ) -> DataFrame:
        reordered = pairs.select(
            *sorted(pairs.columns, key=lambda column: column == join_key)
        )
        if max_label_count <= broadcast_threshold:
            labelled = reordered.join(
                broadcast(labels.toDF(join_key, "_label")), join_key, "left"
            )
        else:
            labelled = salted_join(reordered, labels.toDF(join_key, "_label"), join_key)
        return labelled.withColumn(join_key, coalesce("_label", join_key)).select(
            pairs.columns
        )

    merges = []
    for iteration in count():
        star_edges, edge_count = materialise_and_count(
            _contract_to_stars(edges, iteration)
        )
        if not edge_count:
            break
        min_hash_target = F.min(
            struct(xxhash64("target", lit(iteration)), "target")
        ).target
        merges.append(
            materialise_and_count(star_edges.groupBy("source").agg(min_hash_target))
        )
        edges = relabel(
            relabel(star_edges, "source", *merges[-1]), "target", *merges[-1]
        )

    labels, label_count = merges.pop() if merges else (star_edges, 0)
    for merge, _ in reversed(merges):
        labels, label_count = materialise_and_count(
            relabel(merge.toDF("node", "component"), "component", labels, label_count)
        )
    labels = labels.toDF("node", "component")
    return relabel(
        labels, "component", labels.groupBy("component").agg(F.min("node")), label_count
    )


def _contract_to_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Contract each batch of edges into stars: every node points to the lowest-hash node reachable in the batch."""
    edges = edges.select("source", "target").filter(col("source") != col("target"))

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2])
            hashes = pa.concat_arrays(batch.columns[2:])
            nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
            roots = local_connected_components(
                len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            )
            yield pa.record_batch({"source": nodes, "target": nodes.take(roots)})

    hashed_edges = edges.select(
        "*",
        *(
            xxhash64(endpoint, lit(iteration)).alias(f"{endpoint}_draw")
            for endpoint in edges.columns
        ),
    )
    return hashed_edges.mapInArrow(contract_batches, edges.schema.toNullable())
