"""A tree-structured Bayesian network (Chow and Liu, 1968) that models dependencies between categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, stack

from carelake.functions.draws import uniform
from carelake.functions.literals import nested_literal
from carelake.session import run_concurrently
from carelake.sources.workspace import collect_bounded
from carelake.synthetic.profile import (
    category_frequencies,
    cumulative_probabilities,
    inverse_cdf_index,
    sample_ids,
)

MAX_VALUE_PAIRS = 1_000_000

# Each conditional distribution is smoothed with this many pseudo-counts from the column's marginal distribution,
# so that a value unique to one patient doesn't leak that patient's other values.
_SMOOTHING_ROWS = 5


@dataclass(frozen=True)
class Node:
    """A column and the cumulative probabilities of its values (``shares``), conditional on each parent value."""

    column: str
    parent: str | None
    values: list[str | None]
    shares: list[list[float]]


def fit_network(df: DataFrame, columns: Sequence[str]) -> list[Node]:
    """Fit the network and return its nodes in topological order. An edge is added only if it improves the AIC."""
    frequencies, pair_counts = run_concurrently(
        df.sparkSession,
        lambda: category_frequencies(df, columns),
        lambda: _count_value_pairs(df, columns),
    )
    indices = {
        name: {value: i for i, (value, _) in enumerate(entries)}
        for name, entries in frequencies.items()
    }
    crosstabs = {
        (a, b): np.zeros((len(indices[a]), len(indices[b])))
        for a, b in combinations(columns, 2)
    }
    for a, b, value_a, value_b, count in pair_counts:
        crosstabs[a, b][indices[a][value_a], indices[b][value_b]] = count
    crosstabs |= {(b, a): crosstab.T for (a, b), crosstab in crosstabs.items()}
    gains = {edge: _information_gain(crosstab) for edge, crosstab in crosstabs.items()}

    nodes: dict[str, Node] = {}
    while remaining := [name for name in columns if name not in nodes]:
        edges = [
            (parent, child)
            for parent in nodes
            for child in remaining
            if gains[parent, child] > 0
        ]
        parent, child = max(edges, key=gains.get, default=(None, remaining[0]))
        totals = np.array([count for _, count in frequencies[child]], dtype=float)
        counts = (
            [totals]
            if parent is None
            else crosstabs[parent, child] + _SMOOTHING_ROWS * totals / totals.sum()
        )
        nodes[child] = Node(
            child,
            parent,
            list(indices[child]),
            [cumulative_probabilities(row) for row in counts],
        )
    return list(nodes.values())


def sample_from_network(
    spark: SparkSession, nodes: Sequence[Node], num_rows: int, seed: int
) -> DataFrame:
    """Generate rows by ancestral sampling: each column is conditioned on the value sampled for its parent."""
    df = sample_ids(spark, num_rows).withColumns(
        {
            f"_chance_{node.column}": uniform(
                "sample_id", seed=seed, stream=node.column
            )
            for node in nodes
        }
    )
    for node in nodes:
        cdf = get(
            nested_literal(node.shares, "array<array<double>>"),
            col(node.parent) if node.parent else 0,
        )
        df = df.withColumn(
            node.column, inverse_cdf_index(cdf, col(f"_chance_{node.column}"))
        )
    values = (
        get(nested_literal(node.values, "array<string>"), node.column).alias(
            node.column
        )
        for node in nodes
    )
    return df.select("sample_id", *values)


def _count_value_pairs(df: DataFrame, columns: Sequence[str]) -> list:
    joint_df = df.groupBy(
        *(col(name).cast("string").alias(name) for name in columns)
    ).count()
    exprs = [
        expr
        for a, b in combinations(columns, 2)
        for expr in (lit(a), lit(b), col(a), col(b))
    ]
    names = ["a", "b", "value_a", "value_b"]
    counts = (
        joint_df.select(stack(lit(len(exprs) // 4), *exprs).alias(*names), "count")
        .groupBy(names)
        .sum("count")
    )
    return collect_bounded(counts, MAX_VALUE_PAIRS, "pairs of category values")


def _information_gain(counts: np.ndarray) -> float:
    """Return the log-likelihood gain of an edge between two columns, minus an AIC penalty of 1 per added parameter."""
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / max(counts.sum(), 1)
    nonzero = counts > 0
    return (
        counts[nonzero] * np.log(counts[nonzero] / expected[nonzero])
    ).sum() - np.prod(np.array(counts.shape) - 1)
