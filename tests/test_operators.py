"""Tests that the scalable operators match naive reference implementations, including on their hot-key code paths."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    last,
    lit,
    rank,
    spark_partition_id,
    when,
)

from carelake.functions.temporal import MICROS_PER_HOUR
from carelake.ml.metrics import cumulative_class_counts
from carelake.operators.components import connected_components
from carelake.operators.cooccurrence import top_pairs
from carelake.operators.intervals import (
    count_subsequent_periods,
    max_distinct_in_window,
)
from carelake.operators.joins import align_summaries, lookup_join, salted_join
from carelake.operators.layout import PARTITION_ROWS, repartition_deterministically
from carelake.operators.moments import correlation
from carelake.operators.ordered import (
    forward_fill,
    magnitude_block,
    with_rank,
    with_running_totals,
    with_value_blocks,
)
from carelake.operators.quantiles import column_modes, percentiles
from carelake.sources.workspace import create_small_dataframe
from tests.support import assert_same_rows, settings

START = datetime(2024, 1, 1)


@pytest.fixture
def facts(spark):
    keys = Random(1).choices(
        ["hot", None, "a", "b", "unknown"], [30, 10, 1, 1, 1], k=400
    )
    return create_small_dataframe(spark, enumerate(keys), "id int, key string")


@pytest.fixture
def details(spark):
    return create_small_dataframe(
        spark,
        [("hot", 1), ("a", 2), ("b", None), ("unused", 4), (None, 5)],
        "key string, detail int",
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, details: salted_join(facts, details, "key", hot_rows=20),
        lambda facts, details: lookup_join(facts, details, "key"),
        lambda facts, details: lookup_join(facts, details, "key", broadcast_rows=2),
    ],
    ids=["salted", "broadcast", "too large to broadcast"],
)
def test_joins_match_plain_left_join(facts, details, join):
    assert_same_rows(
        join(facts, details),
        facts.join(details, "key", "left").select("id", "key", "detail").collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, facts, details):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(facts, details, "key", hot_rows=10)
        partition_sizes = Counter(
            partition
            for _, partition in joined_df.select(
                "detail", spark_partition_id()
            ).collect()
        )
    assert max(partition_sizes.values()) < facts.count() / 3


def test_aligned_summaries_match_on_null_keys(spark):
    left = create_small_dataframe(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = create_small_dataframe(spark, [(None, 3), ("b", 4)], "key string, y int")
    assert_same_rows(
        align_summaries([left, right], "key"),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


@pytest.fixture
def series(spark):
    rng = Random(2)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "a", None]),
            rng.randrange(60),
            rng.choice([None] * 9 + [n]),
        )
        for n in range(300)
    ]
    return create_small_dataframe(
        spark, rows, "id int, key string, time int, value int"
    )


def test_running_totals_match_plain_window(series):
    amounts = series.fillna(0)
    key_window = Window.partitionBy("key")
    expected = amounts.select(
        "*",
        F.sum("value").over(key_window.orderBy("time", "id")),
        F.sum("value").over(key_window),
    )
    actual = with_running_totals(
        amounts, ["key"], ["time", "id"], floor(col("time") / 7), ["value"]
    )
    assert_same_rows(actual, expected.collect())


def test_ranks_match_plain_window_with_ties(series):
    expected = series.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        with_rank(series, ["key"], ["time"], floor(col("time") / 7)), expected.collect()
    )


def test_forward_fill_propagates_across_all_null_blocks(series):
    last_non_null = last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    actual = forward_fill(
        series, ["key"], ["time", "id"], floor(col("time") / 3), {"known": "value"}
    )
    assert_same_rows(actual, series.withColumn("known", last_non_null).collect())


def test_magnitude_blocks_are_non_decreasing(spark):
    positive = [5e-324, 1e-300, 1e-9, 0.999999, 1.0, 1.000001, 12345.678, 1.7e308]
    values = sorted([*positive, *(-value for value in positive), 0.0])
    blocks = [
        block
        for (block,) in create_small_dataframe(spark, zip(values), "x double")
        .select(magnitude_block("x"))
        .collect()
    ]
    assert blocks == sorted(blocks)


def test_value_blocks_are_bounded_and_ordered_for_clustered_values(spark):
    clustered = {
        sign * (1 + step * 10.0**-scale)
        for sign in (1, -1)
        for scale in (6, 10, 14)
        for step in range(60)
    }
    df = create_small_dataframe(
        spark,
        [(key, value) for key in ("a", None) for value in (*clustered, 0.0)],
        "key string, x double",
    )
    rows = with_value_blocks(df, ["key"], "x", block_rows=10).collect()
    for key in ("a", None):
        blocks = [
            tuple(row.value_block)
            for row in sorted(rows, key=lambda row: row.x)
            if row.key == key
        ]
        assert len(blocks) == len(clustered) + 1 and blocks == sorted(blocks)
        assert max(Counter(blocks).values()) <= 10


def test_large_sort_over_narrow_value_range_is_spread_across_partitions(spark):
    scored_df = spark.range(1_000_000).select(
        lit(True).alias("label"), (col("id") + 1e10).alias("score")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mismatch_count = count_if(col("positives_so_far") != col("score") - 1e10 + 1)
        totals_df = cumulative_class_counts(scored_df, []).withColumn(
            "task", spark_partition_id()
        )
        partition_stats = (
            totals_df.groupBy("task").agg(F.count("*"), mismatch_count).collect()
        )
    assert all(
        num_rows < 250_000 and not mismatches
        for _, num_rows, mismatches in partition_stats
    )
    assert (
        percentiles(scored_df, ["label"], "score", {"median": 0.5}).first().median
        == 1e10 + 499_999.5
    )


def test_training_partition_count_scales_with_row_count(spark):
    dfs = [
        repartition_deterministically(spark.range(num_rows), "id", num_rows)
        for num_rows in (0, PARTITION_ROWS, 10 * PARTITION_ROWS)
    ]
    assert [df.rdd.getNumPartitions() for df in dfs[1:]] == [1, 10] and dfs[0].isEmpty()


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": (rng.normal(size=500) * 10.0 ** rng.integers(-6, 9, 500)).tolist(),
        "ties": rng.integers(-2, 3, 301).astype(float).tolist(),
        "narrow": (1e9 + rng.random(200)).tolist(),
        "zeros": [-0.0, 0.0, 0.0, 1.0],
        "two": [1.0, 1000.0],
        None: [7.0],
    }
    invalid_rows = [
        (name, value)
        for name in [*groups, "nothing"]
        for value in (None, math.nan, math.inf)
    ]
    df = create_small_dataframe(
        spark,
        [(name, v) for name, values in groups.items() for v in values] + invalid_rows,
        "g string, x double",
    )
    quantiles = {"least": 0.0, "low": 0.05, "median": 0.5, "high": 0.9, "greatest": 1.0}
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(percentiles(df, ["g"], "x", quantiles), expected)


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_small_dataframe(
        spark,
        [("b", None), ("b", None), ("", None), ("", None), *[(None, None)] * 3],
        "x string, y string",
    )
    assert column_modes(df, ["x", "y"]) == {"x": ""}


def test_correlation_is_null_for_constant_column_despite_rounding_error(spark):
    x = when(col("id") > 0, col("id"))
    constants = [
        when(x.isNotNull(), tenths / 10).otherwise(9) for tenths in range(1, 20)
    ]
    correlations = spark.range(93, numPartitions=4).agg(
        correlation(x, -x), *(correlation(x, y) for y in constants)
    )
    assert_same_rows(correlations, [(-1.0, *[None] * len(constants))])


@pytest.mark.parametrize("hot_rows", [10, 10_000])
def test_subsequent_period_counts_match_brute_force(spark, hot_rows):
    rng = Random(4)

    def generate_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        return (
            None
            if rng.random() < 0.1
            else START + timedelta(hours=rng.randrange(40)) + jitter
        )

    periods = [
        (
            rng.choice(["hot", "hot", "hot", "a", None]),
            generate_timestamp(),
            generate_timestamp(),
        )
        for _ in range(200)
    ]
    limits = {"soon": timedelta(hours=3), "later": timedelta(hours=10)}
    expected = Counter(
        next(name for name, limit in limits.items() if start - end <= limit)
        for i, (key, _, end) in enumerate(periods)
        for j, (other_key, start, _) in enumerate(periods)
        if i != j
        and key
        and key == other_key
        and start
        and end
        and timedelta() < start - end <= limits["later"]
    )
    buckets = {
        name: limit // timedelta(microseconds=1) for name, limit in limits.items()
    }
    df = create_small_dataframe(
        spark, periods, "key string, start timestamp, end timestamp"
    )
    assert_same_rows(
        count_subsequent_periods(df, "key", "start", "end", buckets, hot_rows),
        expected.items(),
    )


def test_max_distinct_in_window_matches_brute_force(spark):
    rng = Random(5)
    events = [
        (
            user,
            rng.choice([*range(8), None]),
            START
            + timedelta(minutes=20 * rng.randrange(15), microseconds=rng.randrange(2)),
        )
        for user in range(60)
        for _ in range(rng.randrange(1, 25))
    ]
    expected = defaultdict(int)
    for user, item, window_end in events:
        window_items = {
            other_item
            for u, other_item, t in events
            if u == user
            and other_item is not None
            and timedelta() <= window_end - t <= timedelta(hours=1)
        }
        if item is not None:
            expected[user] = max(expected[user], len(window_items))
    df = create_small_dataframe(spark, events, "user int, item int, time timestamp")
    assert_same_rows(
        max_distinct_in_window(df, "user", "item", "time", MICROS_PER_HOUR),
        expected.items(),
    )


@pytest.mark.parametrize("leading", [2, 8, 100])
def test_top_pairs_are_exact_regardless_of_initial_candidate_count(spark, leading):
    rng = Random(6)
    items = [f"item{n:02}" for n in range(30)]
    rows = [
        (owner, item)
        for owner in range(150)
        for item in rng.choices(items, [1 / (n + 1) for n in range(30)], k=5)
    ]
    rows += [(0, item) for item in items] + [
        (None, "item00"),
        (None, "item01"),
        (1, None),
    ]
    items_by_owner = defaultdict(set)
    for owner, item in rows:
        if owner is not None and item is not None:
            items_by_owner[owner].add(item)
    pair_counts = Counter(
        pair
        for itemset in items_by_owner.values()
        for pair in combinations(sorted(itemset), 2)
    )
    expected = sorted(
        ((*pair, count) for pair, count in pair_counts.items()),
        key=lambda row: (-row[2], row),
    )[:6]
    assert_same_rows(
        top_pairs(
            create_small_dataframe(spark, rows, "owner int, item string"),
            "owner",
            "item",
            6,
            leading,
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_nodes", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, broadcast_nodes):
    chain = Random(7).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((250, n) for n in range(200, 250)),
        (301, 300),
        (300, 301),
        (400, 400),
    ]
    expected = [
        *((n, 0) for n in chain),
        *((n, 200) for n in range(200, 251)),
        (300, 300),
        (301, 300),
    ]
    edges_df = create_small_dataframe(
        spark, edges, "source int, target int"
    ).repartition(8)
    assert_same_rows(connected_components(edges_df, broadcast_nodes), expected)
