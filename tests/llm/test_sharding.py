from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from carelake.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)
from carelake.sources.workspace import create_small_dataframe, materialise
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice([None, "a", "b", "é"]), rng.random(), rng.randint(1, 99))
        for n in range(1000)
    ]
    rows += [(n, "hot", 0.5, 50) for n in range(1000, 1500)] + [
        (None, None, None, 7),
        (7, "a", float("nan"), 7),
    ] * 3
    return create_small_dataframe(
        spark, rows, "doc_id long, source string, score double, size long"
    )


@pytest.mark.parametrize("by_size", [True, False])
def test_shards_are_balanced_contiguous_hilbert_ranges_despite_skew(
    spark, skewed, by_size
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_pdf = assign_shards(
            skewed, ["source", "score"], 12, col("size") if by_size else None
        ).toPandas()
    sharded_pdf = sharded_pdf.sort_values(["shard", "slot"])
    shards = sharded_pdf.groupby("shard")
    assert len(sharded_pdf) == skewed.count() and list(shards.groups) == list(range(12))
    assert (
        sharded_pdf.curve_index.is_monotonic_increasing
        and (sharded_pdf.slot == shards.cumcount()).all()
    )
    if by_size:
        assert (abs(shards["size"].sum() - sharded_pdf["size"].sum() / 12) < 99).all()
    else:
        assert np.ptp(shards.size()) <= 1


def test_shard_assignment_is_independent_of_input_partitioning(skewed):
    baseline_df, repartitioned_df = (
        assign_shards(df, ["source", "size"], 5).drop("score")
        for df in (skewed, skewed.repartition(5))
    )
    assert_same_rows(baseline_df, repartitioned_df.collect())


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(id div 64, 3) AS y"
    )
    sharded_df = materialise(assign_shards(grid_df, ["x", "y"], 16))
    write_shards(sharded_df, ["x", "y"], f"{tmp_path}/shards")
    for column, (low, high), expected_shard_count in [
        ("x", (3, 9), 4),
        ("y", (0.0, 1000.0), 4),
        ("x", (70, 80), 0),
    ]:
        result_df = read_shards(spark, f"{tmp_path}/shards", {column: (low, high)})
        assert_same_rows(
            result_df, sharded_df.where(col(column).between(low, high)).collect()
        )
        assert (
            len({path.rpartition("/")[0] for path in result_df.inputFiles()})
            == expected_shard_count
        )
