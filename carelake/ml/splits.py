"""Deterministic stratified train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from carelake.functions.draws import uniform
from carelake.operators.ordered import with_rank
from carelake.settings import SEED
from carelake.sources.tables import read_table

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

NUM_FOLDS = 5

# Each class is ranked in this many blocks per core, so even the majority class is never sorted in a single task.
_BLOCKS_PER_CORE = 32


def is_train() -> Column:
    return col("split") == TRAIN


def is_test() -> Column:
    return col("split") == TEST


def with_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = ("label",),
    seed: int = SEED,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``. Rows with a null ``label`` are marked as unlabelled.

    Rows in each stratum are ordered by a hash of the key and assigned by rank, so all proportions are accurate to
    within one row and independent of input order and partitioning.
    """
    randomised_df = df.withColumn("_draw", uniform(key, seed=seed, stream="split"))
    num_blocks = _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    ranked_df = with_rank(
        randomised_df,
        strata,
        ["_draw", key],
        floor(col("_draw") * num_blocks),
        "_place",
    )

    def count_test_rows(num_rows: Column) -> Column:
        return floor(num_rows * test_fraction + 0.5)

    rank = col("_place")
    split = when(col("label").isNull(), UNLABELLED).when(
        count_test_rows(rank) > count_test_rows(rank - 1), TEST
    )
    return (
        ranked_df.withColumn("split", split.otherwise(TRAIN))
        .withColumn(
            "fold",
            when(is_train(), (rank - 1 - count_test_rows(rank)) % NUM_FOLDS).cast(
                "int"
            ),
        )
        .drop("_draw", "_place")
    )


def stratified_split_folds(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign stays with a known readmission label to a stratified 80/20 split with five training folds."""
    label = col("readmission_within_30d")
    labelled_df = read_table(spark, data_dir, "admissions").filter(label.isNotNull())
    return with_split(
        labelled_df.select("admission_id", label.alias("label")),
        "admission_id",
        seed=seed,
    )
