"""K-nearest-neighbour (KNN) imputation of missing values.

A *receiver* is a row with a missing value and a *donor* is a row that has that value. Distances use only the
columns that are non-null in both, so there is no single feature space to search. Each combination of target
column, receiver's non-null columns and shared columns defines a subspace, and all subspaces are searched in one
nearest-neighbour join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from carelake.operators.cells import CELL_ROWS
from carelake.operators.joins import salted_join
from carelake.operators.neighbours import nearest_points
from carelake.prep.imputation import count_imputed
from carelake.prep.labs import column_for, lab_profiles
from carelake.sources.tables import read_table
from carelake.sources.workspace import create_small_dataframe, materialise

IMPUTED_TESTS = ("HbA1c", "Glucose", "Creatinine", "Hemoglobin")

# The number of subspaces grows exponentially with the number of columns.
MAX_COLUMNS = 6

# Distances are compared to this many decimal places so that ties don't depend on floating-point noise.
_DISTANCE_DECIMALS = 9

# Column indices into a profile array.
ColumnIndices = tuple[int, ...]

# Maps a missingness pattern to a subspace: (non-null indices, subspace ID, index to impute, shared indices).
Route = tuple[ColumnIndices, int, int, ColumnIndices]


def _plan_routes(patterns: Sequence[ColumnIndices]) -> tuple[set[Route], set[Route]]:
    """Return the receiver and donor routes for the patterns of non-null columns found in the data."""
    subspaces = {}
    receiver_routes = set()
    donor_routes = set()
    for receiver in patterns:
        for donor in patterns:
            shared = tuple(index for index in donor if index in receiver)
            for target_index in (
                index for index in donor if shared and index not in receiver
            ):
                subspace_id = subspaces.setdefault(
                    (target_index, receiver, shared), len(subspaces)
                )
                receiver_routes.add((receiver, subspace_id, target_index, shared))
                donor_routes.add((donor, subspace_id, target_index, shared))
    return receiver_routes, donor_routes


def _project_to_subspaces(profiles: DataFrame, routes: set[Route]) -> DataFrame:
    routes_df = create_small_dataframe(
        profiles.sparkSession,
        sorted(routes),
        "known array<int>, space int, wanted int, shared array<int>",
    )
    coordinates = transform("shared", lambda index: get("profile", index))
    return profiles.join(broadcast(routes_df), "known").withColumn(
        "location", coordinates
    )


def _donor_means(
    profiles: DataFrame,
    key: str,
    patterns: Sequence[ColumnIndices],
    k: int,
    cell_rows: int,
) -> DataFrame:
    """Return a ``donated`` map of column index to nearest-donor mean for each distinct profile that has donors."""
    receiver_routes, donor_routes = _plan_routes(patterns)
    receivers = _project_to_subspaces(profiles.drop(key).distinct(), receiver_routes)
    donors = _project_to_subspaces(profiles, donor_routes)
    neighbours = nearest_points(
        receivers.select(
            "space", "location", struct("profile", "wanted").alias("query")
        ),
        donors.select(
            "space",
            "location",
            col(key).alias("point_id"),
            get("profile", "wanted").alias("point"),
        ),
        k,
        _DISTANCE_DECIMALS,
        cell_rows,
    )
    return (
        neighbours.select("query.*", "point")
        .repartition("profile")
        .groupBy("profile", "wanted")
        .agg(avg("point").alias("mean"))
        .groupBy("profile")
        .agg(map_from_entries(collect_list(struct("wanted", "mean"))).alias("donated"))
    )


def impute_from_neighbours(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 5,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Impute each missing value with the mean of the ``k`` nearest donors, and add ``imputed_count``.

    Distance is the mean squared difference over the shared columns, with ties broken by the smaller key.
    Falls back to the column mean when no donor shares a non-null column.
    """
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"At most {MAX_COLUMNS} columns can be filled from neighbours at once"
        )
    profile = array(*(col(name).cast("double") for name in columns))
    pattern = array_compact(
        array(
            *(when(col(name).isNotNull(), index) for index, name in enumerate(columns))
        )
    )
    profiles = materialise(
        df.select(key, profile.alias("profile"), pattern.alias("known"))
    )

    original_values = [get("profile", index) for index in range(len(columns))]
    patterns, *column_means = profiles.agg(
        collect_set("known"), *map(avg, original_values)
    ).first()
    donor_means = _donor_means(
        profiles, key, sorted(map(tuple, patterns)), k, cell_rows
    )
    imputed_values = [
        coalesce(
            original_values[index], try_element_at("donated", lit(index)), lit(mean)
        )
        for index, mean in enumerate(column_means)
    ]
    return salted_join(profiles, donor_means, "profile").select(
        key,
        *(value.alias(name) for value, name in zip(imputed_values, columns)),
        count_imputed(zip(original_values, imputed_values)).alias("imputed_count"),
    )


def lab_knn_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    tests: Sequence[str] = IMPUTED_TESTS,
    k: int = 5,
) -> DataFrame:
    """Return each patient's maximum result for the given lab tests, with missing values imputed by KNN."""
    max_results = lab_profiles(read_table(spark, data_dir, "lab_results"), tests, F.max)
    return impute_from_neighbours(
        max_results, "patient_id", [column_for(test) for test in tests], k
    )
