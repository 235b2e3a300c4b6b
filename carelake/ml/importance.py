"""Permutation feature importance: the drop in a classifier's AUC when one feature is shuffled."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    get,
    lead,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from carelake.functions.draws import uniform
from carelake.functions.numeric import zero_if_null
from carelake.ml.metrics import classification_metrics
from carelake.ml.predictor import Predictor
from carelake.sources.workspace import create_small_dataframe

# Values are permuted within random groups of about this many rows, which avoids a global sort.
_PERMUTATION_GROUP_ROWS = 500

_BASELINE_INDEX = -1


def permutation_importance(
    predictor: Predictor, holdout_df: DataFrame, key: str, seed: int
) -> DataFrame:
    """Return one row per feature with the holdout AUC before and after permuting it, and the difference.

    Each row takes its permuted values from the next row in its group, wrapping around at the end. All variants
    of a row are then scored in one pass.
    """
    feature_names = predictor.encoder.names
    num_groups = math.ceil(holdout_df.count() / _PERMUTATION_GROUP_ROWS)
    group_window = Window.partitionBy(floor(col("draw") * num_groups)).orderBy(
        "draw", key
    )
    permuted_features = transform(
        "own",
        lambda value, i: when(i == col("shuffled"), get("borrowed", i)).otherwise(
            value
        ),
    )
    variants = (
        predictor.encoder.encode(holdout_df)
        .withColumn("own", vector_to_array(col("features")))
        .withColumn("draw", uniform(key, seed=seed, stream="circle"))
        .withColumn(
            "borrowed",
            coalesce(lead("own").over(group_window), first("own").over(group_window)),
        )
        .withColumn(
            "shuffled",
            explode(sequence(lit(_BASELINE_INDEX), lit(len(feature_names) - 1))),
        )
        .select(
            "shuffled", "label", array_to_vector(permuted_features).alias("features")
        )
    )
    metrics = classification_metrics(predictor.score_encoded(variants), ["shuffled"])
    auc_by_index = dict(metrics.select("shuffled", "auc_roc").collect())
    by_feature = [
        (name, auc_by_index.get(_BASELINE_INDEX), auc_by_index.get(i))
        for i, name in enumerate(feature_names)
    ]
    return (
        create_small_dataframe(
            holdout_df.sparkSession,
            by_feature,
            "feature string, baseline_auc double, shuffled_auc double",
        )
        .withColumn(
            "importance", zero_if_null(col("baseline_auc") - col("shuffled_auc"))
        )
        .withColumn(
            "importance_rank",
            row_number().over(Window.orderBy(desc("importance"), "feature")),
        )
    )
