"""Federated, local and pooled logistic regression models of readmission across hospitals.

The data is skewed (one hospital may hold a third of all stays), so each hospital's rows are packed into shards of
bounded size. A task processes one hospital's shard at a time and emits only per-parameter aggregates, never rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from carelake.analytics.care_programme import read_completed_stays_with_age
from carelake.functions.draws import uniform
from carelake.functions.literals import nested_literal
from carelake.functions.numeric import clip, is_true, zero_if_null, total
from carelake.functions.stays import READMISSION_BENCHMARK_PCT, length_of_stay_days
from carelake.ml.metrics import classification_metrics
from carelake.settings import AS_OF, SEED
from carelake.sources import files
from carelake.sources.workspace import (
    collect_bounded,
    output_folder,
    create_small_dataframe,
    materialise,
)

# Every hospital's parameters are sent to every task, so the number of hospitals is limited.
MAX_HOSPITALS = 50_000

SHARD_ROWS = 50_000

PARAMETERS = (
    "intercept",
    "age",
    "length_of_stay",
    "icu_hours",
    "surgery_performed",
    "emergency",
)

_LEARNING_RATE = 1.0

_RIDGE = 0.1
_NEWTON_STEPS = 25
_NEWTON_TOLERANCE = 1e-4


def build_site_examples(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return labelled completed stays with an ``inputs`` feature array in ``PARAMETERS`` order.

    Features are scaled by fixed constants, since global statistics would leak information between hospitals.
    """
    features = [
        lit(1),
        (clip("age", 0, 120) - 55) / 20,
        log1p(clip(length_of_stay_days(), 0, 365)) - 1.5,
        log1p(clip("icu_hours", 0, 24 * 365)) / 3,
        is_true("surgery_performed"),
        is_true(col("admission_type") == "Emergency"),
    ]
    examples = read_completed_stays_with_age(spark, data_dir, as_of).select(
        "admission_id",
        "hospital_id",
        col("readmission_within_30d").alias("label"),
        array(*(zero_if_null(feature.cast("double")) for feature in features)).alias(
            "inputs"
        ),
    )
    return examples.dropna(subset=["hospital_id", "label"])


class SiteShards:
    """Training examples packed into single-hospital shards, in a deterministic pseudo-random order."""

    def __init__(
        self, examples: DataFrame, seed: int = SEED, shard_rows: int = SHARD_ROWS
    ):
        self.examples = materialise(examples)
        counts = self.examples.groupBy("hospital_id").count()
        self.stays = dict(collect_bounded(counts, MAX_HOSPITALS, "hospitals"))
        random_value = uniform("admission_id", seed=seed, stream="shard")
        row = struct(
            random_value.alias("draw"),
            array_append("inputs", col("label").cast("double")).alias("values"),
        )
        hospital_sizes = broadcast(
            create_small_dataframe(
                examples.sparkSession, self.stays.items(), counts.schema
            )
        )
        self._shards = materialise(
            self.examples.join(hospital_sizes, "hospital_id")
            .groupBy(
                "hospital_id", floor(random_value * ceil(col("count") / shard_rows))
            )
            .agg(flatten(sort_array(collect_list(row))["values"]).alias("values"))
            .select("hospital_id", "values")
        )

    def sum_by_hospital(
        self, shard_fn: Callable[[str, np.ndarray, np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Call ``shard_fn(hospital, inputs, labels)`` on every shard and sum the flattened results by hospital."""

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for hospital, values in zip(
                    batch.column("hospital_id").to_pylist(), batch.column("values")
                ):
                    shard = values.values.to_numpy().reshape(-1, len(PARAMETERS) + 1)
                    result = shard_fn(hospital, shard[:, :-1], shard[:, -1]).ravel()
                    columns = [
                        pa.repeat(hospital, len(result)),
                        np.arange(len(result)),
                        result,
                    ]
                    yield pa.record_batch(columns, ["hospital_id", "place", "value"])

        results = self._shards.mapInArrow(
            map_shards, "hospital_id string, place bigint, value double"
        )
        sums = defaultdict(list)
        for hospital, _, value in sorted(
            results.groupBy("hospital_id", "place").sum("value").collect()
        ):
            sums[hospital].append(value)
        return {hospital: np.array(values) for hospital, values in sums.items()}


def _predict_probability(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(inputs @ weights / 2)


def federated_averaging(
    sites: SiteShards, num_rounds: int, local_epochs: int
) -> list[np.ndarray]:
    """Run FedAvg (McMahan et al., 2017) and return the global weights after each round.

    The intercept is initialised from the national readmission rate. Each local epoch is one full-batch gradient
    descent step. The gradient is summed over the hospital's shards, so the result is independent of shard count.
    """
    national_odds = READMISSION_BENCHMARK_PCT / (100 - READMISSION_BENCHMARK_PCT)
    history = [
        np.array(
            [
                np.log(national_odds) if name == "intercept" else 0.0
                for name in PARAMETERS
            ]
        )
    ]
    if not sites.stays:
        return history * num_rounds

    def compute_gradient(
        hospital: str, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return (_predict_probability(inputs, local_weights[hospital]) - labels) @ inputs

    for _ in range(num_rounds):
        local_weights = {
            hospital: history[-1].copy() for hospital in sorted(sites.stays)
        }
        for _ in range(local_epochs):
            for hospital, gradient_sum in sites.sum_by_hospital(
                compute_gradient
            ).items():
                local_weights[hospital] -= (
                    _LEARNING_RATE * gradient_sum / sites.stays[hospital]
                )
        history.append(
            np.average(
                list(local_weights.values()),
                axis=0,
                weights=[sites.stays[hospital] for hospital in local_weights],
            )
        )
    return history[1:]


def fit_local_and_pooled(sites: SiteShards) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit per-hospital and pooled ridge logistic regression models using Newton's method.

    All models share one pass over the data per iteration. A model is no longer updated once it has converged, so
    no hospital's result depends on how many iterations the others need.
    """
    local_weights = {hospital: np.zeros(len(PARAMETERS)) for hospital in sites.stays}
    pooled_weights = np.zeros(len(PARAMETERS))

    def compute_derivatives(
        hospital: str, inputs: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        probabilities = (
            _predict_probability(inputs, weights)
            for weights in (local_weights[hospital], pooled_weights)
        )
        return np.array(
            [
                np.vstack([(p - labels) @ inputs, inputs.T * (p * (1 - p)) @ inputs])
                for p in probabilities
            ]
        )

    def apply_newton_step(weights: np.ndarray, derivatives: np.ndarray) -> bool:
        step = np.linalg.solve(
            derivatives[1:] + _RIDGE * np.eye(len(weights)),
            derivatives[0] + _RIDGE * weights,
        )
        should_update = np.abs(step).max() > _NEWTON_TOLERANCE
        weights -= step if should_update else 0
        return should_update

    for _ in range(_NEWTON_STEPS if local_weights else 0):
        sums = {
            hospital: flat.reshape(2, -1, len(PARAMETERS))
            for hospital, flat in sites.sum_by_hospital(compute_derivatives).items()
        }
        updated = [
            apply_newton_step(local_weights[hospital], local_derivs)
            for hospital, (local_derivs, _) in sums.items()
        ]
        if not any(
            [
                *updated,
                apply_newton_step(
                    pooled_weights,
                    sum(pooled_derivs for _, pooled_derivs in sums.values()),
                ),
            ]
        ):
            break
    return local_weights, pooled_weights


def _auc_by_hospital(examples: DataFrame, models: Column) -> DataFrame:
    """Compute the AUC per hospital for each weight vector in ``models``, or 0.5 if a hospital has only one class."""
    score = total(col("inputs")[i] * col("weights")[i] for i in range(len(PARAMETERS)))
    exploded = examples.select(
        "hospital_id", "label", "inputs", posexplode(models).alias("model", "weights")
    )
    return classification_metrics(
        exploded.withColumn("score", score), ["hospital_id", "model"]
    ).select(
        "hospital_id",
        "model",
        total(map(col, ("tp", "fp", "fn", "tn"))).alias("stays"),
        (col("tp") + col("fn")).alias("readmissions"),
        coalesce("auc_roc", lit(0.5)).alias("auc"),
    )


def federated_readmission(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    exchanges: int = 15,
    local_passes: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train a federated readmission model and return its AUC per round and hospital.

    Hospitals share only parameters, over ``exchanges`` rounds of ``local_passes`` local epochs each.
    The final global model is saved as ``federated_model.json``.
    """
    sites = SiteShards(build_site_examples(spark, data_dir, as_of), seed)
    history = [
        weights.tolist()
        for weights in federated_averaging(sites, exchanges, local_passes)
    ]
    final_model = dict(zip(PARAMETERS, history[-1]))
    files.write_json(
        spark, f"{output_folder(spark, output_dir)}/federated_model.json", final_model
    )
    return _auc_by_hospital(
        sites.examples, nested_literal(history, "array<array<double>>")
    ).select(
        (col("model") + 1).alias("round_number"),
        "hospital_id",
        "stays",
        try_divide("stays", lit(sum(sites.stays.values()))).alias("site_weight"),
        "auc",
    )


def local_vs_pooled_models(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare the AUC of the local and pooled readmission models on each hospital's own stays."""
    sites = SiteShards(build_site_examples(spark, data_dir, as_of))
    local_weights, pooled_weights = fit_local_and_pooled(sites)
    model_rows = [
        (hospital, [weights.tolist(), pooled_weights.tolist()])
        for hospital, weights in local_weights.items()
    ]
    models = broadcast(
        create_small_dataframe(
            spark, model_rows, "hospital_id string, models array<array<double>>"
        )
    )
    local_auc, pooled_auc = (
        F.max(when(col("model") == i, col("auc"))) for i in range(2)
    )
    return (
        _auc_by_hospital(sites.examples.join(models, "hospital_id"), col("models"))
        .groupBy("hospital_id", "stays", "readmissions")
        .agg(local_auc.alias("local_auc"), pooled_auc.alias("pooled_auc"))
    )
