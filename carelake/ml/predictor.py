"""Training, scoring and persistence for a predictor: a feature encoder, fitted models and optional calibration."""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Model
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from carelake.functions.draws import uniform
from carelake.functions.numeric import total
from carelake.ml.calibration import fit_isotonic, count_outcomes_by_score
from carelake.ml.encoding import Encoder
from carelake.ml.learners import (
    build_estimator,
    is_boosting,
    load_model,
    with_prediction,
)
from carelake.operators.layout import repartition_deterministically
from carelake.operators.moments import has_multiple_values
from carelake.operators.quantiles import column_medians
from carelake.session import run_concurrently, map_concurrently
from carelake.sources import files
from carelake.sources.workspace import materialise

# Fraction of training rows held out for early stopping in boosting.
_VALIDATION_FRACTION = 0.15


@dataclass(frozen=True)
class ModelSpec:
    """Feature columns and training options for predicting ``label``. Scores from multiple learners are averaged."""

    key: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()
    learners: Sequence[str] = ("forest",)
    balance_classes: bool = False
    positive_weight: float = 1.0


@dataclass(frozen=True)
class Predictor:
    """A fitted ensemble. Predicts the mean label if it has no models, e.g. after training on a single class."""

    encoder: Encoder
    models: dict[str, Model]
    calibration: IsotonicRegressionModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column: the positive-class probability or the regression prediction."""
        return self.score_encoded(self.encoder.encode(df)).drop("features")

    def score_encoded(self, df: DataFrame) -> DataFrame:
        """Add ``score`` to rows that already have the ``features`` vector."""
        scored_df = df
        for learner, model in self.models.items():
            scored_df = with_prediction(scored_df, model, f"_{learner}")
        score_cols = [col(f"_{learner}") for learner in self.models]
        mean_score = (
            total(score_cols) / len(score_cols)
            if score_cols
            else lit(self.encoder.mean_label)
        )
        scored_df = scored_df.select(*df.columns, mean_score.alias("score"))
        if self.calibration is None:
            return scored_df
        return self.calibration.transform(scored_df).select(
            *df.columns, col("probability").alias("score")
        )

    def calibrated(self, holdout_df: DataFrame) -> "Predictor":
        """Return this predictor calibrated on the ``score`` and ``label`` of held-out predictions."""
        return (
            replace(
                self,
                calibration=fit_isotonic(
                    materialise(count_outcomes_by_score(holdout_df))
                ),
            )
            if self.models
            else self
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version under ``path``. It becomes visible to ``load`` only once fully written."""
        folder = files.OwnedFolder(spark, path, "version-")
        components = self.models | (
            {"calibration": self.calibration} if self.calibration else {}
        )
        map_concurrently(
            spark,
            lambda name: components[name].save(f"{folder.path}/{name}"),
            components,
        )
        if has_table := self.encoder.table is not None:
            self.encoder.table.write.parquet(f"{folder.path}/categories")
        encoder_state = vars(self.encoder) | {"table": has_table}
        manifest = {
            "folder": folder.name,
            "parts": list(components),
            "encoder": encoder_state,
        }
        files.publish_timestamped_json(spark, f"{path}/versions", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor | None":
        """Load the latest version saved under ``path``, or return None if there is none."""
        manifest = files.read_latest_json(spark, f"{path}/versions")
        if manifest is None:
            return None
        folder = f"{path}/{manifest['folder']}"
        components = manifest["parts"]
        models = {
            name: load_model(name, f"{folder}/{name}")
            for name in components
            if name != "calibration"
        }
        calibration = (
            IsotonicRegressionModel.load(f"{folder}/calibration")
            if "calibration" in components
            else None
        )
        categories_df = (
            spark.read.parquet(f"{folder}/categories")
            if manifest["encoder"].get("table")
            else None
        )
        return cls(
            Encoder(**manifest["encoder"] | {"table": categories_df}),
            models,
            calibration,
        )


class TrainingSet:
    """Labelled rows that are deterministically partitioned, encoded and weighted.

    For early stopping, boosting uses the rows matching ``validation`` if given, or a random sample otherwise.
    Rows matching ``validation`` are excluded when fitting the encoder, so their labels cannot leak.
    """

    def __init__(
        self,
        train: DataFrame,
        spec: ModelSpec,
        seed: int,
        validation: Column | None = None,
    ):
        self.spec, self.seed = spec, seed
        self._validation = validation
        self.examples = self._laid_out(train, train.count())
        self._encode(lambda: column_medians(self._learned_from(), spec.numbers))

    def without(self, is_holdout: Column) -> "TrainingSet":
        """Return a copy without the held-out rows, refitting the category encoding to avoid target leakage."""
        subset = copy(self)
        subset.examples = self.examples.filter(~is_holdout)
        subset._encode(lambda: self.encoder.medians)
        return subset

    def _laid_out(self, df: DataFrame, row_count: int) -> DataFrame:
        return repartition_deterministically(
            df,
            self.spec.key,
            row_count,
            many_passes=any(map(is_boosting, self.spec.learners)),
        )

    def _learned_from(self) -> DataFrame:
        return (
            self.examples
            if self._validation is None
            else self.examples.filter(~self._validation)
        )

    def _encode(self, get_medians: Callable[[], dict[str, float]]) -> None:
        spec = self.spec
        label = col("label").cast("double")
        train_df = self._learned_from()
        self._count, mean_label, self.is_learnable = train_df.agg(
            count("*"), avg(label), has_multiple_values(label)
        ).first()
        medians, encoder = run_concurrently(
            train_df.sparkSession,
            get_medians,
            lambda: Encoder.fit(train_df, spec.categories, mean_label or 0.0),
        )
        self.encoder = replace(
            encoder, medians={name: medians.get(name, 0.0) for name in spec.numbers}
        )
        should_balance = spec.balance_classes and self.is_learnable
        positive_weight, negative_weight = (
            (0.5 / mean_label, 0.5 / (1 - mean_label))
            if should_balance
            else (spec.positive_weight, 1.0)
        )
        in_validation_sample = (
            uniform(spec.key, seed=self.seed, stream="stopping") < _VALIDATION_FRACTION
        )
        self.rows = self.encoder.encode(self.examples).select(
            spec.key,
            label.alias("label"),
            when(label == 1, positive_weight)
            .otherwise(negative_weight)
            .alias("weight"),
            (
                in_validation_sample if self._validation is None else self._validation
            ).alias("stopping"),
            "features",
        )
        if self.encoder.table is not None:
            self.rows = self._laid_out(self.rows, self._count)

    def fit(self) -> Predictor:
        """Fit all learners concurrently. If the label is constant, return a predictor of that constant."""
        learners = self.spec.learners if self.is_learnable else ()
        estimators = [
            build_estimator(learner, self.seed, self._count) for learner in learners
        ]
        models = map_concurrently(
            self.rows.sparkSession,
            lambda estimator: estimator.fit(self.rows),
            estimators,
        )
        return Predictor(self.encoder, dict(zip(learners, models)))

    def importances(self, predictor: Predictor) -> dict[str, float]:
        """Return normalised feature importances: impurity gain for trees, standardised weights for linear models."""
        mean_importances = np.zeros(len(self.encoder.names))
        for model in predictor.models.values():
            if hasattr(model, "featureImportances"):
                weights = model.featureImportances.toArray()
            else:
                stddevs = self.rows.agg(Summarizer.std(col("features"))).first()[0]
                weights = np.abs(model.coefficients.toArray()) * stddevs.toArray()
            mean_importances += weights / (weights.sum() or 1) / len(predictor.models)
        return dict(
            sorted(
                zip(self.encoder.names, mean_importances.tolist()),
                key=lambda item: -item[1],
            )
        )
