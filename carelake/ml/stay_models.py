"""Hospital stay models: 30-day readmission and length of stay."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from carelake.functions.stays import length_of_stay_days
from carelake.ml import experiment
from carelake.ml.features import (
    DEMOGRAPHIC_COLUMNS,
    STAY_CATEGORICAL_FEATURES,
    STAY_NUMERIC_FEATURES,
    stay_features,
)
from carelake.ml.importance import permutation_importance
from carelake.ml.learners import loss_by_tree
from carelake.ml.metrics import clip_stay_length, stay_length_metrics
from carelake.ml.predictor import ModelSpec, TrainingSet
from carelake.ml.splits import is_test, is_train
from carelake.operators.joins import union_all
from carelake.session import run_concurrently
from carelake.settings import AS_OF, SEED
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

# Stays at or above this readmission probability are flagged for follow-up.
READMISSION_THRESHOLD = 0.30

_READMITTED_WEIGHT = 5.0

LENGTH_OF_STAY_SPEC = ModelSpec(
    "admission_id",
    STAY_NUMERIC_FEATURES,
    ("admission_type", "ward", "drg_code"),
    ["regression_forest"],
)


def _readmission_inputs(
    spark: SparkSession, data_dir: str, as_of: date, learner: str
) -> tuple[DataFrame, ModelSpec]:
    features_df = (
        stay_features(spark, data_dir, as_of)
        .withColumnRenamed("readmitted_30d", "label")
        .dropna(subset="label")
    )
    categorical_cols = [
        *DEMOGRAPHIC_COLUMNS,
        *STAY_CATEGORICAL_FEATURES,
        "discharge_status",
    ]
    numeric_cols = features_df.drop("admission_id", "label", *categorical_cols).columns
    return features_df, ModelSpec(
        "admission_id", numeric_cols, categorical_cols, [learner]
    )


def _stay_length_examples(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    labelled_df = read_table(spark, data_dir, "admissions").withColumn(
        "label", clip_stay_length(length_of_stay_days())
    )
    return experiment.split_examples(
        labelled_df.dropna(subset="label"), LENGTH_OF_STAY_SPEC, seed, by_class=False
    )


def _stay_length_report(scores: DataFrame) -> dict:
    test_df = scores.filter(is_test()).withColumn("score", clip_stay_length("score"))
    return stay_length_metrics(test_df, "label", "score").first().asDict()


def readmission_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    learner: str = "forest",
    seed: int = SEED,
) -> DataFrame:
    """Train, cross-validate and calibrate a 30-day readmission model, and score every labelled, completed stay.

    Calibration is fitted on the out-of-fold scores from cross-validation, so it needs no test labels.
    """
    features_df, spec = _readmission_inputs(spark, data_dir, as_of, learner)
    examples_df = experiment.split_examples(features_df, spec, seed)

    training_set = TrainingSet(examples_df.filter(is_train()), spec, seed)
    uncalibrated, out_of_fold_df = run_concurrently(
        spark, training_set.fit, lambda: experiment.out_of_fold_scores(training_set)
    )
    predictor, cv_metrics = run_concurrently(
        spark,
        lambda: uncalibrated.calibrated(out_of_fold_df),
        lambda: experiment.cross_validation_report(out_of_fold_df),
    )
    evaluate = experiment.make_classifier_evaluator(
        READMISSION_THRESHOLD, "readmission_rate"
    )
    folder = f"{output_folder(spark, output_dir)}/readmission"
    scores_df = experiment.publish_model(
        training_set,
        predictor,
        examples_df,
        folder,
        lambda df: evaluate(df) | cv_metrics,
    )
    return experiment.with_predicted_label(scores_df, READMISSION_THRESHOLD)


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: str = "regression_forest",
    seed: int = SEED,
) -> DataFrame:
    """Train a length-of-stay model, clipped to 0.5-90 days, and score every stay with a known length."""
    spec = replace(LENGTH_OF_STAY_SPEC, learners=[learner])
    examples_df = _stay_length_examples(spark, data_dir, seed)
    folder = f"{output_folder(spark, output_dir)}/length_of_stay"
    return experiment.train_and_publish(
        examples_df, spec, folder, seed, _stay_length_report
    ).select(
        "admission_id",
        col("label").alias("actual_days"),
        "split",
        clip_stay_length("score").alias("predicted_days"),
    )


def _train_and_publish_boosted(
    examples_df: DataFrame,
    spec: ModelSpec,
    folder: str,
    seed: int,
    evaluate: experiment.EvaluationFn,
) -> DataFrame:
    """Train on four folds with early stopping on the fifth, and publish the model with its validation loss per tree."""
    is_validation = col("fold") == 0
    training_set = TrainingSet(
        examples_df.filter(is_train()), spec, seed, validation=is_validation
    )
    predictor = training_set.fit()
    validation_df = training_set.rows.filter("stopping")
    losses = [
        loss
        for model in predictor.models.values()
        for loss in loss_by_tree(model, validation_df)
    ]
    boosting_metrics = {"trees": len(losses), "validation_loss_by_tree": losses}
    split_df = examples_df.withColumn(
        "split", when(is_validation, "validation").otherwise(col("split"))
    )
    scores_df = experiment.publish_model(
        training_set,
        predictor,
        split_df,
        folder,
        lambda df: evaluate(df) | boosting_metrics,
    )
    return scores_df.select(
        spec.key, col("label").cast("double"), "split", "score", lit(len(losses))
    ).toDF(spec.key, "target", "split", "prediction", "trees")


def boosted_stay_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Train boosted trees with early stopping for readmission and for length of stay, and score every stay with both.

    Readmitted stays have a class weight of 5, so the readmission score ranks stays but is not a calibrated probability.
    """
    folder = f"{output_folder(spark, output_dir)}/boosted"

    def train_readmission() -> DataFrame:
        features_df, spec = _readmission_inputs(
            spark, data_dir, as_of, "slow_boosted_trees"
        )
        spec = replace(spec, positive_weight=_READMITTED_WEIGHT)
        examples_df = experiment.split_examples(features_df, spec, seed)
        evaluate = experiment.make_classifier_evaluator()
        return _train_and_publish_boosted(
            examples_df, spec, f"{folder}/readmission", seed, evaluate
        )

    def train_length_of_stay() -> DataFrame:
        spec = replace(LENGTH_OF_STAY_SPEC, learners=["slow_boosted_regression"])
        examples_df = _stay_length_examples(spark, data_dir, seed)
        scores_df = _train_and_publish_boosted(
            examples_df, spec, f"{folder}/length_of_stay", seed, _stay_length_report
        )
        return scores_df.withColumn("prediction", clip_stay_length("prediction"))

    scores_by_model = zip(
        ("readmission", "length_of_stay"),
        run_concurrently(spark, train_readmission, train_length_of_stay),
    )
    return union_all(
        scores_df.select(lit(name).alias("model_name"), "*")
        for name, scores_df in scores_by_model
    )


def readmission_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: str = "forest",
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation importance (drop in held-out AUC) for a readmission model and write it as CSV.

    The constant ``control`` feature provides a zero-importance baseline.
    """
    features_df = read_table(spark, data_dir, "admissions").withColumns(
        {
            "length_of_stay": length_of_stay_days(),
            "control": lit(0),
            "label": col("readmission_within_30d"),
        }
    )
    spec = ModelSpec(
        "admission_id",
        [*STAY_NUMERIC_FEATURES, "length_of_stay", "control"],
        LENGTH_OF_STAY_SPEC.categories,
        [learner],
    )
    examples_df = experiment.split_examples(
        features_df.dropna(subset="label"), spec, seed
    )
    predictor = TrainingSet(examples_df.filter(is_train()), spec, seed).fit()
    importances_df = permutation_importance(
        predictor, examples_df.filter(is_test()), spec.key, seed
    )
    return store(
        importances_df,
        f"{output_folder(spark, output_dir)}/readmission_feature_importance",
        "csv",
    )
