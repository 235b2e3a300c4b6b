"""Steps shared by all model jobs: fit on the training set, score every row, evaluate on the test set and save.

A model's output directory contains ``model``, ``scores``, ``metrics.json`` and ``feature_importance.json``.
"""

from collections.abc import Callable
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from carelake.ml.metrics import classification_metrics
from carelake.ml.predictor import ModelSpec, Predictor, TrainingSet
from carelake.ml.splits import NUM_FOLDS, is_test, is_train, with_split
from carelake.operators.joins import union_all
from carelake.session import run_concurrently, map_concurrently
from carelake.sources import files
from carelake.sources.tables import store
from carelake.sources.workspace import materialise

EvaluationFn = Callable[[DataFrame], dict]


def split_examples(
    features: DataFrame, spec: ModelSpec, seed: int, by_class: bool = True
) -> DataFrame:
    """Select and materialise the model's columns, then assign each row to the training or test split."""
    examples = materialise(
        features.select(spec.key, "label", *spec.numbers, *spec.categories)
    )
    return materialise(
        with_split(examples, spec.key, ["label"] if by_class else [], seed)
    )


def make_classifier_evaluator(
    threshold: float = 0.5, rate_name: str = "positive_rate"
) -> EvaluationFn:
    """Build an evaluator that reports test metrics at ``threshold``, plus the labelled row count and positive rate."""

    def evaluate(scores: DataFrame) -> dict:
        class_balance = scores.agg(count("label"), avg(col("label").cast("int"))).toDF(
            "labelled_rows", rate_name
        )
        metrics = classification_metrics(scores.filter(is_test()), threshold=threshold)
        test_metrics, label_stats = run_concurrently(
            scores.sparkSession, metrics.first, class_balance.first
        )
        return {**test_metrics.asDict(), "threshold": threshold, **label_stats.asDict()}

    return evaluate


def publish_model(
    training_set: TrainingSet,
    predictor: Predictor,
    examples: DataFrame,
    output_dir: str,
    evaluate: EvaluationFn,
) -> DataFrame:
    """Save the model, its feature importances, scores for all examples and metrics. Return the stored scores."""
    spark = examples.sparkSession

    def score_and_evaluate() -> DataFrame:
        scored = predictor.score(examples).select(
            training_set.spec.key, "label", "split", "score"
        )
        scores = store(scored, f"{output_dir}/scores")
        files.write_json(spark, f"{output_dir}/metrics.json", evaluate(scores))
        return scores

    return run_concurrently(
        spark,
        score_and_evaluate,
        lambda: predictor.save(spark, f"{output_dir}/model"),
        lambda: files.write_json(
            spark,
            f"{output_dir}/feature_importance.json",
            training_set.importances(predictor),
        ),
    )[0]


def train_and_publish(
    examples: DataFrame,
    spec: ModelSpec,
    output_dir: str,
    seed: int,
    evaluate: EvaluationFn,
) -> DataFrame:
    """Fit a model on the training split and save it with ``publish_model``."""
    training_set = TrainingSet(examples.filter(is_train()), spec, seed)
    return publish_model(
        training_set, training_set.fit(), examples, output_dir, evaluate
    )


def with_predicted_label(scores: DataFrame, threshold: float) -> DataFrame:
    """Add ``predicted``, true for scores at or above ``threshold``, and rename ``score`` to ``probability``."""
    return scores.withColumn("predicted", col("score") >= threshold).withColumnRenamed(
        "score", "probability"
    )


def out_of_fold_scores(training_set: TrainingSet) -> DataFrame:
    """Score each training row using an encoder and model fitted with that row's ``fold`` held out."""

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        scored = (
            training_set.without(is_held_out)
            .fit()
            .score(training_set.examples.filter(is_held_out))
        )
        return scored.select(
            "fold", col("label").cast("boolean").alias("label"), "score"
        )

    return materialise(
        union_all(
            map_concurrently(
                training_set.rows.sparkSession, score_fold, range(NUM_FOLDS)
            )
        )
    )


def cross_validation_report(oof_scores: DataFrame) -> dict:
    """Return the mean and standard deviation of ROC AUC across the folds that contain both classes."""
    fold_aucs = [
        auc
        for (auc,) in classification_metrics(oof_scores, ["fold"])
        .select("auc_roc")
        .dropna()
        .collect()
    ]
    return {
        "cv_auc_mean": fmean(fold_aucs) if fold_aucs else None,
        "cv_auc_std": pstdev(fold_aucs) if fold_aucs else None,
    }
