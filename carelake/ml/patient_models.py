"""Patient-level models: churn, ICU mortality and chronic disease risk."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from carelake.functions.numeric import bucket_inclusive
from carelake.ml import experiment
from carelake.ml.features import (
    DEMOGRAPHIC_COLUMNS,
    TARGET_DISEASES,
    engagement_features,
    icu_mortality_features,
    patient_features,
)
from carelake.ml.predictor import ModelSpec
from carelake.ml.splits import with_split
from carelake.operators.joins import align_summaries, union_all
from carelake.operators.moments import has_multiple_values
from carelake.operators.quantiles import QUARTILES, percentiles
from carelake.session import map_concurrently
from carelake.settings import AS_OF, SEED
from carelake.sources.tables import store, write_table
from carelake.sources.workspace import output_folder, materialise

CHURN_THRESHOLD = 0.40

# Inclusive upper probability bound of each risk band, except the top one.
RISK_BANDS = {"Low": 0.10, "Moderate": 0.25, "High": 0.50}


def churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    learner: str = "forest",
    seed: int = SEED,
) -> DataFrame:
    """Train a churn model on living patients and assign each of them a risk segment.

    Days since last contact defines the label, so it is excluded from the features to avoid target leakage.
    """
    features_df = engagement_features(spark, data_dir, as_of).withColumnRenamed(
        "churned", "label"
    )
    numeric_cols = features_df.drop(
        "patient_id", "label", "days_since_last_contact", *DEMOGRAPHIC_COLUMNS
    ).columns
    spec = ModelSpec(
        "patient_id", numeric_cols, DEMOGRAPHIC_COLUMNS, [learner], balance_classes=True
    )
    scores_df = experiment.train_and_publish(
        experiment.split_examples(features_df, spec, seed),
        spec,
        f"{output_folder(spark, output_dir)}/churn",
        seed,
        experiment.make_classifier_evaluator(CHURN_THRESHOLD, "churn_rate"),
    )
    segment = bucket_inclusive("probability", RISK_BANDS, "Critical")
    return experiment.with_predicted_label(scores_df, CHURN_THRESHOLD).withColumn(
        "risk_segment", segment
    )


def icu_mortality_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: str = "forest",
    seed: int = SEED,
) -> DataFrame:
    """Train an in-hospital mortality model on monitor readings and score every monitored patient."""
    features_df = icu_mortality_features(spark, data_dir).withColumnRenamed(
        "mortality", "label"
    )
    spec = ModelSpec(
        "patient_id",
        features_df.drop("patient_id", "label").columns,
        (),
        [learner],
        balance_classes=True,
    )
    scores_df = experiment.train_and_publish(
        experiment.split_examples(features_df, spec, seed),
        spec,
        f"{output_folder(spark, output_dir)}/icu_mortality",
        seed,
        experiment.make_classifier_evaluator(rate_name="mortality_rate"),
    )
    return scores_df.withColumnRenamed("score", "probability")


def summarise_risk_scores(scorecard_df: DataFrame) -> DataFrame:
    """Return the mean and quartiles of the risk scores for each disease."""
    means_df = scorecard_df.groupBy("disease").agg(avg("risk_score").alias("mean"))
    return align_summaries(
        [means_df, percentiles(scorecard_df, ["disease"], "risk_score", QUARTILES)],
        "disease",
    )


def disease_risk_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    learners: Sequence[str] = ("forest", "logistic"),
    seed: int = SEED,
) -> DataFrame:
    """Train an ensemble for each of four chronic diseases and score every patient's risk of each from 0 to 100.

    Each ensemble uses the other three diseases as features, but never its own target. If all patients have the same
    label, the risk is undefined and the score is null. Writes ``disease_scorecard`` and its summary.
    """
    folder = output_folder(spark, output_dir)
    features_df = materialise(patient_features(spark, data_dir, as_of))
    has_both_classes = features_df.agg(
        *(has_multiple_values(f"target_{name}").alias(name) for name in TARGET_DISEASES)
    ).first()

    def score_disease(disease: str) -> DataFrame:
        labelled_df = features_df.withColumnRenamed(f"target_{disease}", "label")
        numeric_cols = labelled_df.drop(
            "patient_id", "label", *DEMOGRAPHIC_COLUMNS
        ).columns
        spec = ModelSpec("patient_id", numeric_cols, DEMOGRAPHIC_COLUMNS, learners)
        examples_df = materialise(with_split(labelled_df, spec.key, seed=seed))
        evaluate = experiment.make_classifier_evaluator(rate_name="prevalence")
        scores_df = experiment.train_and_publish(
            examples_df, spec, f"{folder}/disease_risk/{disease}", seed, evaluate
        )
        risk = col("score") if has_both_classes[disease] else lit(None).cast("double")
        return scores_df.select(
            "patient_id",
            lit(disease).alias("disease"),
            "label",
            "split",
            F.round(100 * risk, 1).alias("risk_score"),
            bucket_inclusive(risk, RISK_BANDS, "Very High").alias("risk_category"),
        )

    scorecard_df = store(
        union_all(map_concurrently(spark, score_disease, TARGET_DISEASES)),
        f"{folder}/disease_scorecard",
    )
    write_table(
        summarise_risk_scores(scorecard_df),
        f"{folder}/disease_scorecard_summary",
        "csv",
    )
    return scorecard_df
