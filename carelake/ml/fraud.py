"""Two-stage fraud detection: an unsupervised anomaly score, then a classifier that uses it as a feature."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, min_by, struct

from carelake.functions.numeric import zero_if_null
from carelake.ml import experiment
from carelake.ml.features import FRAUD_SIGNALS, with_fraud_signals
from carelake.ml.isolation import IsolationForest
from carelake.ml.predictor import ModelSpec
from carelake.operators.ordered import with_running_totals, with_value_blocks
from carelake.operators.quantiles import value_counts
from carelake.settings import SEED
from carelake.sources.tables import read_table
from carelake.sources.workspace import output_folder, materialise

FRAUD_THRESHOLD = 0.50

CLAIM_NUMERIC_FEATURES = ("claim_amount", "approved_amount", *FRAUD_SIGNALS)

FRAUD_SPEC = ModelSpec(
    "claim_id",
    (*CLAIM_NUMERIC_FEATURES, "anomaly_score"),
    ("insurance_plan_type", "claim_type"),
    balance_classes=True,
)


def anomaly_features() -> Column:
    return array(
        *(zero_if_null(col(name).cast("double")) for name in CLAIM_NUMERIC_FEATURES)
    )


def build_claim_examples(claims: DataFrame) -> DataFrame:
    """Return claims with the input features for both stages, the ``label`` and the submission date."""
    return with_fraud_signals(claims).select(
        "claim_id",
        "submission_date",
        *CLAIM_NUMERIC_FEATURES,
        *FRAUD_SPEC.categories,
        col("fraud_flag").alias("label"),
    )


def _with_anomaly_score(
    spark: SparkSession, data_dir: str, model_dir: str, seed: int
) -> DataFrame:
    claims = materialise(
        build_claim_examples(read_table(spark, data_dir, "insurance_claims"))
    )
    forest = IsolationForest.fit(
        claims, "claim_id", anomaly_features(), f"{model_dir}/isolation_forest", seed
    )
    return forest.score(claims, anomaly_features())


def threshold_for_top_fraction(
    df: DataFrame, value_col: str, fraction: float
) -> float | None:
    """Return the threshold exceeded by the given fraction of rows, as closely as ties allow."""
    bucketed = with_value_blocks(value_counts(df, [], value_col), [], "value")
    counts = with_running_totals(
        bucketed, [], ["value"], col("value_block"), ["copies"]
    )
    fraction_error = F.abs(1 - col("copies_so_far") / col("copies_total") - fraction)
    return counts.agg(min_by("value", struct(fraction_error, "value"))).first()[0]


def claim_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    flagged_share: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save an unsupervised isolation forest, score every claim and flag the most anomalous."""
    model_dir = f"{output_folder(spark, output_dir)}/claim_anomalies"
    scores = materialise(
        _with_anomaly_score(spark, data_dir, model_dir, seed).select(
            "claim_id", "anomaly_score"
        )
    )
    threshold = threshold_for_top_fraction(scores, "anomaly_score", flagged_share)
    return scores.withColumn("is_anomaly", col("anomaly_score") > threshold)


def claim_fraud_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: str = "forest",
    seed: int = SEED,
) -> DataFrame:
    """Train the two-stage fraud model using labels from audited claims, and score all claims, audited or not."""
    model_dir = f"{output_folder(spark, output_dir)}/fraud"
    spec = replace(FRAUD_SPEC, learners=[learner])
    examples = experiment.split_examples(
        _with_anomaly_score(spark, data_dir, model_dir, seed), spec, seed
    )
    evaluator = experiment.make_classifier_evaluator(FRAUD_THRESHOLD, "fraud_rate")
    scores = experiment.train_and_publish(examples, spec, model_dir, seed, evaluator)
    return experiment.with_predicted_label(scores, FRAUD_THRESHOLD)
