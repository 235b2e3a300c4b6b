"""Classifiers that detect abnormal imaging studies from image embeddings or study metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, forall, lit, log1p, size

from carelake.functions.numeric import finite_or_null, total
from carelake.ml import experiment
from carelake.ml.metrics import classification_metrics
from carelake.ml.predictor import ModelSpec
from carelake.ml.splits import is_test
from carelake.notes.radiology import NORMAL, finding_class
from carelake.settings import SEED
from carelake.sources.tables import read_table, write_table
from carelake.sources.workspace import output_folder

ABNORMAL_THRESHOLD = 0.50

# Per-modality AUC is reported only for modalities with more test studies than this.
_INSUFFICIENT_STUDY_COUNT = 5

# The label is derived from the findings column, so it is excluded to avoid target leakage.
STUDY_METADATA_SPEC = ModelSpec(
    "image_id",
    (
        "contrast_used",
        "image_count_log",
        "ai_confidence_score",
        "radiation_dose",
        "critical_finding",
    ),
    ("modality", "body_part", "laterality"),
)


def _classify(
    studies: DataFrame,
    spec: ModelSpec,
    output_dir: str | None,
    model_name: str,
    seed: int,
) -> DataFrame:
    scores = experiment.train_and_publish(
        experiment.split_examples(studies, spec, seed),
        spec,
        f"{output_folder(studies.sparkSession, output_dir)}/{model_name}",
        seed,
        experiment.make_classifier_evaluator(ABNORMAL_THRESHOLD, "abnormal_rate"),
    )
    return experiment.with_predicted_label(
        scores, ABNORMAL_THRESHOLD
    ).withColumnRenamed("label", "is_abnormal")


def classify_embeddings(
    studies: DataFrame,
    key: str,
    dimensions: int,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train a logistic regression to predict ``is_abnormal`` from ``embedding``, and score the studies.

    Studies are dropped if they are unlabelled or their embedding isn't exactly ``dimensions`` finite values.
    """
    is_valid_embedding = (size("embedding") == dimensions) & forall(
        "embedding", lambda value: finite_or_null(value).isNotNull()
    )
    valid_studies = studies.filter(is_valid_embedding & col("is_abnormal").isNotNull())
    embedding_exprs = [f"embedding[{i}] AS embedding_{i}" for i in range(dimensions)]
    features = valid_studies.selectExpr(key, "is_abnormal AS label", *embedding_exprs)
    spec = ModelSpec(key, features.drop(key, "label").columns, learners=["logistic"])
    return _classify(features, spec, output_dir, "imaging_embeddings", seed)


def imaging_metadata_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Predict abnormal report findings from study metadata, and write the test AUC for each modality."""
    output_path = output_folder(spark, output_dir)
    studies = read_table(spark, data_dir, "imaging_records").withColumns(
        {
            "image_count_log": log1p(coalesce("image_count", lit(1))),
            "ai_confidence_score": coalesce("ai_confidence_score", lit(0.5)),
            "label": finding_class("findings") != NORMAL,
        }
    )
    scores = _classify(
        studies, STUDY_METADATA_SPEC, output_path, "imaging_metadata", seed
    )
    test_scores = scores.filter(is_test()).join(
        studies.select("image_id", "modality", "label"), "image_id"
    )
    by_modality = classification_metrics(
        test_scores.withColumnRenamed("probability", "score"), ["modality"]
    ).select(
        "modality",
        total(map(col, ("tp", "fp", "fn", "tn"))).alias("studies"),
        "auc_roc",
    )
    auc_report = by_modality.filter(col("studies") > _INSUFFICIENT_STUDY_COUNT).dropna(
        subset="auc_roc"
    )
    write_table(auc_report, f"{output_path}/imaging_metadata/auc_by_modality", "json")
    return scores
