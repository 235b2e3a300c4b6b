"""Daily batch scoring of new admissions and claims with saved models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carelake.functions import stays
from carelake.ml.features import (
    DEMOGRAPHIC_COLUMNS,
    STAY_CATEGORICAL_FEATURES,
    select_demographics,
)
from carelake.ml.fraud import (
    FRAUD_SPEC,
    FRAUD_THRESHOLD,
    anomaly_features,
    build_claim_examples,
)
from carelake.ml.isolation import IsolationForest
from carelake.ml.metrics import clip_stay_length
from carelake.ml.predictor import ModelSpec, Predictor, TrainingSet
from carelake.ml.stay_models import READMISSION_THRESHOLD
from carelake.operators.joins import salted_join, union_all
from carelake.session import run_concurrently
from carelake.settings import AS_OF, SEED
from carelake.sources import files
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder, materialise

# A new stay has no discharge, cost or ICU hours yet, so these models only use features available at admission.
_ADMISSION_FEATURES = ("age", "expected_los_days"), (
    *STAY_CATEGORICAL_FEATURES,
    *DEMOGRAPHIC_COLUMNS,
)
READMISSION_AT_ADMISSION_SPEC = ModelSpec("admission_id", *_ADMISSION_FEATURES)
LENGTH_OF_STAY_AT_ADMISSION_SPEC = ModelSpec(
    "admission_id", *_ADMISSION_FEATURES, learners=["regression_forest"]
)


def load_or_train(
    path: str, spec: ModelSpec, history_df: DataFrame, seed: int
) -> Predictor:
    """Load the model at ``path``. If there is none, train one on the labelled historical rows and save it."""
    spark = history_df.sparkSession
    predictor = Predictor.load(spark, path)
    if predictor is None:
        labelled_df = history_df.select(
            spec.key, "label", *spec.numbers, *spec.categories
        ).dropna(subset="label")
        predictor = TrainingSet(materialise(labelled_df), spec, seed).fit()
        predictor.save(spark, path)
    return predictor


def _load_new_and_historical_stays(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    admissions_df = read_table(spark, data_dir, "admissions")
    demographics_df = select_demographics(
        read_table(spark, data_dir, "patients"), run_date
    )
    new_df = admissions_df.filter(stays.admitted_in_period(run_date, run_date))
    history_df = admissions_df.filter(
        stays.admitted_in_period(date.min, run_date - timedelta(days=1))
    )
    return materialise(salted_join(new_df, demographics_df, "patient_id")), salted_join(
        history_df, demographics_df, "patient_id"
    )


def _score_readmission(
    new: DataFrame, history_df: DataFrame, models_dir: str, seed: int
) -> DataFrame:
    train_df = history_df.withColumnRenamed("readmission_within_30d", "label")
    scored_df = load_or_train(
        f"{models_dir}/readmission", READMISSION_AT_ADMISSION_SPEC, train_df, seed
    ).score(new)
    return scored_df.select(
        lit("readmission"),
        "admission_id",
        "score",
        col("score") >= READMISSION_THRESHOLD,
    )


def _score_length_of_stay(
    new: DataFrame, history_df: DataFrame, models_dir: str, seed: int
) -> DataFrame:
    train_df = history_df.withColumn(
        "label", clip_stay_length(stays.length_of_stay_days())
    )
    scored_df = load_or_train(
        f"{models_dir}/length_of_stay", LENGTH_OF_STAY_AT_ADMISSION_SPEC, train_df, seed
    ).score(new)
    return scored_df.select(
        lit("length_of_stay"),
        "admission_id",
        clip_stay_length("score"),
        lit(None).cast("boolean"),
    )


def _score_fraud(
    claims_df: DataFrame, run_date: date, models_dir: str, seed: int
) -> DataFrame:
    """Score the run date's claims for fraud. Peer statistics exclude later claims, so backfills are reproducible."""
    submission_date = col("submission_date")
    examples_df = build_claim_examples(claims_df.filter(submission_date <= run_date))
    new_df = examples_df.filter(submission_date == run_date)
    history_df = examples_df.filter(submission_date < run_date)
    forest = IsolationForest.load(
        claims_df.sparkSession, f"{models_dir}/isolation_forest"
    )
    if forest is None:
        history_df = materialise(history_df)
        forest = IsolationForest.fit(
            history_df,
            "claim_id",
            anomaly_features(),
            f"{models_dir}/isolation_forest",
            seed,
        )
    predictor = load_or_train(
        f"{models_dir}/fraud",
        FRAUD_SPEC,
        forest.score(history_df, anomaly_features()),
        seed,
    )
    scored_df = predictor.score(forest.score(new_df, anomaly_features()))
    return scored_df.select(
        lit("fraud"), "claim_id", "score", col("score") >= FRAUD_THRESHOLD
    )


def _resolve_models_dir(spark: SparkSession, folder: str, run_date: date) -> str:
    """Return the directory of the latest models trained only on data before the run date, or a new path if none."""
    run_dir_name = f"learned_before={run_date}"
    return f"{folder}/{max((name for name in files.list_names(spark, folder) if name <= run_dir_name), default=run_dir_name)}"


def daily_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Score the day's admissions for readmission and length of stay, and its claims for fraud.

    Models are loaded from ``daily_models``, skipping any trained on data from the run date or later. A missing model
    is trained on earlier data and saved.
    Scores are written to the run date's partition of ``daily_scores``, which a rerun overwrites.
    """
    folder = output_folder(spark, output_dir)
    models_dir = _resolve_models_dir(spark, f"{folder}/daily_models", run_date)
    new_stays_df, historical_stays_df = _load_new_and_historical_stays(
        spark, data_dir, run_date
    )
    score_dfs = run_concurrently(
        spark,
        lambda: _score_readmission(new_stays_df, historical_stays_df, models_dir, seed),
        lambda: _score_length_of_stay(
            new_stays_df, historical_stays_df, models_dir, seed
        ),
        lambda: _score_fraud(
            read_table(spark, data_dir, "insurance_claims"), run_date, models_dir, seed
        ),
    )
    scores_df = union_all(
        df.toDF("model_name", "record_id", "score", "flagged") for df in score_dfs
    )
    return store(scores_df, f"{folder}/daily_scores/run_date={run_date}")
