"""Tests for the model jobs, evaluated on held-out data."""

import tracemalloc
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from carelake.ml import convolution, experiment, scoring
from carelake.ml.federated import (
    SiteShards,
    federated_averaging,
    federated_readmission,
    fit_local_and_pooled,
    local_vs_pooled_models,
    build_site_examples,
)
from carelake.ml.fraud import claim_anomaly_scores, claim_fraud_model
from carelake.ml.imaging import classify_embeddings, imaging_metadata_classifier
from carelake.ml.isolation import IsolationForest
from carelake.ml.patient_models import (
    churn_model,
    disease_risk_scorecard,
    icu_mortality_model,
)
from carelake.ml.pixel_models import (
    imaging_pixel_models,
    train_network,
    select_valid_slices,
)
from carelake.ml.predictor import ModelSpec, Predictor
from carelake.ml.scoring import daily_model_scoring
from carelake.ml.stay_models import (
    boosted_stay_models,
    length_of_stay_model,
    readmission_feature_importance,
    readmission_model,
)
from carelake.settings import AS_OF
from carelake.sources.workspace import create_small_dataframe
from tests.support import (
    assert_same_rows,
    auc,
    make_dataframe,
    read_json,
    read_rows,
    settings,
    write_tables,
)


def held_out_auc(
    scores: pd.DataFrame, score_col: str = "probability", label: str = "label"
) -> float:
    test = scores[scores.split == "test"]
    assert (
        len(test) == pytest.approx(scores[label].count() / 5, abs=2)
        and scores[score_col].notna().all()
    )
    return auc(test[label], test[score_col])


def test_readmission_model_meets_min_auc_and_is_calibrated(spark, large_data, tmp_path):
    scores = readmission_model(spark, large_data, output_dir=str(tmp_path)).toPandas()
    metrics = read_json(tmp_path / "readmission" / "metrics.json")
    test = scores[scores.split == "test"]
    assert (
        metrics["auc_roc"] == pytest.approx(held_out_auc(scores))
        and metrics["auc_roc"] >= 0.62
    )
    assert metrics["cv_auc_mean"] >= 0.62 and 0 < metrics["cv_auc_std"] < 0.05
    assert test.probability.mean() == pytest.approx(test.label.mean(), abs=0.03)
    assert (scores.predicted == (scores.probability >= 0.3)).all()
    assert (
        Predictor.load(spark, f"{tmp_path}/readmission/model").calibration is not None
    )
    features = read_json(tmp_path / "readmission" / "feature_importance.json")
    assert not [name for name in features if "readmi" in name or name.endswith("_id")]


def test_churn_model_meets_min_auc_without_last_contact_feature(
    spark, large_data, tmp_path
):
    scores = churn_model(spark, large_data, output_dir=str(tmp_path)).toPandas()
    assert held_out_auc(scores) >= 0.70
    segments = pd.cut(
        scores.probability,
        [-1, 0.1, 0.25, 0.5, 1],
        labels=["Low", "Moderate", "High", "Critical"],
    )
    assert (scores.risk_segment == segments).all()
    assert "days_since_last_contact" not in read_json(
        tmp_path / "churn" / "feature_importance.json"
    )


def test_mortality_model_meets_min_auc(spark, large_data):
    assert held_out_auc(icu_mortality_model(spark, large_data).toPandas()) >= 0.65


def test_scorecard_meets_min_auc_per_disease_and_writes_summary(
    spark, large_data, tmp_path
):
    scorecard = disease_risk_scorecard(
        spark, large_data, output_dir=str(tmp_path)
    ).toPandas()
    assert (scorecard.groupby("patient_id").size() == 4).all()
    summary = spark.read.csv(
        f"{tmp_path}/disease_scorecard_summary", header=True, inferSchema=True
    ).toPandas()
    for disease, scores in scorecard.groupby("disease"):
        assert held_out_auc(scores, "risk_score") >= 0.65
        assert f"target_{disease}" not in read_json(
            tmp_path / "disease_risk" / disease / "feature_importance.json"
        )
        assert summary.set_index("disease").q3[disease] == pytest.approx(
            scores.risk_score.quantile(0.75)
        )


def test_length_of_stay_model_beats_median_baseline(spark, large_data, tmp_path):
    scores = length_of_stay_model(
        spark, large_data, output_dir=str(tmp_path)
    ).toPandas()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    mae = (test.predicted_days - test.actual_days).abs().mean()
    assert mae <= 0.85 * (train.actual_days.median() - test.actual_days).abs().mean()
    assert scores.predicted_days.between(0.5, 90).all()
    assert read_json(tmp_path / "length_of_stay" / "metrics.json")[
        "mae"
    ] == pytest.approx(mae)


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_data):
    scores = claim_anomaly_scores(spark, medium_data).toPandas()
    labelled = scores.merge(
        pd.read_parquet(f"{medium_data}/insurance_claims.parquet")
    ).dropna(subset="fraud_flag")
    assert auc(labelled.fraud_flag, labelled.anomaly_score) >= 0.70
    assert 0.04 <= scores.is_anomaly.mean() <= 0.06
    assert (
        scores.anomaly_score[scores.is_anomaly].min()
        > scores.anomaly_score[~scores.is_anomaly].max()
    )


def test_fraud_model_meets_min_auc_and_scores_unlabelled_claims(
    spark, large_data, tmp_path
):
    scores = claim_fraud_model(spark, large_data, output_dir=str(tmp_path)).toPandas()
    assert held_out_auc(scores) >= 0.72
    assert (
        scores.label.isna().any()
        and (scores.label.isna() == (scores.split == "unlabelled")).all()
    )
    assert (
        len(IsolationForest.load(spark, f"{tmp_path}/fraud/isolation_forest").cut)
        == 200
    )


def test_permutation_importance_identifies_informative_features(spark, large_data):
    by_feature = {
        row.feature: row
        for row in readmission_feature_importance(spark, large_data).collect()
    }
    assert sorted(row.importance_rank for row in by_feature.values()) == list(
        range(1, 9)
    )
    assert (
        by_feature["admission_type"].importance_rank <= 3
        and by_feature["control"].importance == 0
    )


def test_model_is_independent_of_test_labels_row_order_and_partitioning(
    spark, tmp_path
):
    rng = Random(1)
    rows = [
        (
            n,
            rng.random(),
            rng.choice("abc"),
            rng.choice(["train", "test"]),
            rng.random() < 0.3,
        )
        for n in range(400)
    ]
    flipped = [(*row, label != (row[-1] == "test")) for *row, label in reversed(rows)]
    spec = ModelSpec("id", ["x"], ["kind"], balance_classes=True)

    def train_and_score(examples: list, num_partitions: int) -> list:
        df = create_small_dataframe(
            spark,
            examples,
            "id int, x double, kind string, split string, label boolean",
        ).repartition(num_partitions)
        return (
            experiment.train_and_publish(
                df, spec, f"{tmp_path}/{num_partitions}", 1, lambda _: {}
            )
            .drop("label")
            .collect()
        )

    assert_same_rows(train_and_score(flipped, 5), train_and_score(rows, 2))


def test_daily_scoring_reuses_models_ignores_outcomes_and_overwrites_only_run_date(
    spark, rough_data, tmp_path, monkeypatch
):
    tables = {
        table: read_rows(rough_data, table)
        for table in ("admissions", "patients", "insurance_claims")
    }
    new_stays = [
        stay
        for stay in tables["admissions"]
        if (stay["admit_date"] or "").startswith(str(AS_OF))
    ]
    new_claims = [
        claim
        for claim in tables["insurance_claims"]
        if claim["submission_date"] == AS_OF
    ]
    scores = daily_model_scoring(spark, rough_data, output_dir=str(tmp_path)).collect()
    assert sorted(row[:2] for row in scores) == sorted(
        [
            (model, stay["admission_id"])
            for stay in new_stays
            for model in ("readmission", "length_of_stay")
        ]
        + [("fraud", claim["claim_id"]) for claim in new_claims]
    )
    limits = {
        "readmission": (0, 0.3, 1),
        "fraud": (0, 0.5, 1),
        "length_of_stay": (0.5, None, 90),
    }
    for row in scores:
        low, threshold, high = limits[row.model_name]
        assert low <= row.score <= high and row.flagged == (
            threshold and row.score >= threshold
        )

    for stay in new_stays:
        stay.update(
            readmission_within_30d=True,
            discharge_date="2025-03-01T00:00:00",
            discharge_status="Expired",
        )
    for claim in new_claims:
        claim.update(fraud_flag=True)
    changed_dir = write_tables(tmp_path / "changed", **tables)
    # The saved models' training data includes the previous day, so backfilling that day needs separate models.
    backfill_count = daily_model_scoring(
        spark, changed_dir, output_dir=str(tmp_path), run_date=date(2024, 12, 30)
    ).count()
    assert (tmp_path / "daily_models" / "learned_before=2024-12-30" / "fraud").is_dir()
    monkeypatch.delattr(scoring, "TrainingSet")
    assert_same_rows(
        daily_model_scoring(spark, changed_dir, output_dir=str(tmp_path)), scores
    )
    assert spark.read.parquet(
        f"{tmp_path}/daily_scores"
    ).count() == backfill_count + len(scores)


class TestAcrossHospitals:
    def test_federated_model_meets_min_mean_site_auc(self, spark, large_data, tmp_path):
        by_round = (
            federated_readmission(spark, large_data, output_dir=str(tmp_path))
            .toPandas()
            .groupby("round_number")
        )
        assert by_round.site_weight.sum().to_dict() == pytest.approx(
            dict.fromkeys(range(1, 16), 1.0)
        )
        assert by_round.auc.mean()[15] >= 0.60
        assert read_json(tmp_path / "federated_model.json")["emergency"] > 0

    def test_federated_model_is_independent_of_shard_size(self, spark, medium_data):
        examples = build_site_examples(spark, medium_data, AS_OF)
        unsharded, sharded = (
            federated_averaging(SiteShards(examples, shard_rows=size), 2, 2)[-1]
            for size in (10_000, 20)
        )
        assert sharded == pytest.approx(unsharded, abs=1e-9)

    def test_local_and_pooled_models_meet_min_auc(self, spark, large_data):
        comparison = local_vs_pooled_models(spark, large_data).toPandas()
        assert comparison.local_auc.mean() >= comparison.pooled_auc.mean() >= 0.60

    def test_local_model_converges_to_site_optimum_regardless_of_sharding(
        self, spark, rough_data
    ):
        examples = build_site_examples(spark, rough_data, AS_OF)
        site_df = examples.where("hospital_id = 'H101'")
        local_weights = fit_local_and_pooled(SiteShards(examples, shard_rows=30))[0][
            "H101"
        ]
        assert local_weights == pytest.approx(
            fit_local_and_pooled(SiteShards(site_df))[1], abs=1e-9
        )

        inputs, labels = (
            np.array(values)
            for values in zip(*site_df.select("inputs", "label").collect())
        )
        gradient = (
            1 / (1 + np.exp(-inputs @ local_weights)) - labels
        ) @ inputs + 0.1 * local_weights
        assert np.abs(gradient / len(labels)).max() < 1e-4


def test_classifies_valid_embeddings_and_drops_invalid_rows(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 3)).tolist()
    invalid_vectors = [None, [], [1.0, 2.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0]]
    rows = [
        (n, vector, sum(vector) > 0 if n < 300 else True)
        for n, vector in enumerate(vectors + invalid_vectors)
    ] + [(-1, vectors[0], None)]
    studies = create_small_dataframe(
        spark, rows, "id int, embedding array<float>, is_abnormal boolean"
    )
    scores = classify_embeddings(studies, "id", dimensions=3).toPandas()
    assert (
        sorted(scores.id) == list(range(300))
        and held_out_auc(scores, label="is_abnormal") > 0.95
    )


def test_study_metadata_predicts_abnormal_findings(spark, tmp_path):
    findings = {"CT": "Mass in the left lobe", "US": "Unremarkable", None: None}
    studies = [
        {"image_id": 3 * n + offset, "modality": modality, "findings": text}
        for n in range(60)
        for offset, (modality, text) in enumerate(findings.items())
    ]
    scores = imaging_metadata_classifier(
        spark, write_tables(tmp_path, imaging_records=studies)
    ).toPandas()
    assert (
        scores.is_abnormal.sum() == 60
        and held_out_auc(scores, label="is_abnormal") == 1
    )


def test_boosted_models_stop_early_and_generalise_to_test_split(
    spark, large_data, tmp_path
):
    all_scores = boosted_stay_models(
        spark, large_data, output_dir=str(tmp_path)
    ).toPandas()
    scores_by_model = dict(list(all_scores.groupby("model_name")))
    for name, scores in scores_by_model.items():
        split_fractions = scores.split.value_counts(normalize=True).to_dict()
        assert split_fractions == pytest.approx(
            {"train": 0.64, "validation": 0.16, "test": 0.2}, abs=0.002
        )
        losses = read_json(tmp_path / "boosted" / name / "metrics.json")[
            "validation_loss_by_tree"
        ]
        assert (
            set(scores.trees) == {len(losses)}
            and 1 < len(losses) < 500
            and losses[-1] == min(losses)
        )
    assert held_out_auc(scores_by_model["readmission"], "prediction", "target") >= 0.62
    train, test = (
        scores_by_model["length_of_stay"].query(f"split == '{split}'")
        for split in ("train", "test")
    )
    assert (test.prediction - test.target).abs().mean() <= 0.85 * (
        train.target.median() - test.target
    ).abs().mean()


def test_network_detects_and_segments_lesions_in_test_slices(
    spark, large_data, tmp_path
):
    scores = imaging_pixel_models(
        spark, large_data, output_dir=str(tmp_path)
    ).toPandas()
    slices = scores.merge(pd.read_parquet(f"{large_data}/imaging_slices.parquet"))
    assert (slices.predicted_mask.map(len) == slices.height * slices.width).all()
    assert (slices.is_abnormal.isna() == (slices.split == "unlabelled")).all()
    test = slices[slices.split == "test"]
    assert not set(test.image_id) & set(slices.image_id[slices.split == "train"])
    true_mask, predicted_mask = (
        np.concatenate(test[name].tolist()) for name in ("mask", "predicted_mask")
    )
    dice = (
        2
        * (true_mask * predicted_mask).sum()
        / (true_mask.sum() + predicted_mask.sum())
    )
    assert auc(test.is_abnormal, test.probability) >= 0.85 and dice >= 0.60
    assert read_json(tmp_path / "imaging_pixels" / "metrics.json")[
        "dice"
    ] == pytest.approx(dice)


@pytest.fixture(scope="module")
def noise_slices(spark):
    """Synthetic random images, enough for three shards."""
    images = enumerate(np.random.default_rng(2).integers(-1000, 3000, size=(600, 12)))
    slices = [
        {
            "slice_id": n,
            "height": 3 + n % 2,
            "width": 4 - n % 2,
            "pixels": pixels,
            "mask": (pixels > 2800).astype(int),
        }
        for n, pixels in images
    ]
    return make_dataframe(spark, "imaging_slices", slices)


def test_additional_epochs_do_not_reshuffle_slices(spark, noise_slices):
    def count_training_jobs(epochs: int) -> int:
        sc = spark.sparkContext
        job_group = f"{epochs} training passes"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            train_network(noise_slices, epochs, seed=1)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Each epoch runs two Spark jobs: one updates the weights per shard, and one averages them.
    assert round((count_training_jobs(5) - count_training_jobs(1)) / 4) == 2


def test_network_training_is_independent_of_partitioning_and_arrow_batch_size(
    spark, noise_slices
):
    weights, losses = train_network(noise_slices, 2, seed=1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        other_weights, other_losses = train_network(
            noise_slices.repartition(7), 2, seed=1
        )
    assert (other_weights.tolist(), other_losses) == (weights.tolist(), losses)


def test_slices_require_complete_pixels_and_labels_require_complete_binary_masks(spark):
    # The malformed slices are synthetic test data.
    masks = [
        [0, 0],
        [0, 1],
        [1, 1],
        [1, None],
        [None, None],
        [0, 2],
        [-1, 1],
        [1],
        None,
    ]
    cases = [*(([0, -7], mask) for mask in masks), ([0, 0], [0, 0])]
    cases += [
        (pixels, [0, 1])
        for pixels in ([0, None], [None, 5], [None, None], [5], [], None)
    ]
    slices = [
        {
            "slice_id": n,
            "image_id": n,
            "height": 1,
            "width": 2,
            "pixels": pixels,
            "mask": mask,
        }
        for n, (pixels, mask) in enumerate(cases)
    ]
    labels = select_valid_slices(
        make_dataframe(spark, "imaging_slices", slices).repartition(2), seed=1
    ).select("slice_id", "label")
    assert_same_rows(labels, enumerate([False, True, True, *[None] * 6, False]))


def test_buffer_pool_reuses_memory_across_batches_without_changing_results():
    rng = np.random.default_rng(1)
    weights = convolution.init_weights(1)
    buffer_pool = convolution.BufferPool()
    for shape in [(2, 9, 7), (8, 32, 32), (1, 1, 1), (3, 32, 24), (8, 32, 32)]:
        images = rng.integers(256, size=shape)
        masks = rng.integers(2, size=shape)
        loss, gradient = convolution.loss_and_gradient(weights, images, masks)
        tracemalloc.start()
        reused_loss, reused_gradient = convolution.loss_and_gradient(
            weights, images, masks, buffer_pool
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert (reused_loss, reused_gradient.tolist()) == (loss, gradient.tolist())
    assert peak_bytes < 100 * images.size


def test_network_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    weights = convolution.init_weights(1)
    images = rng.integers(256, size=(2, 9, 7))
    masks = rng.integers(2, size=(2, 9, 7))
    gradient = convolution.loss_and_gradient(weights, images, masks)[1]
    step = 1e-3 * gradient / np.linalg.norm(gradient)
    loss_plus, loss_minus = (
        convolution.loss_and_gradient(weights + sign * step, images, masks)[0]
        for sign in (1, -1)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(gradient @ step, rel=0.02)
