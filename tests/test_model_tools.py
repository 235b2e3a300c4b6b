"""Tests for data splits, metrics, calibration, categorical encoding and model persistence."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc, lit

from carelake.ml.calibration import isotonic_calibration
from carelake.ml.experiment import out_of_fold_scores
from carelake.ml.fraud import threshold_for_top_fraction
from carelake.ml.isolation import IsolationForest
from carelake.ml.learners import LEARNERS
from carelake.ml.metrics import classification_metrics
from carelake.ml.predictor import ModelSpec, Predictor, TrainingSet
from carelake.ml.splits import with_split
from carelake.sources.workspace import create_small_dataframe
from tests.brute_force import isotonic_fit
from tests.support import assert_same_rows, auc


def test_splits_and_folds_are_stratified_and_independent_of_partitioning(spark):
    labels = [True] * 23 + [False] * 1001 + [None] * 3
    df = create_small_dataframe(spark, enumerate(labels), "id int, label boolean")
    assigned = sorted(with_split(df, "id").collect())

    for label in (True, False):
        fold_sizes = Counter(row.fold for row in assigned if row.label is label)
        assert abs(fold_sizes.pop(None) - labels.count(label) / 5) <= 1
        assert (
            sorted(fold_sizes) == [0, 1, 2, 3, 4]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    assert {row.split for row in assigned if row.label is None} == {"unlabelled"}
    assert (
        abs(
            np.corrcoef(
                range(len(assigned)), [row.split == "test" for row in assigned]
            )[0, 1]
        )
        < 0.1
    )
    assert (
        sorted(with_split(df.orderBy(desc("id")).repartition(5), "id").collect())
        == assigned
    )
    assert sorted(with_split(df, "id", seed=1).collect()) != assigned


def test_classification_metrics_match_reference_with_tied_scores(spark):
    rng = Random(1)
    scores = np.array([rng.randrange(11) / 10 for _ in range(300)])
    labels = np.array([rng.random() < score for score in scores])
    rows = [("mixed", *pair) for pair in zip(labels.tolist(), scores.tolist())] + [
        ("one class", False, 0.1)
    ]
    predicted = scores >= 0.3
    tp, fp, fn, tn = (
        int(((predicted == p) & (labels == t)).sum())
        for p in (True, False)
        for t in (True, False)
    )
    aucs = (
        auc(labels, scores),
        np.mean([labels[scores >= score].mean() for score in scores[labels]]).item(),
    )
    expected_mixed = (
        *aucs,
        np.mean((scores - labels) ** 2).item(),
        tp,
        fp,
        fn,
        tn,
        tp / (tp + fp),
        tp / (tp + fn),
        2 * tp / (2 * tp + fp + fn),
    )
    assert_same_rows(
        classification_metrics(
            create_small_dataframe(
                spark, rows, "model string, label boolean, score double"
            ),
            ["model"],
            0.3,
        ),
        [
            ("mixed", *expected_mixed),
            ("one class", None, None, 0.01, 0, 0, 0, 1, None, None, None),
        ],
    )


def test_isotonic_calibration_matches_pool_adjacent_violators(spark, large_data):
    rows = sorted(isotonic_calibration(spark, large_data).collect())
    expected = isotonic_fit(
        [row.stays for row in rows], [row.positives for row in rows]
    )
    assert [row.probability for row in rows] == pytest.approx(expected, abs=1e-12)


@pytest.fixture(scope="module")
def examples(spark):
    """Rows whose label depends on `signal` and `ward`; `noise` and the all-null `empty` are uninformative."""
    rng = Random(2)
    rows = [
        (
            n,
            rng.random(),
            rng.random(),
            None,
            rng.choice(["icu", "day", "maternity", None]),
        )
        for n in range(900)
    ]
    labelled = [(*row, row[1] > 0.7 or row[4] == "icu") for row in rows]
    return create_small_dataframe(
        spark,
        labelled,
        "id int, signal double, noise double, empty int, ward string, label boolean",
    )


@pytest.mark.parametrize(
    "learner", [name for name in LEARNERS if not name.startswith("slow_")]
)
def test_learner_fits_informative_features_and_scores_match_after_reload(
    spark, examples, tmp_path, learner
):
    training_set = TrainingSet(
        examples.where("id < 700"),
        ModelSpec("id", ["signal", "noise", "empty"], ["ward"], [learner]),
        seed=1,
    )
    predictor = training_set.fit()
    test_df = examples.where("id >= 700").union(
        create_small_dataframe(
            spark, [(-1, None, None, 5, "new ward", False)], examples.schema
        )
    )
    scored = predictor.score(test_df).collect()
    assert auc([row.label for row in scored], [row.score for row in scored]) > 0.95
    assert set(list(training_set.importances(predictor))[:2]) == {"signal", "ward"}

    assert Predictor.load(spark, str(tmp_path)) is None
    predictor.save(spark, str(tmp_path))
    assert_same_rows(Predictor.load(spark, str(tmp_path)).score(test_df), scored)


@pytest.mark.parametrize("learner", ["forest", "logistic"])
def test_scoring_succeeds_in_session_with_observed_metrics(spark, examples, learner):
    spark.range(1).observe(Observation(), count("*")).collect()
    predictor = TrainingSet(
        examples, ModelSpec("id", ["signal"], learners=[learner]), seed=1
    ).fit()
    assert len(predictor.score(examples.repartition(2)).collect()) == 900


def test_balanced_classes_have_equal_total_weight(examples):
    training_set = TrainingSet(
        examples, ModelSpec("id", ["signal"], balance_classes=True), seed=1
    )
    assert_same_rows(
        training_set.rows.groupBy("label").sum("weight"), [(0.0, 450.0), (1.0, 450.0)]
    )


@pytest.mark.parametrize(
    ("learner", "rows", "partitions"),
    [
        ("slow_boosted_trees", 60_000, 3),
        ("slow_boosted_trees", 400_000, 12),
        ("slow_boosted_regression", 4_000_000, 13),
        ("forest", 400_000, 20),
    ],
)
def test_boosting_reads_all_rows_in_few_large_partitions(
    spark, learner, rows, partitions
):
    labelled_df = spark.range(rows).selectExpr(
        "id", "string(id % 3) AS kind", "id % 2 AS label"
    )
    training_set = TrainingSet(
        labelled_df, ModelSpec("id", [], ["kind"], [learner]), seed=1
    )
    assert (training_set.rows.count(), training_set.rows.rdd.getNumPartitions()) == (
        rows,
        partitions,
    )


def test_single_class_training_set_gives_constant_score(examples):
    predictor = TrainingSet(
        examples.where("label"),
        ModelSpec("id", ["signal"], balance_classes=True),
        seed=1,
    ).fit()
    assert_same_rows(predictor.score(examples).select("score").distinct(), [(1.0,)])


def test_isolation_forest_detects_outliers_and_scores_duplicates_equally(
    spark, tmp_path
):
    points = [
        *np.random.default_rng(3).normal(size=(600, 2)).tolist(),
        [0.0, 0.0],
        [0.0, 0.0],
        [9.0, -9.0],
    ]
    df = create_small_dataframe(spark, enumerate(points), "id int, at array<double>")

    def collect_scores(forest: IsolationForest) -> list[float]:
        return [
            row.anomaly_score for row in sorted(forest.score(df, col("at")).collect())
        ]

    *inliers, centre, duplicate, outlier = scores = collect_scores(
        IsolationForest.fit(df, "id", col("at"), f"{tmp_path}/a", seed=1)
    )
    assert (
        0.3 < centre == duplicate < np.mean(inliers) < 0.5
        and max(inliers) < outlier < 1
    )
    assert (
        collect_scores(
            IsolationForest.fit(
                df.repartition(3), "id", col("at"), f"{tmp_path}/b", seed=1
            )
        )
        == scores
    )
    assert collect_scores(
        IsolationForest.fit(df, "id", lit([1.0, 1.0]), f"{tmp_path}/c", seed=1)
    ) == pytest.approx([0.5] * 603)


def test_threshold_approximates_top_fraction_with_tied_scores(spark):
    df = create_small_dataframe(
        spark, zip([0.1] * 94 + [0.5] * 5 + [0.9]), "score double"
    )
    assert threshold_for_top_fraction(df, "score", 0.05) == 0.1


def test_high_cardinality_encoding_is_preserved_after_reload(spark, tmp_path):
    df = spark.range(10_000).selectExpr(
        "id", "string(id % 5000) AS kind", "id % 2 = 0 AS label"
    )
    TrainingSet(df, ModelSpec("id", [], ["kind"], ["logistic"]), seed=1).fit().save(
        spark, str(tmp_path)
    )
    assert (
        Predictor.load(spark, str(tmp_path))
        .score(df)
        .where("abs(score - int(label)) > 0.2")
        .isEmpty()
    )


@pytest.mark.parametrize("learner", ["forest", "logistic"])
def test_model_trains_on_tiny_two_class_dataset(spark, learner):
    df = spark.range(8).selectExpr("id", "id AS x", "id >= 4 AS label")
    scored = (
        TrainingSet(df, ModelSpec("id", ["x"], learners=[learner]), seed=1)
        .fit()
        .score(df)
        .toPandas()
    )
    assert auc(scored.label, scored.score) == 1


def test_out_of_fold_scores_have_no_target_leakage(spark):
    # Each row has a unique category, so an encoding fitted on that row would leak its label.
    df = spark.range(200).selectExpr(
        "id", "string(id) AS kind", "id % 2 = 0 AS label", "int(id % 5) AS fold"
    )
    scored = out_of_fold_scores(
        TrainingSet(df, ModelSpec("id", [], ["kind"]), seed=1)
    ).toPandas()
    assert auc(scored.label, scored.score) == 0.5
