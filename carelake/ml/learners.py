"""Registry of the MLlib estimators available to the models, keyed by name."""

import operator

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from carelake.functions.literals import nested_literal

_TREE_PARAMS = {"weightCol": "weight"}

# Minimum leaf size: this many rows or this fraction of all rows, whichever is smaller.
_LEAF_ROWS, _LEAF_SHARE = 10, 0.05

# Boosting stops early once another tree no longer improves the loss on the validation rows (flagged "stopping").
_BOOSTING_PARAMS = {
    **_TREE_PARAMS,
    "maxIter": 30,
    "maxDepth": 3,
    "stepSize": 0.25,
    "validationIndicatorCol": "stopping",
}

# With a low learning rate, boosting continues while the validation loss improves by more than a 1e-4 tolerance.
_SLOW_BOOSTING_PARAMS = {
    **_BOOSTING_PARAMS,
    "maxIter": 500,
    "stepSize": 0.05,
    "validationTol": 1e-4,
}

# Each learner's estimator class, model class and hyperparameters. A random forest trains all its trees together
# with one pass over the data per level, whereas boosting needs one pass per level of every tree.
LEARNERS: dict[str, tuple[type[Estimator], type[Model], dict]] = {
    "forest": (
        RandomForestClassifier,
        RandomForestClassificationModel,
        {**_TREE_PARAMS, "numTrees": 30, "maxDepth": 6},
    ),
    "boosted_trees": (GBTClassifier, GBTClassificationModel, _BOOSTING_PARAMS),
    "logistic": (
        LogisticRegression,
        LogisticRegressionModel,
        {"regParam": 0.01, "tol": 1e-4, "weightCol": "weight"},
    ),
    "regression_forest": (
        RandomForestRegressor,
        RandomForestRegressionModel,
        {**_TREE_PARAMS, "numTrees": 10, "maxDepth": 7, "featureSubsetStrategy": "all"},
    ),
    "boosted_regression": (
        GBTRegressor,
        GBTRegressionModel,
        {**_BOOSTING_PARAMS, "maxDepth": 4, "stepSize": 0.15},
    ),
    "slow_boosted_trees": (
        GBTClassifier,
        GBTClassificationModel,
        _SLOW_BOOSTING_PARAMS,
    ),
    "slow_boosted_regression": (
        GBTRegressor,
        GBTRegressionModel,
        _SLOW_BOOSTING_PARAMS,
    ),
}


def build_estimator(learner: str, seed: int, num_rows: int) -> Estimator:
    if learner not in LEARNERS:
        raise ValueError(
            f"There is no learner {learner}; choose from {', '.join(LEARNERS)}"
        )
    estimator_cls, _, params = LEARNERS[learner]
    estimator = estimator_cls(**params)
    if estimator.hasParam("minInstancesPerNode"):
        estimator.setMinInstancesPerNode(
            max(1, min(_LEAF_ROWS, int(num_rows * _LEAF_SHARE)))
        )
    return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


def is_boosting(learner: str) -> bool:
    return learner in LEARNERS and LEARNERS[learner][0] in (GBTClassifier, GBTRegressor)


def load_model(learner: str, path: str) -> Model:
    return LEARNERS[learner][1].load(path)


def loss_by_tree(
    model: GBTClassificationModel | GBTRegressionModel, df: DataFrame
) -> list[float]:
    """Return the model's loss on ``df`` after each boosting iteration."""
    loss_args = ["squared"] if isinstance(model, GBTRegressionModel) else []
    return list(model.evaluateEachIteration(df, *loss_args))


def with_prediction(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Score ``features``, adding a classifier's positive-class probability or a regressor's predicted value."""
    if isinstance(model, LogisticRegressionModel):
        # transform() would serialize the model's training summary, which references the session. A session that
        # has ever observed metrics can't be serialized, so the score is computed as a column expression.
        weights = nested_literal(model.coefficients.toArray().tolist(), "array<double>")
        products = zip_with(vector_to_array(col("features")), weights, operator.mul)
        return df.withColumn(
            output_col,
            1 / (1 + exp(-aggregate(products, lit(model.intercept), operator.add))),
        )
    if model.hasParam("probabilityCol"):
        output_params = {
            model.probabilityCol: output_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return model.transform(df, output_params).withColumn(
            output_col, vector_to_array(col(output_col))[1]
        )
    return model.transform(df, {model.predictionCol: output_col})
