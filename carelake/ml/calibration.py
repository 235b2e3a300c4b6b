"""Isotonic calibration: a non-decreasing mapping from raw scores to probabilities."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from carelake.sources.tables import read_table
from carelake.sources.workspace import materialise


def count_outcomes_by_score(scored: DataFrame) -> DataFrame:
    """Count the ``rows`` and ``positives`` for each distinct ``score``."""
    return scored.groupBy("score").agg(
        count("*").alias("rows"), count_if("label").alias("positives")
    )


def fit_isotonic(outcomes: DataFrame) -> IsotonicRegressionModel:
    """Fit an exact isotonic regression to the output of ``count_outcomes_by_score``.

    The model adds ``probability`` to rows with a ``score``. MLlib pools each score range in parallel, and only
    the endpoints of the pooled blocks are merged on a single node.
    """
    rates = outcomes.withColumn("label", col("positives") / col("rows"))
    return IsotonicRegression(
        featuresCol="score", weightCol="rows", predictionCol="probability"
    ).fit(rates)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, *, score: str = "actual_cost"
) -> DataFrame:
    """Calibrate a numeric admissions column to a readmission probability, returning one row per distinct value."""
    scored = read_table(spark, data_dir, "admissions").select(
        col(score).cast("double").alias("score"),
        col("readmission_within_30d").alias("label"),
    )
    outcomes = materialise(count_outcomes_by_score(scored.dropna()))
    return fit_isotonic(outcomes).transform(outcomes).withColumnRenamed("rows", "stays")
