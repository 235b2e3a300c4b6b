"""Exact evaluation metrics for scored tables. Scores are never binned or sampled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, sqrt, try_divide, when

from carelake.functions.numeric import (
    ColumnOrName,
    bucket_inclusive,
    clip,
    zero_if_null,
)
from carelake.functions.stays import length_of_stay_days
from carelake.operators.moments import deviation
from carelake.operators.ordered import with_running_totals, with_value_blocks
from carelake.sources.tables import read_table

SHORTEST_STAY, LONGEST_STAY = 0.5, 90.0

# Inclusive upper bounds, in days, of the length-of-stay buckets used for bed planning.
STAY_BUCKETS = (1, 3, 7, 14, 30, 90)


def clip_stay_length(days: ColumnOrName) -> Column:
    return clip(days, SHORTEST_STAY, LONGEST_STAY)


def cumulative_class_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` in ``label`` per group and distinct ``score``, with running totals."""
    counts = scored.groupBy(*group_cols, "score").agg(
        count_if("label").alias("positives"), count_if(~col("label")).alias("negatives")
    )
    bucketed = with_value_blocks(counts, group_cols, "score")
    return with_running_totals(
        bucketed, group_cols, ["score"], col("value_block"), ["positives", "negatives"]
    ).drop("value_block")


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute ranking, calibration and confusion metrics from a boolean ``label`` and a ``score``, overall or by group.

    Scores at or above the threshold are predicted positive. A metric is null if its denominator is 0.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")

    def count_at_or_above(name: str) -> Column:
        return col(f"{name}_total") - col(f"{name}_so_far") + col(name)

    def sum_if(condition: Column, count: Column) -> Column:
        return zero_if_null(F.sum(when(condition, count)))

    # Pair counts are doubled so that ties (half a pair each) stay integral. Decimals avoid 64-bit overflow.
    doubled_concordant_pairs = F.sum(
        positives.cast("decimal(18, 0)") * (2 * col("negatives_so_far") - negatives)
    )
    precision_at_score = count_at_or_above("positives") / (
        count_at_or_above("positives") + count_at_or_above("negatives")
    )
    squared_errors = positives * (1 - score) ** 2 + negatives * score**2
    tp = sum_if(score >= threshold, positives)
    fp = sum_if(score >= threshold, negatives)
    fn = sum_if(score < threshold, positives)
    tn = sum_if(score < threshold, negatives)
    metrics = {
        "auc_roc": try_divide(
            doubled_concordant_pairs.cast("double"),
            2.0 * F.sum(positives) * F.sum(negatives),
        ),
        "average_precision": try_divide(
            F.sum(positives * precision_at_score), F.sum(positives)
        ),
        "brier_score": try_divide(F.sum(squared_errors), F.sum(positives + negatives)),
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "precision_score": try_divide(tp, tp + fp),
        "recall_score": try_divide(tp, tp + fn),
        "f1_score": try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return (
        cumulative_class_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def stay_length_metrics(
    df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute error metrics for predicted length of stay in days. MAPE excludes stays of one day or less."""
    actual = col(actual_col)
    abs_error = F.abs(col(predicted_col) - col(actual_col))
    buckets = {days: days for days in STAY_BUCKETS}
    same_bucket = bucket_inclusive(actual_col, buckets, 0) == bucket_inclusive(
        predicted_col, buckets, 0
    )
    return df.dropna(subset=[actual_col, predicted_col]).agg(
        F.count("*").alias("stays"),
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        (1 - try_divide(avg(abs_error * abs_error), deviation(actual) ** 2)).alias(
            "r2"
        ),
        avg(when(actual > 1, 100 * abs_error / actual)).alias("mape"),
        avg(same_bucket.cast("int")).alias("bucket_accuracy"),
    )


def stay_estimate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the length of stay estimated at admission against the actual length of stay."""
    lengths = read_table(spark, data_dir, "admissions").select(
        clip_stay_length(length_of_stay_days()).alias("actual"),
        clip_stay_length("expected_los_days").alias("planned"),
    )
    return stay_length_metrics(lengths, "actual", "planned")
