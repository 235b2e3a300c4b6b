"""Privacy and fidelity metrics for synthetic tables: distance to the closest real record and distribution similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from carelake.functions.numeric import clip, zero_if_null, percent, total
from carelake.ml.metrics import cumulative_class_counts
from carelake.operators.cells import CELL_ROWS
from carelake.operators.moments import deviation
from carelake.operators.neighbours import nearest_points
from carelake.operators.quantiles import unpivot_columns
from carelake.session import run_concurrently
from carelake.sources import files
from carelake.sources.workspace import output_folder, create_small_dataframe

# A synthetic row within this many standard deviations of a real row is a disclosure risk.
HIGH_RISK_DISTANCE = 0.5

PASSING_PRIVACY_SCORE = 50


def ks_statistics(
    real_df: DataFrame, synthetic_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact two-sample Kolmogorov-Smirnov statistic for each column."""
    labelled_df = real_df.select(*columns, lit(True).alias("label")).union(
        synthetic_df.select(*columns, lit(False))
    )
    unpivoted_df = unpivot_columns(
        labelled_df, columns, keep=["label"]
    ).withColumnRenamed("value", "score")
    counts_df = cumulative_class_counts(unpivoted_df, ["column_name"])
    cdf_diff = try_divide("positives_so_far", "positives_total") - try_divide(
        "negatives_so_far", "negatives_total"
    )
    return dict.fromkeys(columns) | dict(
        counts_df.groupBy("column_name").agg(F.max(F.abs(cdf_diff))).collect()
    )


def distances_to_real(
    real_df: DataFrame,
    synthetic_df: DataFrame,
    columns: Sequence[str],
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each distinct synthetic row's count (``copies``) and Euclidean ``distance`` to the nearest real row.

    Columns are standardised using the real data's mean and population standard deviation.
    """
    stats = real_df.agg(
        *(struct(avg(name), deviation(name)) for name in columns)
    ).first()
    scaled_cols = [
        (col(name) - (mean or 0.0)) / (stddev or 1.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]

    def to_distinct_points(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*columns).agg(count("*").alias("copies"))
        return distinct_df.withColumns(
            {"space": lit(0), "location": array(*scaled_cols)}
        )

    queries = to_distinct_points(synthetic_df).select(
        "space", "location", struct(*columns, "copies").alias("query")
    )
    points = to_distinct_points(real_df).select(
        "space", "location", lit(0).alias("point_id"), lit(0).alias("point")
    )
    nearest_df = nearest_points(queries, points, k=1, cell_rows=cell_rows)
    return nearest_df.select(
        "query.copies", sqrt(col("distance") * len(columns)).alias("distance")
    )


def privacy_report(
    real_df: DataFrame,
    synthetic_df: DataFrame,
    columns: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """One row on privacy and fidelity over numeric columns, where null counts as 0; also ``privacy_report.json``."""
    spark = real_df.sparkSession
    numeric_cols = [zero_if_null(name).cast("double").alias(name) for name in columns]
    real_df, synthetic_df = real_df.select(numeric_cols), synthetic_df.select(
        numeric_cols
    )

    def summarise_distances() -> dict:
        row_count = col("copies")
        distance = col("distance")
        high_risk_count = when(distance < HIGH_RISK_DISTANCE, row_count).otherwise(0)
        summary = distances_to_real(real_df, synthetic_df, columns).agg(
            (F.sum(row_count * distance) / F.sum(row_count)).alias("avg_nn_distance"),
            F.min(distance).alias("min_nn_distance"),
            percent(F.sum(high_risk_count), F.sum(row_count)).alias("high_risk_pct"),
        )
        return summary.first().asDict()

    distances, ks_stats = run_concurrently(
        spark,
        summarise_distances,
        lambda: ks_statistics(real_df, synthetic_df, columns),
    )
    metrics = distances | {
        f"ks_{name}": statistic for name, statistic in ks_stats.items()
    }
    mean_ks = total(col(f"ks_{name}") for name in columns) / len(columns)
    privacy_score = clip(
        20 * col("avg_nn_distance") + 0.8 * (100 - col("high_risk_pct")), None, 100.0
    )
    report = create_small_dataframe(
        spark, [metrics.values()], ", ".join(f"`{name}` double" for name in metrics)
    ).withColumns(
        {
            "fidelity_score": 100 * (1 - mean_ks),
            "privacy_score": privacy_score,
            "status": when(privacy_score > PASSING_PRIVACY_SCORE, "PASS").otherwise(
                "REVIEW"
            ),
        }
    )
    files.write_json(
        spark,
        f"{output_folder(spark, output_dir)}/privacy_report.json",
        report.first().asDict(),
    )
    return report
