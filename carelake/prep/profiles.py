"""Exploratory data profiling: missing values, value distributions and lab test correlations."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    posexplode,
    regr_count,
    struct,
    try_divide,
)

from carelake.functions.numeric import clip, zero_if_null, percent
from carelake.functions.stays import length_of_stay_days
from carelake.functions.temporal import days_since, text_date
from carelake.operators.joins import align_summaries, union_all
from carelake.operators.moments import correlation
from carelake.operators.quantiles import unpivot_columns, value_counts
from carelake.operators.reporting import percent_of_total
from carelake.prep.labs import column_for, lab_profiles
from carelake.settings import AS_OF
from carelake.sources.tables import read_table
from carelake.sources.workspace import create_small_dataframe

PROFILED_TABLES = ("patients", "admissions", "lab_results")

KEY_TESTS = (
    "HbA1c",
    "Creatinine",
    "BUN",
    "Sodium",
    "Potassium",
    "Hemoglobin",
    "WBC",
    "BNP",
    "Troponin I",
    "Glucose",
)

MAX_HISTOGRAM_STAY_DAYS = 30


def missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that has nulls, using a single scan."""

    def build_null_stats(name: str, data_type: str) -> Column:
        null_count = count("*") - count(name)
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            null_count.alias("missing_n"),
            percent(null_count, count("*")).alias("missing_pct"),
        )

    null_stats = df.agg(
        array(*(build_null_stats(*column) for column in df.dtypes)).alias("columns")
    )
    return null_stats.select(inline("columns")).filter(col("missing_n") > 0)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each non-null value (``bucket``) of each column (``measure``)."""
    values = unpivot_columns(df, columns, as_type="string").dropna()
    return value_counts(values, ["column_name"]).toDF("measure", "bucket", "row_count")


def histograms(df: DataFrame, measures: Mapping[str, Column], bins: int) -> DataFrame:
    """Return the ``row_count`` per non-empty ``bucket``, using equal-width bins from each measure's min to max."""
    values = unpivot_columns(df.withColumns(dict(measures)), list(measures)).dropna()
    # Small enough to broadcast: one row per measure.
    ranges = broadcast(
        values.groupBy("column_name").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    bin_position = try_divide(
        bins * (col("value") - col("low")), col("high") - col("low")
    )
    bucket = least(floor(zero_if_null(bin_position)), lit(bins - 1))
    counts = (
        values.join(ranges, "column_name")
        .groupBy("column_name", bucket.alias("bucket"))
        .count()
    )
    return counts.withColumn("bucket", col("bucket").cast("string")).toDF(
        "measure", "bucket", "row_count"
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Report null counts per column of the raw tables. Empty or unparseable strings don't count as missing."""
    return union_all(
        missing_values(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in tables
    )


def population_distributions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, bins: int = 30
) -> DataFrame:
    """Compute age and length-of-stay histograms, and counts by gender, insurance plan and admission type."""
    patients = read_table(spark, data_dir, "patients")
    admissions = read_table(spark, data_dir, "admissions")
    counts = union_all(
        [
            category_counts(patients, ["gender", "insurance_plan_type"]),
            category_counts(admissions, ["admission_type"]),
            histograms(patients, {"age": days_since(text_date("dob"), as_of)}, bins),
            histograms(
                admissions,
                {
                    "length_of_stay": clip(
                        length_of_stay_days(), 0, MAX_HISTOGRAM_STAY_DAYS
                    )
                },
                bins,
            ),
        ]
    )
    return counts.withColumn("share_pct", percent_of_total("row_count", "measure"))


def lab_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    tests: Sequence[str] = KEY_TESTS,
    min_tests: int = 3
) -> DataFrame:
    """Compute the correlation of per-patient means for each pair of tests, over patients who have both."""
    pairs = list(combinations(sorted(tests), 2))
    pair_values = array(*(array(*map(column_for, pair)) for pair in pairs))
    means = lab_profiles(
        read_table(spark, data_dir, "lab_results"), tests, min_tests=min_tests
    )
    # Explode the pairs to keep the aggregation narrow; a single row with hundreds of aggregates fails to compile.
    correlations = (
        means.select(posexplode(pair_values).alias("cell", "both"))
        .select("cell", col("both")[0].alias("x"), col("both")[1].alias("y"))
        .groupBy("cell")
        .agg(
            regr_count("x", "y").alias("patients"),
            correlation("x", "y").alias("correlation"),
        )
    )
    pair_names = create_small_dataframe(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "cell int, test_a string, test_b string",
    )
    return (
        align_summaries([pair_names, correlations], "cell")
        .drop("cell")
        .fillna(0, ["patients"])
    )
