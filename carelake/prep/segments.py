"""Patient segmentation using k-means, with k selected by silhouette score."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, struct

from carelake.functions.numeric import is_true, zero_if_null
from carelake.functions.stays import length_of_stay_days
from carelake.functions.temporal import text_date, years_since
from carelake.operators.joins import join_summaries
from carelake.operators.layout import repartition_deterministically
from carelake.prep.imputation import impute
from carelake.prep.labs import lab_profiles
from carelake.prep.scaling import standardise
from carelake.session import map_concurrently
from carelake.settings import AS_OF, SEED
from carelake.sources import files
from carelake.sources.tables import read_table, store, write_table
from carelake.sources.workspace import output_folder, materialise

SEGMENT_TESTS = ("HbA1c", "Creatinine", "BUN", "WBC", "Hemoglobin")


@dataclass(frozen=True)
class Clustering:
    k: int
    inertia: float
    silhouette: float
    model: KMeansModel


def segment_features(
    patients: DataFrame, admissions: DataFrame, labs: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per patient with age, gender, admission history and mean lab values. Nulls are not imputed."""
    demographics = patients.select(
        "patient_id",
        years_since(text_date("dob"), as_of).alias("age"),
        is_true(col("gender") == "M").cast("int").alias("is_male"),
    )
    admission_stats = admissions.groupBy("patient_id").agg(
        count("*").alias("n_admissions"),
        avg(zero_if_null(length_of_stay_days())).alias("avg_los"),
        zero_if_null(F.sum("icu_hours")).alias("icu_hours"),
        F.max(is_true("readmission_within_30d").cast("int")).alias("ever_readmitted"),
    )
    return join_summaries(
        demographics, [admission_stats, lab_profiles(labs, SEGMENT_TESTS)], "patient_id"
    )


def fit_kmeans_candidates(
    vectors: DataFrame, max_k: int, seed: int
) -> list[Clustering]:
    """Fit k-means on ``features`` concurrently for k from 2 to ``max_k``, discarding models with empty clusters."""
    k_values = range(2, vectors.select("features").distinct().limit(max_k).count() + 1)

    def fit(k: int) -> Clustering | None:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        if min(model.summary.clusterSizes) == 0:
            return None
        silhouette = ClusteringEvaluator().evaluate(model.transform(vectors))
        return Clustering(k, model.summary.trainingCost, silhouette, model)

    return list(filter(None, map_concurrently(vectors.sparkSession, fit, k_values)))


def patient_segmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    max_segments: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Cluster patients by demographics, admissions and labs, using the k with the highest silhouette score.

    Writes ``segment_assignments``, each segment's mean features as ``segment_profiles``, and the inertia and
    silhouette of each candidate k as ``segment_counts.json``. If all patients are identical, they form one segment.
    """
    folder = output_folder(spark, output_dir)
    tables = (
        read_table(spark, data_dir, table)
        for table in ("patients", "admissions", "lab_results")
    )
    features = materialise(segment_features(*tables, as_of))
    feature_cols = features.columns[1:]
    scaled = standardise(
        impute(features.withColumn("raw", struct(*feature_cols)), feature_cols),
        feature_cols,
    )
    vectors = scaled.select(
        "patient_id", "raw.*", array_to_vector(array(*feature_cols)).alias("features")
    )

    training = repartition_deterministically(
        vectors.select("patient_id", "features"), "patient_id", features.count()
    )
    candidates = fit_kmeans_candidates(training, max_segments, seed)
    best = max(candidates, key=lambda clustering: clustering.silhouette, default=None)
    assignments = (
        best.model.transform(vectors)
        if best
        else vectors.withColumn("prediction", lit(0))
    )
    assignments = assignments.withColumns(
        {"best_k": lit(best.k if best else 1), "cluster": col("prediction")}
    )
    saved_assignments = store(
        assignments.drop("features", "prediction"), f"{folder}/segment_assignments"
    )

    means = [avg(name).alias(name) for name in feature_cols]
    profiles = saved_assignments.groupBy("cluster").agg(
        count("*").alias("patients"), *means
    )
    write_table(profiles, f"{folder}/segment_profiles", "csv")
    report = [
        {"k": result.k, "inertia": result.inertia, "silhouette": result.silhouette}
        for result in candidates
    ]
    files.write_json(spark, f"{folder}/segment_counts.json", report)
    return saved_assignments.select(
        "patient_id", "age", "n_admissions", "best_k", "cluster"
    )
