"""Patient experience: ratings and net promoter score from feedback forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if

from carelake.functions.numeric import bucket_inclusive, percent
from carelake.functions.temporal import month_start
from carelake.sources.tables import deduplicate_feed, read_table


def read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated patient feedback responses."""
    response_cols = (
        "hospital_id",
        "survey_date",
        "overall_rating",
        "likelihood_recommend",
        "sentiment_score",
    )
    return deduplicate_feed(
        read_table(spark, data_dir, "patient_feedback"),
        "patient_feedback",
        *response_cols,
    )


def nps_category() -> Column:
    """Map the 0-10 likelihood-to-recommend score to its NPS category."""
    return bucket_inclusive(
        "likelihood_recommend", {"Detractor": 6, "Passive": 8}, "Promoter"
    )


def _experience_metrics() -> list[Column]:
    promoters, passives, detractors = (
        count_if(nps_category() == category)
        for category in ("Promoter", "Passive", "Detractor")
    )
    return [
        count("*").alias("responses"),
        avg("overall_rating").alias("avg_rating"),
        promoters.alias("promoters"),
        passives.alias("passives"),
        detractors.alias("detractors"),
        percent(promoters - detractors, count("*")).alias("nps"),
    ]


def aggregate_monthly_experience(feedback: DataFrame) -> DataFrame:
    """Aggregate ratings and NPS by hospital and month."""
    return feedback.groupBy(
        "hospital_id", month_start("survey_date").alias("survey_month")
    ).agg(*_experience_metrics())


def feedback_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ratings and NPS per hospital."""
    return aggregate_monthly_experience(read_feedback(spark, data_dir))


def feedback_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings, NPS and comment sentiment per hospital. Unanswered forms count as responses."""
    return (
        read_feedback(spark, data_dir)
        .dropna(subset="hospital_id")
        .groupBy("hospital_id")
        .agg(*_experience_metrics(), avg("sentiment_score").alias("avg_sentiment"))
        .select(
            *(
                "hospital_id",
                "responses",
                "avg_rating",
                "avg_sentiment",
                "promoters",
                "passives",
                "detractors",
            ),
            percent("promoters", "responses").alias("promoter_pct"),
            "nps",
        )
    )
