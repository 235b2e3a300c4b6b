"""Hospital cost, length of stay (LOS) and readmission benchmarks by diagnosis-related group (DRG)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, try_divide, when

from carelake.analytics.executive import NETWORK
from carelake.functions import stays
from carelake.functions.money import sum_amounts
from carelake.functions.numeric import percent_of_non_null, recode
from carelake.sources.tables import read_table

# National 30-day readmission rates in percent, by DRG code.
NATIONAL_READMISSION_PCT = {
    "190": 17.8,
    "194": 16.1,
    "291": 20.0,
    "470": 4.7,
    "871": 18.5,
}


def drg_benchmark_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost per discharge and LOS with network averages, and readmissions with national rates, by DRG.

    An index above 1 is worse than the benchmark. Stays that ended in death are excluded from the readmission rate.
    """
    discharged = read_table(spark, data_dir, "admissions").filter(
        col("drg_code").isNotNull() & stays.was_discharged()
    )
    metrics = discharged.groupingSets(
        [["drg_code", "hospital_id"], ["drg_code"]], "drg_code", "hospital_id"
    ).agg(
        (grouping("hospital_id") == 1).alias("is_network"),
        count("*").alias("discharges"),
        (sum_amounts("actual_cost") / count("*")).alias("cost_per_discharge"),
        avg(stays.length_of_stay_days()).alias("avg_los"),
        percent_of_non_null(when(~stays.died(), col("readmission_within_30d"))).alias(
            "readmission_pct"
        ),
    )

    def ratio_to_network(name: str) -> Column:
        return try_divide(
            name,
            F.max(when(col("is_network"), col(name))).over(
                Window.partitionBy("drg_code")
            ),
        )

    national_rate = recode("drg_code", NATIONAL_READMISSION_PCT)
    return metrics.select(
        when(col("is_network"), NETWORK).otherwise(col("hospital_id")).alias("scope"),
        "drg_code",
        "discharges",
        "cost_per_discharge",
        ratio_to_network("cost_per_discharge").alias("cost_index"),
        "avg_los",
        ratio_to_network("avg_los").alias("los_index"),
        "readmission_pct",
        national_rate.alias("national_pct"),
        (col("readmission_pct") / national_rate).alias("readmission_index"),
    ).dropna(subset="scope")
