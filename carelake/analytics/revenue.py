"""Revenue, collections, receivables and claim denial analytics. Null amounts count as 0 and refunds as negative."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from carelake.functions import money, stays
from carelake.functions.money import sum_amounts
from carelake.functions.numeric import bucket_inclusive, percent, percent_of_rows
from carelake.functions.temporal import days_since, in_period, month_start, year_start
from carelake.operators.reporting import (
    lag_in_series,
    percent_change,
    percent_of_total,
    top_rows,
)
from carelake.settings import AS_OF
from carelake.sources.tables import read_table, store
from carelake.sources.workspace import output_folder

# Inclusive upper bound on invoice age, in days, for each aging bucket except the open-ended last one.
AGING_BUCKETS = {
    "0-30 days": 30,
    "31-60 days": 60,
    "61-90 days": 90,
    "91-120 days": 120,
}
OLDEST_AGING_BUCKET = "120+ days"

DAYS_PER_BILLING_MONTH = 30


def revenue_by_service(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute year-to-date revenue, collections and bad debt by hospital and service type."""
    return (
        read_table(spark, data_dir, "billing")
        .filter(in_period("service_date", year_start(as_of)))
        .groupBy("hospital_id", "service_type")
        .agg(
            count("*").alias("invoice_count"),
            sum_amounts("gross_amount").alias("gross_revenue"),
            money.adjustments().alias("total_adjustments"),
            sum_amounts("insurance_paid").alias("insurance_collected"),
            sum_amounts("patient_paid").alias("patient_collected"),
            sum_amounts("amount_due").alias("outstanding_ar"),
            percent(money.collected(), sum_amounts("gross_amount")).alias(
                "collection_rate_pct"
            ),
            count_if("bad_debt_flag").alias("bad_debt_count"),
            money.bad_debt().alias("bad_debt_amount"),
        )
    )


def payer_mix(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Compute revenue share, collection rate and average days outstanding by payment method."""
    payer_metrics = (
        read_table(spark, data_dir, "billing")
        .groupBy("payment_method")
        .agg(
            count("*").alias("invoice_count"),
            sum_amounts("gross_amount").alias("gross_revenue"),
            money.collected().alias("collected"),
            avg(money.days_outstanding(as_of)).alias("avg_days_outstanding"),
        )
    )
    return payer_metrics.select(
        "payment_method",
        "invoice_count",
        "gross_revenue",
        percent_of_total("gross_revenue").alias("revenue_share_pct"),
        (col("gross_revenue") / col("invoice_count")).alias("avg_invoice_amount"),
        percent("collected", "gross_revenue").alias("collection_rate_pct"),
        "avg_days_outstanding",
    )


def drg_profitability(
    spark: SparkSession, data_dir: str, *, min_stays: int = 50, top: int = 25
) -> DataFrame:
    """Return the DRGs with the highest average margin per stay (insurer-approved cost minus actual cost)."""
    margin = col("insurance_approved_cost") - col("actual_cost")
    drg_metrics = (
        read_table(spark, data_dir, "admissions")
        .filter(stays.was_discharged() & (col("actual_cost") > 0))
        .groupBy("drg_code", "drg_description")
        .agg(
            count("*").alias("admissions"),
            avg("actual_cost").alias("avg_actual_cost"),
            avg("insurance_approved_cost").alias("avg_approved_revenue"),
            avg(margin).alias("avg_margin"),
            avg(percent(margin, "insurance_approved_cost")).alias("margin_pct"),
            avg(stays.length_of_stay_days()).alias("avg_los"),
        )
        .filter(col("admissions") >= min_stays)
        .withColumn("cost_per_day", try_divide("avg_actual_cost", "avg_los"))
    )
    return top_rows(drg_metrics, top, "avg_margin", "drg_code", "drg_description")


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize open accounts receivable by aging bucket."""
    is_open = ~col("payment_status").isin(
        *money.SETTLED_INVOICE_STATUSES, "Charity Care"
    ) & (col("amount_due") > 0)
    bucket_order = array_position(
        lit([*AGING_BUCKETS, OLDEST_AGING_BUCKET]), col("ar_bucket")
    ).cast("int")
    return (
        read_table(spark, data_dir, "billing")
        .filter(is_open)
        .withColumn(
            "ar_bucket",
            bucket_inclusive(
                days_since("billing_date", as_of), AGING_BUCKETS, OLDEST_AGING_BUCKET
            ),
        )
        .groupBy("ar_bucket")
        .agg(
            bucket_order.alias("bucket_order"),
            count("*").alias("invoice_count"),
            F.sum("amount_due").alias("total_ar"),
        )
        .withColumn("pct_of_total_ar", percent_of_total("total_ar"))
    )


def revenue_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross and collected revenue, with month-over-month and year-over-year change in gross.

    The 1- and 12-month lags count only months present in the data.
    """
    prior_year_revenue = lag_in_series("gross_revenue", "service_month", periods=12)
    return (
        read_table(spark, data_dir, "billing")
        .groupBy(month_start("service_date").alias("service_month"))
        .agg(
            sum_amounts("gross_amount").alias("gross_revenue"),
            money.collected().alias("collected_revenue"),
        )
        .withColumns(
            {
                "collection_rate_pct": percent("collected_revenue", "gross_revenue"),
                "mom_change": col("gross_revenue")
                - lag_in_series("gross_revenue", "service_month"),
                "yoy_growth_pct": percent_change(prior_year_revenue, "gross_revenue"),
            }
        )
    )


def revenue_cycle_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute monthly net revenue, collections, receivables and bad debt per hospital, and write them to CSV."""
    gross_revenue = sum_amounts("gross_amount")
    outstanding_ar = sum_amounts("amount_due")
    net_revenue = gross_revenue - money.adjustments()
    kpis = (
        read_table(spark, data_dir, "billing")
        .groupBy(month_start("billing_date").alias("bill_month"), "hospital_id")
        .agg(
            count("*").alias("invoice_count"),
            gross_revenue.alias("gross_revenue"),
            money.adjustments().alias("adjustments"),
            net_revenue.alias("net_revenue"),
            money.collected().alias("collected"),
            percent(money.collected(), net_revenue).alias("collection_rate_pct"),
            outstanding_ar.alias("outstanding_ar"),
            try_divide(DAYS_PER_BILLING_MONTH * outstanding_ar, gross_revenue).alias(
                "days_in_ar"
            ),
            money.bad_debt().alias("bad_debt"),
            percent(money.bad_debt(), gross_revenue).alias("bad_debt_rate_pct"),
            avg(money.days_outstanding(as_of)).alias("avg_days_outstanding"),
        )
    )
    return store(kpis, f"{output_folder(spark, output_dir)}/revenue_cycle_kpis", "csv")


def _denial_metrics() -> list[Column]:
    return [
        count("*").alias("total_claims"),
        count_if(money.is_claim_denied()).alias("denied_claims"),
        percent_of_rows(money.is_claim_denied()).alias("denial_rate_pct"),
        sum_amounts("denied_amount").alias("total_denied_amount"),
    ]


def claim_denial_leakage(
    spark: SparkSession, data_dir: str, *, min_claims: int = 10, top: int = 30
) -> DataFrame:
    """Return the insurer and denial code pairs with the highest denied amounts, and the amounts recovered on appeal."""
    is_appeal_approved = col("appeal_flag") & (col("appeal_outcome") == "Approved")
    denial_summary = (
        read_table(spark, data_dir, "insurance_claims")
        .groupBy("insurance_provider", "denial_code")
        .agg(
            *_denial_metrics(),
            sum_amounts("approved_amount", where=is_appeal_approved).alias(
                "recovered_via_appeal"
            ),
        )
        .filter(col("total_claims") >= min_claims)
    )
    return top_rows(
        denial_summary, top, "total_denied_amount", "insurance_provider", "denial_code"
    )


def claim_denial_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim denial rate and total denied amount per insurer."""
    return (
        read_table(spark, data_dir, "insurance_claims")
        .groupBy("insurance_provider")
        .agg(*_denial_metrics())
    )


def claim_denial_reasons(
    spark: SparkSession, data_dir: str, *, top: int = 8
) -> DataFrame:
    """Return the most common denial reasons and their share of all fully or partially denied claims."""
    denials = read_table(spark, data_dir, "insurance_claims").filter(
        col("claim_status").isin(*money.DENIED_OR_PARTIAL_CLAIM_STATUSES)
    )
    reasons = (
        denials.dropna(subset="denial_reason")
        .groupBy("denial_reason")
        .agg(count("*").alias("claims"))
    )
    total_denials = denials.agg(count("*")).scalar()
    return top_rows(
        reasons.withColumn("share_pct", percent("claims", total_denials)),
        top,
        "claims",
        "denial_reason",
    )
