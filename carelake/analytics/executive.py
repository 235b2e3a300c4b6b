"""Executive dashboard: KPIs for a reporting period, their targets and prioritised findings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    concat_ws,
    format_string,
    greatest,
    grouping,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from carelake.analytics.emergency import read_visits
from carelake.analytics.experience import read_feedback
from carelake.analytics.staffing import read_shifts
from carelake.functions import money, stays
from carelake.functions.beds import cleaning_minutes, occupancy_pct
from carelake.functions.money import sum_amounts
from carelake.functions.numeric import (
    any_of,
    case_when,
    percent,
    percent_of_non_null,
    percent_of_rows,
    recode,
)
from carelake.functions.temporal import in_period, year_start
from carelake.operators.joins import align_summaries
from carelake.settings import AS_OF
from carelake.sources.tables import has_table, read_table
from carelake.sources.workspace import (
    output_folder,
    create_small_dataframe,
    materialise,
)

NETWORK = "All hospitals"


@dataclass(frozen=True)
class DashboardScope:
    """Date range and optional hospital filter for a dashboard page."""

    first_day: date
    last_day: date
    hospital_id: str | None = None

    def covers(self, date_col: str) -> Column:
        return in_period(date_col, self.first_day, self.last_day)

    def summarise(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Aggregate metrics per hospital in one pass, with a network rollup unless a hospital filter is set."""
        if self.hospital_id is not None:
            grouped = df.filter(col("hospital_id") == self.hospital_id).groupBy(
                "hospital_id"
            )
            scope = col("hospital_id")
        else:
            grouped = df.rollup("hospital_id")
            scope = when(grouping("hospital_id") == 1, NETWORK).otherwise(
                col("hospital_id")
            )
        summary = grouped.agg(
            scope.alias("scope"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        return summary.drop("hospital_id").filter(col("scope").isNotNull())


@dataclass(frozen=True)
class KpiTarget:
    """Inclusive target range for a KPI. Targets with an area and priority produce a finding when missed."""

    figure: str
    low: float | None = None
    high: float | None = None
    area: str | None = None
    priority: str | None = None

    def is_missed(self) -> Column:
        value = col(self.figure)
        bound_checks = [(self.low, value < self.low), (self.high, value > self.high)]
        return any_of(
            is_breached for bound, is_breached in bound_checks if bound is not None
        )


# The network's operating targets.
KPI_TARGETS = (
    KpiTarget(
        "readmission_pct",
        high=stays.READMISSION_BENCHMARK_PCT,
        area="Clinical quality",
        priority="High",
    ),
    KpiTarget("claim_approval_pct", low=88, area="Revenue cycle", priority="High"),
    KpiTarget("door_to_doc_minutes", high=30, area="Emergency flow", priority="High"),
    KpiTarget("occupancy_pct", low=80, high=90, area="Capacity", priority="Watch"),
    KpiTarget("avg_rating", low=8, area="Patient experience", priority="Watch"),
    KpiTarget("mortality_pct", high=2.3),
    KpiTarget("collection_pct", low=95),
    KpiTarget("days_in_ar", high=50),
    KpiTarget("bad_debt_pct", high=3),
    KpiTarget("full_denial_pct", high=5),
    KpiTarget("clean_claim_pct", low=90),
    KpiTarget("inpatient_margin_pct", low=5),
    KpiTarget("bed_turnover_minutes", high=60),
    KpiTarget("lwbs_pct", high=2),
    KpiTarget("ed_return_pct", high=3),
    KpiTarget("staff_utilization_pct", low=85, high=95),
)

# Issue template and recommended action for each area of the executive brief.
RECOMMENDATIONS = {
    "Clinical quality": (
        "Too many patients come back: %.1f%% of stays are followed by a readmission within 30 days.",
        "Check discharge plans for the billing groups with most returns, and call high-risk patients within two days.",
    ),
    "Revenue cycle": (
        "Insurers approve only %.1f%% of the claims submitted.",
        "Work through the costliest denial codes, and verify cover and coding before a claim goes out.",
    ),
    "Emergency flow": (
        "Emergency patients wait too long for a doctor, %.0f minutes on average.",
        "Move shifts to the peak arrival hours, and open a fast track for minor cases.",
    ),
    "Capacity": (
        "Bed occupancy of %.1f%% lies outside the range that is both safe and economical.",
        "Match staffed beds to each ward's demand, and spread elective admissions over the week.",
    ),
    "Patient experience": (
        "Patients rate their care too low, %.1f out of 10 on average.",
        "Read the comments on the lowest-rated forms, and give each recurring complaint an owner.",
    ),
    "Network health": (
        "No rule is broken in this period.",
        "Keep the present course, and review the figures monthly.",
    ),
}


def _compute_inpatient_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame:
    margin = col("insurance_approved_cost") - col("actual_cost")
    revenue_with_known_cost = when(margin.isNotNull(), col("insurance_approved_cost"))
    return scope.summarise(
        read_table(spark, data_dir, "admissions").filter(
            stays.admitted_in_period(scope.first_day, scope.last_day)
        ),
        readmission_pct=percent_of_non_null("readmission_within_30d"),
        avg_los=avg(stays.length_of_stay_days()),
        mortality_pct=percent_of_rows(stays.died()),
        inpatient_margin_pct=percent(F.sum(margin), F.sum(revenue_with_known_cost)),
    )


def _compute_revenue_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame:
    gross = sum_amounts("gross_amount")
    net = gross - sum_amounts("insurance_adjustment")
    days_in_period = (scope.last_day - scope.first_day).days + 1
    return scope.summarise(
        read_table(spark, data_dir, "billing").filter(scope.covers("service_date")),
        net_revenue=net,
        collection_pct=percent(money.collected(), greatest(net, lit(1))),
        bad_debt=money.bad_debt(),
        bad_debt_pct=percent(money.bad_debt(), gross),
        days_in_ar=try_divide(days_in_period * sum_amounts("amount_due"), gross),
    )


def _compute_claim_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame:
    is_approved = col("claim_status").isin(*money.APPROVED_CLAIM_STATUSES)
    return scope.summarise(
        read_table(spark, data_dir, "insurance_claims").filter(
            scope.covers("submission_date")
        ),
        claim_approval_pct=percent_of_rows(is_approved),
        denial_pct=percent_of_rows(
            col("claim_status").isin(*money.DENIED_OR_PARTIAL_CLAIM_STATUSES)
        ),
        full_denial_pct=percent_of_rows(money.is_claim_denied()),
        clean_claim_pct=percent_of_rows(
            is_approved & ~col("appeal_flag").eqNullSafe(True)
        ),
    )


def _compute_emergency_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame:
    visits = read_visits(
        spark,
        data_dir,
        "hospital_id",
        "door_to_doc_minutes",
        "return_within_72h",
        "disposition",
    )
    return scope.summarise(
        visits.filter(scope.covers("arrival_datetime")),
        door_to_doc_minutes=avg("door_to_doc_minutes"),
        ed_return_pct=percent_of_non_null("return_within_72h"),
        lwbs_pct=percent_of_rows(col("disposition") == "LWBS"),
    )


def _compute_bed_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame:
    """Compute bed KPIs. Bed records are a current snapshot, so the date range does not apply."""
    beds = read_table(spark, data_dir, "bed_utilization")
    return scope.summarise(
        beds,
        occupancy_pct=occupancy_pct(),
        bed_turnover_minutes=avg(cleaning_minutes()),
    )


def _compute_experience_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame | None:
    if not has_table(spark, data_dir, "patient_feedback"):
        return None
    feedback = read_feedback(spark, data_dir).filter(scope.covers("survey_date"))
    return scope.summarise(feedback, avg_rating=avg("overall_rating"))


def _compute_staffing_kpis(
    spark: SparkSession, data_dir: str, scope: DashboardScope
) -> DataFrame | None:
    if not has_table(spark, data_dir, "staff_schedule"):
        return None
    shifts = read_shifts(spark, data_dir).filter(scope.covers("shift_date"))
    return scope.summarise(
        shifts,
        staff_utilization_pct=percent(F.sum("actual_hours"), F.sum("scheduled_hours")),
    )


def _figures(
    spark: SparkSession,
    data_dir: str,
    scope: DashboardScope,
    kpi_fns: Sequence[Callable],
) -> DataFrame:
    default_scope = create_small_dataframe(
        spark, [(scope.hospital_id or NETWORK,)], "scope string"
    )
    summaries = (kpi_fn(spark, data_dir, scope) for kpi_fn in kpi_fns)
    return align_summaries(
        [default_scope, *(summary for summary in summaries if summary is not None)],
        "scope",
    )


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = year_start(AS_OF),
    last_day: date = AS_OF,
    hospital_id: str | None = None,
) -> DataFrame:
    """Return a period's headline KPIs for each hospital and the network, or only for ``hospital_id`` if given."""
    kpi_fns = [
        _compute_bed_kpis,
        _compute_inpatient_kpis,
        _compute_emergency_kpis,
        _compute_claim_kpis,
        _compute_revenue_kpis,
    ]
    revenue_cols = ["net_revenue", "collection_pct", "bad_debt"]
    return (
        _figures(
            spark, data_dir, DashboardScope(first_day, last_day, hospital_id), kpi_fns
        )
        .fillna(0, revenue_cols)
        .select(
            "scope",
            "occupancy_pct",
            "readmission_pct",
            "ed_return_pct",
            "avg_los",
            "door_to_doc_minutes",
            "claim_approval_pct",
            "denial_pct",
            *revenue_cols,
        )
    )


def _build_findings(kpis: DataFrame) -> DataFrame:
    """Return each scope's missed headline targets with a 1-based ``position``, or one "Stable" row if it has none."""

    def build_finding(area: str, priority: str, value: Column) -> Column:
        return struct(
            lit(area).alias("area"),
            lit(priority).alias("priority"),
            value.alias("metric_value"),
        )

    targets = [
        target
        for target in KPI_TARGETS
        if target.area and target.figure in kpis.columns
    ]
    missed = array_compact(
        array(
            *(
                when(t.is_missed(), build_finding(t.area, t.priority, col(t.figure)))
                for t in targets
            )
        )
    )
    stable = array(build_finding("Network health", "Stable", lit(None).cast("double")))
    exploded = kpis.select(
        "scope", posexplode(when(size(missed) > 0, missed).otherwise(stable))
    )
    return exploded.select(
        "scope",
        "col.area",
        (col("pos") + 1).alias("position"),
        "col.priority",
        "col.metric_value",
    )


def executive_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = year_start(AS_OF),
    last_day: date = AS_OF,
    hospital_id: str | None = None,
) -> DataFrame:
    """Return each hospital's missed operating targets with their priorities, or one "Stable" row if it has none."""
    kpi_fns = [
        _compute_bed_kpis,
        _compute_inpatient_kpis,
        _compute_emergency_kpis,
        _compute_claim_kpis,
    ]
    findings = _build_findings(
        _figures(
            spark, data_dir, DashboardScope(first_day, last_day, hospital_id), kpi_fns
        )
    )
    return (
        findings.filter(col("scope") != NETWORK)
        .withColumnRenamed("scope", "hospital_id")
        .drop("position")
    )


def executive_action_brief(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date = year_start(AS_OF),
    last_day: date = AS_OF,
    hospital_id: str | None = None,
) -> DataFrame:
    """Return prioritised findings and recommended actions for the network and each hospital, including patient ratings.

    Also writes the briefs as text to ``executive_briefs``, partitioned by scope.
    """
    kpi_fns = [
        _compute_bed_kpis,
        _compute_inpatient_kpis,
        _compute_emergency_kpis,
        _compute_claim_kpis,
        _compute_experience_kpis,
    ]
    findings = _build_findings(
        _figures(
            spark, data_dir, DashboardScope(first_day, last_day, hospital_id), kpi_fns
        )
    )
    issue = recode(
        "area",
        {
            area: format_string(text, "metric_value")
            for area, (text, _) in RECOMMENDATIONS.items()
        },
    )
    action = recode("area", {area: text for area, (_, text) in RECOMMENDATIONS.items()})
    brief = materialise(findings.withColumns({"issue": issue, "action": action}))

    entry = format_string(
        "%d. [%s] %s\n   %s\n   %s", "position", "priority", "area", "issue", "action"
    )
    heading = format_string(
        f"Executive brief for %s, {first_day} to {last_day}", "scope"
    )
    texts = brief.groupBy("scope").agg(
        concat_ws("\n\n", heading, sort_array(collect_list(entry))).alias("text")
    )
    texts.write.partitionBy("scope").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).text(f"{output_folder(spark, output_dir)}/executive_briefs")
    return brief


def kpi_target_review(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = year_start(AS_OF),
    last_day: date = AS_OF,
    hospital_id: str | None = None,
) -> DataFrame:
    """Evaluate each KPI target as "Met", "Missed" or "No data", per hospital and for the network."""
    kpi_fns = [
        _compute_bed_kpis,
        _compute_inpatient_kpis,
        _compute_emergency_kpis,
        _compute_claim_kpis,
        _compute_revenue_kpis,
        _compute_experience_kpis,
        _compute_staffing_kpis,
    ]
    kpis = _figures(
        spark, data_dir, DashboardScope(first_day, last_day, hospital_id), kpi_fns
    )
    missing_cols = [
        target.figure for target in KPI_TARGETS if target.figure not in kpis.columns
    ]
    kpis = kpis.select(
        "*", *(lit(None).cast("double").alias(name) for name in missing_cols)
    )
    status_structs = [
        struct(
            lit(target.figure).alias("kpi"),
            col(target.figure).alias("value"),
            lit(target.low).cast("double").alias("target_low"),
            lit(target.high).cast("double").alias("target_high"),
            case_when(
                [(target.is_missed(), "Missed"), (~target.is_missed(), "Met")],
                "No data",
            ).alias("status"),
        )
        for target in KPI_TARGETS
    ]
    return kpis.select("scope", inline(array(*status_structs)))
