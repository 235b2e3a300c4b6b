"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from carelake.analytics.readmissions import readmission_by_hospital
from carelake.analytics.views import hospital_scorecard
from carelake.analytics.watchlists import icu_active_alerts
from carelake.governance.access import role_based_extracts
from carelake.notes.coding import with_suggestions
from carelake.notes.entities import with_entities
from carelake.notes.risks import with_risk_factors
from carelake.notes.sections import sections
from carelake.notes.vocabulary import read_vocabulary
from carelake.prep.imputation import vitals_forward_fill
from carelake.prep.scaling import lab_capping_and_scaling
from carelake.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single|Round)", plan))


def test_date_filter_on_string_column_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_data, plan_of
):
    plan = plan_of(readmission_by_hospital(spark, small_data), "formatted")
    assert (
        "GreaterThanOrEqual(admit_date,2022-12-31)" in plan
        and "actual_cost" not in plan
    )


def test_date_filter_is_pushed_down_below_deduplication(spark, small_data, plan_of):
    assert "GreaterThanOrEqual(arrival_datetime," in plan_of(
        hospital_scorecard(spark, small_data), "formatted"
    )


def test_payload_is_parsed_once_across_multiple_filters(spark, small_data, plan_of):
    assert plan_of(icu_active_alerts(spark, small_data)).count("from_json") == 1


def test_role_extracts_share_one_scan_and_hash_each_name_once(
    spark, small_data, plan_of
):
    plan = plan_of(role_based_extracts(spark, small_data))
    assert (plan.count("FileScan"), plan.count("sha2(")) == (1, 4)


def test_forward_fill_parses_messages_once(spark, small_data, plan_of):
    filled_df = vitals_forward_fill(spark, small_data)
    filled_df.collect()
    assert plan_of(filled_df).count("from_json") == 1


def test_per_test_statistics_are_joined_without_shuffling_lab_results(
    spark, small_data, plan_of
):
    assert count_shuffles(plan_of(lab_capping_and_scaling(spark, small_data))) == 0


@pytest.mark.parametrize(
    ("step", "searches", "expected_shuffles"),
    [
        (with_entities, 2, 1),
        (with_suggestions, 1, 1),
        (with_risk_factors, 2, 1),
        (sections, 1, 0),
    ],
)
def test_note_steps_evaluate_each_regex_once_and_shuffle_at_most_once(
    spark, small_data, plan_of, step, searches, expected_shuffles
):
    notes_df = read_table(spark, small_data, "clinical_notes").select(
        "note_id", "clinical_text"
    )
    plan = plan_of(step(notes_df, read_vocabulary(spark, small_data)))
    assert (plan.count("regexp_extract_all"), count_shuffles(plan)) == (
        searches,
        expected_shuffles,
    )
