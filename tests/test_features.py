"""Test feature table edge cases that the sample data doesn't cover."""

from carelake.ml.features import (
    claim_fraud_features,
    stay_features,
    with_category_index,
)
from carelake.settings import AS_OF
from carelake.sources.workspace import create_small_dataframe
from tests.support import assert_same_rows, write_tables


def test_stay_features_use_latest_lab_value_and_count_distinct_prescriptions(
    spark, tmp_path
):
    lab_results = [
        ("BUN", "pending", 9.0),
        ("BUN", "2024-01-02T08:00:00", 1.0),
        ("BUN", "2024-01-02 09:00:00", 2.0),
        ("BUN", "2024-01-02T09:00:00", 3.0),
        ("BUN", "2024-01-03T09:00:00", float("nan")),
        ("WBC", None, 4.0),
    ]
    columns = ("test_name", "collection_datetime", "result_numeric")
    data_dir = write_tables(
        tmp_path,
        admissions=[{"admission_id": "A1"}, {"admission_id": "A2"}],
        patients=[],
        diagnoses=[],
        lab_results=[
            {"admission_id": "A1", **dict(zip(columns, result))}
            for result in lab_results
        ],
        prescriptions=[
            {"admission_id": "A1", "prescription_id": rx_id}
            for rx_id in ("R1", "R1", "R2")
        ],
    )
    features_df = stay_features(spark, data_dir, AS_OF).select(
        "admission_id", "lab_bun", "lab_wbc", "prescription_count"
    )
    assert_same_rows(features_df, [("A1", 3.0, 4.0, 2), ("A2", None, None, 0)])


def test_category_index_uses_code_point_order_with_nulls_last(spark):
    sorted_plans = ["", "Medicaid", "Medicare", "None", "hmo", "é", None]
    indexed_df = with_category_index(
        create_small_dataframe(spark, zip(sorted_plans[::-1] * 2), "plan string"),
        "plan",
        "code",
    )
    assert dict(indexed_df.collect()) == {
        plan: code for code, plan in enumerate(sorted_plans)
    }


def test_just_under_threshold_includes_both_bounds_and_refunds(spark, tmp_path):
    expected = {
        949.99: False,
        950.0: True,
        999.0: True,
        999.5: False,
        4900.0: True,
        -20.0: True,
        0.0: False,
    }
    claims = [{"claim_id": str(amount), "claim_amount": amount} for amount in expected]
    feature_rows = claim_fraud_features(
        spark, write_tables(tmp_path, insurance_claims=claims)
    ).collect()
    assert {
        float(row.claim_id): row.just_under_threshold for row in feature_rows
    } == expected
