import hashlib
import hmac
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, timestamp_seconds

from carelake.functions import numeric, privacy, temporal
from carelake.functions.draws import standard_normal, uniform
from carelake.functions.payloads import with_payload_fields
from carelake.sources.workspace import create_small_dataframe


def evaluate(spark, expression, data_type, values):
    """Evaluate the expression with ``values`` as column ``x`` and return the results in input order."""
    return [
        result
        for (result,) in create_small_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_text_date_parses_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "unknown",
        "31/12/2020",
        "2021-02-30",
        "2021",
        "2021-1-5",
        " 2021-01-05",
        "2021-01-05\n",
    ]
    parsed = evaluate(
        spark, temporal.text_date("x"), "string", ["2020-02-29", *invalid]
    )
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid)


def test_text_time_accepts_space_separator_and_fractional_seconds_but_not_timezone(
    spark,
):
    valid = ["2024-03-01T10:20:30", "2024-03-01 10:20:30.25"]
    invalid = [
        "2024-03-01T24:00:00",
        "2024-02-30T00:00:00",
        "2024-03-01T10:20",
        "2024-03-01T10:20:30+02:00",
        "now",
    ]
    parsed = evaluate(
        spark, temporal.text_time("x").cast("string"), "string", valid + invalid
    )
    assert parsed == ["2024-03-01 10:20:30", "2024-03-01 10:20:30.25"] + [None] * len(
        invalid
    )


def test_days_are_floored_and_minutes_are_truncated(spark):
    start = timestamp_seconds(lit(0))
    durations = array(
        temporal.whole_days_between(start, timestamp_seconds("x")),
        temporal.whole_minutes_between(start, timestamp_seconds("x")),
    )
    assert evaluate(spark, durations, "int", [86_399, 86_400, -1, -61]) == [
        [0, 1439],
        [1, 1440],
        [-1, 0],
        [-1, -1],
    ]


def test_completed_years_increments_on_birthday(spark):
    birth_dates = [
        date(2000, 6, 15),
        date(2000, 6, 16),
        date(2000, 2, 29),
        date(2024, 6, 16),
        None,
    ]
    assert evaluate(
        spark, temporal.completed_years("x", date(2024, 6, 15)), "date", birth_dates
    ) == [24, 23, 24, -1, None]


def test_period_includes_entire_end_date(spark):
    start, end = date(2024, 1, 1), date(2024, 1, 31)
    timestamps = [
        "2023-12-31T23:59:59",
        "2024-01-01 00:00:00",
        "2024-01-31T23:59:59.9",
        "2024-02-01 00:00:00",
    ]
    predicates = array(
        temporal.text_in_period("x", start, end),
        temporal.in_period(temporal.text_time("x"), start, end),
    )
    assert evaluate(spark, predicates, "string", timestamps) == [
        [False] * 2,
        [True] * 2,
        [True] * 2,
        [False] * 2,
    ]


def test_years_before_clamps_leap_day_to_february_28():
    assert temporal.years_before(date(2024, 2, 29), 1) == date(2023, 2, 28)


def test_weeks_start_on_monday(spark):
    sunday_and_monday = [datetime(2024, 1, 7, 12), datetime(2024, 1, 8, 12)]
    assert evaluate(
        spark, temporal.week_start("x"), "timestamp", sunday_and_monday
    ) == [date(2024, 1, 1), date(2024, 1, 8)]


def test_nan_and_infinity_become_null(spark):
    assert evaluate(
        spark,
        numeric.finite_or_null("x"),
        "double",
        [-1.5, math.nan, math.inf, -math.inf],
    ) == [-1.5, None, None, None]


def test_clip_preserves_null(spark):
    assert evaluate(spark, numeric.clip("x", 0, 10), "int", [-1, 5, 11, None]) == [
        0,
        5,
        10,
        None,
    ]


def test_inclusive_and_exclusive_buckets_differ_at_upper_bounds(spark):
    upper_bounds = {"low": 10, "middle": 20}
    buckets = array(
        numeric.bucket_inclusive("x", upper_bounds, "high"),
        numeric.bucket_exclusive("x", upper_bounds, "high"),
    )
    assert evaluate(spark, buckets, "int", [-5, 10, 20, 21, None]) == [
        ["low", "low"],
        ["low", "middle"],
        ["middle", "high"],
        ["high", "high"],
        [None, None],
    ]


def test_payload_type_mismatches_and_malformed_json_yield_nulls(spark):
    all_null = (None, None, None, None)
    # The malformed payloads are synthetic test data.
    expected = {
        '{"n": 1, "s": "a\\"é", "d": 2, "b": true, "extra": [1, {"n": 9}]}': (
            1,
            'a"é',
            2.0,
            True,
        ),
        ' {"n": "lead off", "s": 5, "d": "1.5", "b": "true"}\n': all_null,
        '{"n": [1], "s": {"s": "a"}, "d": 1e999, "b": false}': (
            None,
            None,
            None,
            False,
        ),
        '{"n": 1.5, "s": "", "d": "NaN", "b": null}': (None, "", None, None),
        '{"n": 99999999999, "d": 0.5}': (None, None, 0.5, None),
        '{"n": 200, "s": "P"},"x":1': all_null,
        '{"n": 200},"whole":true} junk': all_null,
        '{"n": 200},{"_seal": 0}] junk': all_null,
        '{"n": 200},{"n": 1}': all_null,
        '{"n": 200, "extra": [1': all_null,
        '{"n": 1, "s": "cut': all_null,
        '{"n": 1, "s": "a"': all_null,
        '{"n": 1, "s": "a",': all_null,
        '{"n": 1, "s":': all_null,
        '{"n": 1, "extra": {"x": 1}': all_null,
        '{"n": "x", "d": 1, "extra": [1, 2': all_null,
        '{"n": 1} trailing': all_null,
        '{"n": 1}{"n": 2}': all_null,
        '{"n": 1}}': all_null,
        "{'n': 1}": all_null,
        '[{"n": 1}]': all_null,
        "7": all_null,
        "null": all_null,
        "": all_null,
        None: all_null,
    }
    messages_df = create_small_dataframe(
        spark,
        [(payload, payload) for payload in expected],
        "sent string, payload string",
    )
    parsed_df = with_payload_fields(
        messages_df,
        "payload",
        {"n": "int", "s": "string", "d": "double", "b": "boolean"},
    )
    assert {
        payload: tuple(fields) for payload, *fields in parsed_df.collect()
    } == expected


# These are dummy keys for testing only.
@pytest.mark.parametrize("key", [b"short", b"k" * 64, b"longer than a block " * 5])
def test_pseudonyms_match_stdlib_hmac(spark, key):
    names = ["Ada", "ada", " Ada", "Zoë 通"]
    expected = [
        hmac.new(key, name.encode(), hashlib.sha256).hexdigest()[:16] for name in names
    ]
    pseudonym = privacy.pseudonym("x", *map(lit, privacy.hmac_pads(key)))
    assert evaluate(spark, pseudonym, "string", [*names, "", None]) == [
        *expected,
        "",
        None,
    ]


def test_random_samples_match_distribution_and_are_independent_of_partitioning(spark):
    def generate_samples(num_partitions):
        ids_df = spark.range(20_000, numPartitions=num_partitions)
        samples_df = ids_df.select(
            "id",
            uniform("id", seed=1),
            uniform("id", seed=1, stream="b"),
            standard_normal("id", seed=1),
        )
        return np.array(sorted(samples_df.collect()))[:, 1:]

    samples = generate_samples(1)
    assert (samples == generate_samples(5)).all()
    assert samples.mean(axis=0) == pytest.approx([0.5, 0.5, 0], abs=0.03)
    assert samples.std(axis=0) == pytest.approx([12**-0.5, 12**-0.5, 1], abs=0.03)
    assert np.abs(np.corrcoef(samples.T) - np.eye(3)).max() < 0.03
