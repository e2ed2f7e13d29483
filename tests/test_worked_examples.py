"""Tests for queries on small trip datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from plumbline.operators.suites import BETWEEN, NOT_NULL, ROW_COUNT
from plumbline.queries import analysis, assertions, expectations
from tests.support import NAN, collect_by_key, rows, trips


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *overrides):
        trips(spark, *overrides).write.parquet(f"{tmp_path}/taxi_trips.parquet")
        return query(spark, str(tmp_path))

    return run_query


def on(day, **overrides):
    return {"tpep_pickup_datetime": datetime(2024, 1, day), **overrides}


def test_failure_segments_break_down_bad_rows_by_vendor(answer):
    high_fare = {"fare_amount": 2000}
    input_trips = [high_fare, {}, {}, {**high_fare, "vendorid": None}]
    by_vendor_df = answer(analysis.failure_segments, *input_trips).filter(
        "dimension = 'vendor_id'"
    )
    assert rows(by_vendor_df.drop("dimension")) == [
        ("fare_amount", "1", 3, 1, 1 / 3, 0.5, 2 / 3),
        ("fare_amount", "null", 1, 1, 1.0, 0.5, 2.0),
    ]


def test_null_rate_shift_picks_earliest_change_point_on_tie(answer):
    rising = [on(1), on(2), on(2, fare_amount=None), on(3, fare_amount=None)]
    falling = [
        on(1, pulocationid=2, fare_amount=None),
        on(2, pulocationid=2, fare_amount=NAN),
    ]
    assert rows(answer(analysis.null_rate_shift, *rising, *falling)) == [
        (1, date(2024, 1, 2), 1, 0, 3, 2, 0.0, 2 / 3)
    ]


def test_union_failures_lists_assertions_by_name_then_expectations_in_suite_order(
    answer,
):
    failures_df = answer(
        assertions.union_failures, {"passenger_count": 7, "vendorid": None}
    )
    assert rows(failures_df, "failure_no", "check_name", "column_name") == [
        (1, "accepted_values", "passenger_count"),
        (2, "not_null", "vendor_id"),
        (3, ROW_COUNT, "table"),
        (4, BETWEEN, "passenger_count"),
    ]


def test_days_without_trips_fail_minimum_row_count(answer):
    outlier = {"tpep_pickup_datetime": datetime(2009, 1, 1)}
    daily_df = answer(
        expectations.expect_row_count, *[on(5)] * 1000, on(6, fare_amount=0), outlier
    )
    expected = {date(2024, 1, day): (0, False, 1.0) for day in range(1, 32)}
    expected |= {date(2024, 1, 5): (1000, True, 0.0), date(2009, 1, 1): (1, False, 1.0)}
    assert {day: tuple(rest) for day, *rest in rows(daily_df)} == expected


def test_billing_rules_at_boundary_values(answer):
    six_hour_trip = {"tpep_dropoff_datetime": datetime(2024, 1, 1, 14)}
    cases = [
        {**six_hour_trip, "total_amount": 10.004},
        {**six_hour_trip, "total_amount": 10.006},
        {**six_hour_trip, "total_amount": NAN},
        {**six_hour_trip, "tip_amount": NAN, "extra": None},
        {
            "tpep_dropoff_datetime": datetime(2024, 1, 1, 14, 0, 1),
            "extra": 2,
            "total_amount": 12,
        },
    ]
    assert collect_by_key(
        answer(expectations.custom_check, *cases), "check_name", "bad_rows"
    ) == {
        "total_matches_charges": 2,
        "duration_at_most": 1,
        NOT_NULL: 1,
    }
