"""Tests for ingestion, staging and the daily mart, using trips with hand-computed results."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from plumbline.operators import percentiles
from plumbline.operators.signals import compute_daily_drift, compute_signal_alerts
from plumbline.operators.staging import (
    Field,
    MissingColumnsError,
    StagingConfig,
    rejected_rows,
    stage,
    with_load_metadata,
)
from plumbline.plans.incremental_mart import IncrementalMart
from plumbline.plans.quarantine import TripStore
from plumbline.queries import inputs_sql
from plumbline.queries.loading import source_probe
from plumbline.queries.mart import daily_mart, daily_p95_approx
from plumbline.sources.deliveries import SourceMode, ingest_source, probe_sources
from plumbline.trips.mart import build_mart, reconcile_layers
from plumbline.trips.schema import STAGING
from tests.support import (
    NAN,
    RUN,
    assert_same_rows,
    collect_by_key,
    connect,
    create_df,
    rows,
    trips,
)


def staged(raw_df):
    return stage(with_load_metadata(raw_df, RUN), STAGING, RUN.clock)


def on_day(day, **overrides):
    return {"tpep_pickup_datetime": datetime(2024, 1, day, 9), **overrides}


@pytest.fixture
def worked_example(spark):
    columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return trips(
        spark,
        dict(zip(columns, (1, 1, 10, 2, 13))),
        dict(zip(columns, (2, 3, 20, 0, 21))),
        dict(zip(columns, (7, 5, 60, None, None))),
        {"fare_amount": None},
        {"trip_distance": None},
        {"tpep_dropoff_datetime": datetime(2024, 1, 1, 8)},
        {"fare_amount": 0, "tpep_dropoff_datetime": None},
        {"passenger_count": None},
        on_day(2, fare_amount=None),
        {"tpep_pickup_datetime": None},
    )


def test_every_trip_is_staged_or_rejected_with_all_reasons(worked_example):
    assert rows(staged(worked_example), "trip_id") == [(1,), (2,), (3,)]
    assert collect_by_key(
        rejected_rows(worked_example, STAGING), "trip_id", "reasons"
    ) == {
        4: "null_fare",
        5: "null_distance",
        6: "not_forward",
        7: "null_dropoff,fare_not_positive",
        8: "null_passengers",
        9: "null_fare",
        10: "null_pickup",
    }


def test_null_condition_is_rejection_reason_when_no_other_applies(spark):
    config = StagingConfig(
        [Field("v", "v", "int")], required={}, conditions={"too_low": "v > 0"}
    )
    df = create_df(spark, "v int", [(1,), (0,), (None,)])
    assert rows(rejected_rows(df, config)) == [(None, "too_low"), (0, "too_low")]


def test_integer_cast_rounds_half_to_even(spark):
    raw_df = trips(
        spark, *({"passenger_count": count} for count in (1.5, 2.5, 2.7, -0.5))
    )
    assert collect_by_key(staged(raw_df), "trip_id", "passenger_count") == {
        1: 2,
        2: 2,
        3: 3,
        4: 0,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "change", [{"passenger_count": NAN}, {"payment_type": 2**32 + 1}]
)
def test_integer_cast_fails_on_nan_or_overflow(spark, configure, change, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match=f"{next(iter(change))} holds no int"):
        staged(trips(spark, change)).collect()


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        staged(trips(spark, {}).drop("fare_amount"))


def test_source_with_mixed_case_columns_and_no_key_can_be_staged(spark, tmp_path):
    source_df = (
        trips(spark, {}, {}).drop("trip_id").withColumnRenamed("vendorid", "VendorID")
    )
    source_df.write.parquet(f"{tmp_path}/file")
    load = ingest_source(
        spark, f"{tmp_path}/file", f"{tmp_path}/raw", RUN, row_key="trip_id"
    )
    vendors = collect_by_key(
        stage(load.rows, STAGING, RUN.clock), "trip_id", "vendor_id"
    )
    assert list(vendors.values()) == [1, 1]


def test_ingest_overwrites_previous_load_and_direct_mode_writes_nothing(
    spark, tmp_path
):
    source_path = f"{tmp_path}/file"
    raw_path = f"{tmp_path}/raw"
    trips(spark, {}, {}).write.parquet(source_path)
    direct_load = ingest_source(spark, source_path, raw_path, RUN, SourceMode.DIRECT)
    assert (
        rows(direct_load.rows, "_run_id") == [("dev-direct",)] * 2
        and not Path(raw_path).exists()
    )
    assert [
        ingest_source(spark, source_path, raw_path, RUN).row_count for _ in range(2)
    ] == [2, 2]
    with pytest.raises(PySparkException):
        ingest_source(spark, f"{tmp_path}/nothing", raw_path, RUN)
    assert spark.read.parquet(raw_path).count() == 2


def test_ingest_does_not_overwrite_external_data(spark, tmp_path):
    source_path = f"{tmp_path}/raw/delivery"
    raw_path = f"{tmp_path}/raw"
    trips(spark, {}).write.parquet(source_path)
    with pytest.raises(FileExistsError):
        ingest_source(spark, source_path, raw_path, RUN)
    assert spark.read.parquet(source_path).count() == 1


def test_probes_report_errors_without_raising(spark, tmp_path):
    trips(spark).write.parquet(f"{tmp_path}/empty")
    (tmp_path / "junk").write_text("Made up for the test: this is no Parquet file.")
    probes_df = probe_sources(
        spark, {name: f"{tmp_path}/{name}" for name in ("empty", "junk")}
    )
    assert rows(
        probes_df, "source_name", "reachable", "row_count", "error_text IS NULL"
    ) == [
        ("empty", True, 0, True),
        ("junk", False, 0, False),
    ]


def test_source_probe_counts_all_rows(spark, small_tables):
    (row_count,) = (
        connect(small_tables).execute("SELECT count(*) FROM taxi_trips").fetchall()[0]
    )
    missing, present = rows(source_probe(spark, small_tables))
    assert present == ("taxi_trips", True, row_count, None)
    assert missing[:3] == ("missing", False, 0) and missing[3]


@pytest.mark.parametrize("values_per_task", [percentiles.VALUES_PER_TASK, 1])
def test_mart_matches_hand_computed_metrics(
    worked_example, monkeypatch, values_per_task
):
    monkeypatch.setattr(percentiles, "VALUES_PER_TASK", values_per_task)
    first_day = (
        date(2024, 1, 1),
        3,
        30.0,
        56.0,
        3.0,
        4.8,
        3.33,
        34.0,
        17.0,
        0.3333,
        0.125,
        0.125,
    )
    empty_day = (date(2024, 1, 2), 0, *[None] * 8, 1.0, 0.0)
    assert rows(build_mart(worked_example)) == [first_day]
    assert rows(build_mart(worked_example, keep_empty_days=True)) == [
        first_day,
        empty_day,
    ]


def test_mart_propagates_nan_and_skips_nulls(spark):
    mart_df = build_mart(trips(spark, {"trip_distance": NAN, "total_amount": None}))
    actual = rows(
        mart_df, "avg_distance", "p95_distance", "total_revenue", "null_distance_pct"
    )
    assert_same_rows(actual, [(NAN, NAN, None, 0.0)])


def test_reconciliation_reports_dates_missing_from_mart(worked_example):
    assert rows(
        reconcile_layers(worked_example), "trip_date", "raw_rows", "in_mart"
    ) == [
        (None, 1, False),
        (date(2024, 1, 1), 8, True),
        (date(2024, 1, 2), 1, False),
    ]


def test_daily_mart_is_registered_in_catalog_and_sorted_by_date(spark, small_tables):
    dates = [row.trip_date for row in daily_mart(spark, small_tables).collect()]
    assert dates == sorted(dates)
    assert spark.table("daily_trip_mart").count() == len(dates)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    first_df = trips(spark, on_day(1), on_day(2), on_day(3, fare_amount=None))
    second_df = trips(
        spark, on_day(2, fare_amount=None), on_day(3), on_day(4, fare_amount=0)
    )
    mart = IncrementalMart(spark, str(tmp_path))
    mart.merge(first_df, 1)
    files_before = sorted((tmp_path / "mart" / "trip_date=2024-01-01").iterdir())
    for _ in range(2):
        mart.merge(second_df, 2)
    assert rows(mart.read()) == rows(build_mart(first_df.union(second_df)))
    assert (
        sorted((tmp_path / "mart" / "trip_date=2024-01-01").iterdir()) == files_before
    )
    actions_df = mart.read().join(mart.merge_actions(2), "trip_date")
    assert collect_by_key(actions_df, "day(trip_date)", "merge_action") == {
        1: "kept",
        2: "updated",
        3: "inserted",
    }


def test_merging_corrected_batch_removes_stale_dates(spark, tmp_path):
    mart = IncrementalMart(spark, str(tmp_path))
    days_by_batch = {1: (1, 2), 2: (2,), 20240130: (3,)}
    for batch_id, days in [*days_by_batch.items(), (1, (4,))]:
        mart.merge(trips(spark, *map(on_day, days)), batch_id)
    assert rows(mart.read()) == rows(build_mart(trips(spark, *map(on_day, (2, 3, 4)))))


def test_quarantine_replay_releases_trips_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("lost power")

    still_invalid_trip = on_day(2, fare_amount=None, passenger_count=None)
    store = TripStore(spark, str(tmp_path))
    store.load(
        trips(spark, on_day(1), on_day(2, fare_amount=None), still_invalid_trip), RUN
    )
    files_before = sorted((tmp_path / "mart" / "trip_date=2024-01-01").iterdir())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr("plumbline.plans.quarantine.make_folder", simulate_crash)
        store.replay("fare_amount", "52", RUN)
    assert (store.staged().count(), store.quarantined().count()) == (1, 2)

    assert [store.replay("fare_amount", "52", RUN) for _ in range(2)] == [1, 0]
    assert rows(store.staged(), "trip_id", "fare_amount") == [(1, 10), (2, 52)]
    assert rows(store.quarantined(), "trip_id", "fare_amount") == [(3, None)]
    columns = ("day(trip_date)", "total_trips", "avg_fare", "null_fare_pct")
    assert rows(store.mart.read(), *columns) == [(1, 1, 10, 0), (2, 1, 52, 1)]
    assert (
        sorted((tmp_path / "mart" / "trip_date=2024-01-01").iterdir()) == files_before
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, large_tables):
    columns = "list_sort(list(fare_amount)), list_sort(list(trip_distance))"
    statement = (
        f"SELECT pickup_datetime::DATE, {columns} FROM {inputs_sql.STAGED} GROUP BY 1"
    )
    values_by_day = {
        day: values
        for day, *values in connect(large_tables).execute(statement).fetchall()
    }
    estimates = rows(daily_p95_approx(spark, large_tables))
    assert len(estimates) == len(values_by_day)
    for day, size, *day_estimates in estimates:
        for estimate, sorted_values in zip(
            day_estimates, values_by_day[day], strict=True
        ):
            accepted_values = sorted_values[
                max(math.floor(0.949 * size) - 1, 0) : math.ceil(0.951 * size) + 1
            ]
            assert size == len(sorted_values) and str(estimate) in map(
                str, accepted_values
            )


def test_spike_threshold_uses_trailing_week_median(spark):
    values = {1: 10.0, 2: 20.0, 3: 30.0, 4: 41.0, 5: 50.0, 11: 999.0}
    records = [(date(2024, 1, day), value, day / 100) for day, value in values.items()]
    daily_df = create_df(spark, "d date, p double, r double", records)
    alerts_df = compute_signal_alerts(daily_df, "d", {"r": 0.04}, ["p"])
    actual = rows(alerts_df, "signal_name", "day(d)", "threshold", "alert")
    assert actual[2:6] == [
        ("p", 3, None, False),
        ("p", 4, 40.0, True),
        ("p", 5, 50.0, False),
        ("p", 11, None, False),
    ]
    assert [day for name, day, _, alert in actual if name == "r" and alert] == [5, 11]


def test_unit_change_is_detected_as_drift(spark):
    df = spark.range(3000).selectExpr(
        "date_add(DATE '2024-01-01', int(id DIV 1000)) AS d",
        "(1 + id % 10) * if(id < 2500, 1D, 100D) AS v",
    )
    assert rows(
        compute_daily_drift(df, "d", ["v"]), "day(d)", "moved_share", "drifted"
    ) == [
        (1, None, None),
        (2, 0.0, False),
        (3, pytest.approx(0.5), True),
    ]
