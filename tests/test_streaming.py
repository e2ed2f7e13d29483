"""Streaming jobs through late rows, restarts, and batches that are handled twice."""

import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from plumbline.operators.incidents import first_entries
from plumbline.operators.staging import MissingColumnsError, stage, with_load_metadata
from plumbline.queries import diagnosis_sql
from plumbline.queries.streams import failure_stream_alerts
from plumbline.records import FAILURE_REPORT, LOG_LINE
from plumbline.sources import folded
from plumbline.sources.stores import IncidentLog
from plumbline.streaming.incidents import FailureAlerter, LivePanel, LogLoader
from plumbline.streaming.runner import read_parquet_stream, replay, run_to_completion
from plumbline.streaming.trips import HourlyChecker, MartUpdater, TripStager
from plumbline.trips.mart import build_mart
from plumbline.trips.schema import RAW_TRIP, STAGING
from tests.support import (
    RUN,
    assert_matches_sql,
    at,
    collect_by_key,
    failures,
    create_df,
    incidents,
    rows,
    trips,
)


def run_batches_with_crashes(job, schema, *deliveries):
    """After each delivery, lose the record that its batch was finished, so that it runs again."""
    inbox = f"{job.folder}/inbox"
    for batch, delivery in enumerate(deliveries):
        delivery.write.parquet(f"{inbox}/{batch}")
        run_to_completion(job, read_parquet_stream(job.spark, inbox, schema))
        commits = list(Path(job.folder).glob(f"checkpoints/*/commits/*{batch}*"))
        assert commits
        for commit in commits:
            commit.unlink()
        run_to_completion(job, read_parquet_stream(job.spark, inbox, schema))


def lines(spark, *numbered_ids):
    entry = {"created_at": "2024-01-01T00:00:00"}
    texts = [(n, json.dumps({**entry, "incident_id": key})) for n, key in numbered_ids]
    return create_df(spark, LOG_LINE, texts)


@pytest.fixture
def trip_deliveries(spark):
    future = {
        "tpep_pickup_datetime": datetime(2099, 1, 1),
        "tpep_dropoff_datetime": datetime(2099, 1, 2),
    }
    early = trips(spark, {"fare_amount": None}, {}, future)
    late = trips(
        spark, {"trip_id": 4, "fare_amount": 5000}, {"trip_id": 5, "fare_amount": 0}
    )
    return early, late


def test_each_trip_is_routed_once(spark, tmp_path, trip_deliveries):
    job = TripStager(spark, str(tmp_path), None, RUN)
    run_batches_with_crashes(job, RAW_TRIP, *trip_deliveries)
    assert rows(job.read("staged"), "trip_id") == [(2,), (3,), (4,)]
    assert rows(job.read("quarantine"), "trip_id", "reasons") == [
        (1, "null_fare"),
        (5, "fare_not_positive"),
    ]


def test_the_streamed_mart_equals_the_batch_mart(spark, tmp_path, trip_deliveries):
    job = MartUpdater(spark, str(tmp_path), None)
    run_batches_with_crashes(job, RAW_TRIP, *trip_deliveries)
    early, late = trip_deliveries
    assert rows(job.mart.read()) == rows(build_mart(early.union(late)))


def test_a_date_in_the_future_closes_no_hour(spark, tmp_path, trip_deliveries):
    job = HourlyChecker(spark, str(tmp_path), None)
    run_batches_with_crashes(job, RAW_TRIP, *trip_deliveries)
    fares = job.read().filter("column_name = 'fare_amount'")
    assert rows(fares, "window_start", "total_rows", "bad_rows", "success") == [
        (datetime(2024, 1, 1, 8), 2, 1, False),
        (datetime(2099, 1, 1), 1, 0, True),
    ]


def test_a_table_of_several_files_is_replayed_in_place_whatever_their_age(
    spark, tmp_path, trip_deliveries
):
    for delivery in trip_deliveries:
        delivery.write.mode("append").parquet(f"{tmp_path}/table")
    os.utime(max(tmp_path.glob("table/*.parquet")), (0, 0))
    job = TripStager(spark, f"{tmp_path}/job")
    replay(job, f"{tmp_path}/table", RAW_TRIP)
    assert job.read("staged").count() + job.read("quarantine").count() == 5
    assert (tmp_path / "job/checkpoints/staged/commits/1").exists()


def test_a_panel_follows_a_log_that_runs_append_to(spark, tmp_path):
    log = IncidentLog(spark, f"{tmp_path}/log")
    job = LivePanel(
        spark, f"{tmp_path}/job", interval="100 milliseconds", state_partitions=3
    )
    (query,) = job.start(log.follow())
    try:
        log.append(incidents(spark, {}))
        query.processAllAvailable()
    finally:
        query.stop()
    log.append(incidents(spark, {}, {"severity": None}))
    run_to_completion(replace(job, interval=None), log.follow())
    assert rows(job.read(), "severity", "incident_count") == [("warning", 2)]
    assert len(list(tmp_path.glob("job/checkpoints/*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_the_first_line_wins_even_if_it_arrives_last(spark, tmp_path):
    job = LogLoader(spark, str(tmp_path), None)
    others = [(number, f"other{number}") for number in range(20, 26)]
    first = lines(spark, (5, "a"), (6, "b"), (7, None), *others)
    run_batches_with_crashes(
        job, LOG_LINE, first, lines(spark, (1, "a"), (8, "b"), (9, "c"), (3, "c"))
    )
    assert rows(job.read(), "line_no", "incident_id") == [
        (1, "a"),
        (3, "c"),
        (6, "b"),
        *others,
    ]
    assert rows(job.read_quarantine(), "line_no", "reason") == [(7, "no_id")]


def test_a_crash_while_batches_are_folded_loses_no_incident(
    spark, tmp_path, monkeypatch
):
    def die_with_the_fold_half_written(*_):
        for file in tmp_path.glob("incidents/folds/*/*.parquet"):
            file.unlink()
        raise OSError("lost power")

    job = LogLoader(spark, str(tmp_path), None)
    job.load_batch(lines(spark, (5, "a")), 2)
    job.load_batch(lines(spark, (6, "b")), 3)
    with monkeypatch.context() as broken, pytest.raises(OSError, match="lost power"):
        broken.setattr(folded, "make_folder", die_with_the_fold_half_written)
        job.load_batch(lines(spark, (1, "a")), 4)
    assert rows(job.read(), "line_no", "incident_id") == [(1, "a"), (6, "b")]
    job.load_batch(lines(spark, (1, "a")), 4)
    assert rows(job.read(), "line_no", "incident_id") == [(1, "a"), (6, "b")]


def test_the_files_that_a_batch_reads_and_writes_level_off(spark, tmp_path):
    job = LogLoader(spark, str(tmp_path), None)
    read = []
    written = []
    for batch in range(22):
        before = set(tmp_path.glob("incidents/**/*.parquet"))
        job.load_batch(
            lines(spark, (100 - batch, "late"), (200 + batch, f"n{batch}")), batch
        )
        after = set(tmp_path.glob("incidents/**/*.parquet"))
        assert before <= after
        written.append(len(after - before))
        read.append(len(job.read().inputFiles()))
    assert max(written) <= 3 and max(read) <= 7 and read[-1] == 4
    assert rows(job.read(), "line_no") == [
        (79,),
        *((200 + batch,) for batch in range(22)),
    ]


def test_a_batch_of_failures_reads_no_store_of_other_dates(spark, tmp_path):
    job = FailureAlerter(spark, f"{tmp_path}/job", None, clock=at("2030-01-01"))
    for day in (1, 2, 3):
        report = {"failure_id": day, "reported_at": at(f"2024-01-0{day}")}
        failures(spark, report).write.parquet(f"{tmp_path}/inbox/{day}")
        run_to_completion(
            job, read_parquet_stream(spark, f"{tmp_path}/inbox", FAILURE_REPORT)
        )
        # Damaged on purpose: a later batch would fail if it opened any of these files.
        for file in tmp_path.glob("job/**/*.parquet"):
            file.write_bytes(b"unreadable")
    assert job.workspace.log.lines().count() == 3


@pytest.mark.parametrize("layout", ["one file", "many files", "partitioned"])
def test_streams_equal_their_batch_forms_on_any_layout(spark, tmp_path, layout):
    def replayed(job_type, table, schema, partitions, **settings):
        job = job_type(spark, f"{tmp_path}/{job_type.__name__}", **settings)
        writer = table.repartition(1 if layout == "one file" else 3).write
        if layout == "partitioned":
            writer.partitionBy(*partitions)
        writer.parquet(f"{job.folder}/table")
        replay(job, f"{job.folder}/table", schema)
        return job

    flagged = {"store_and_fwd_flag": "a b+c/%2F=é", "passenger_count": 2.5}
    table = trips(spark, {}, flagged, {"passenger_count": None}, {"pulocationid": 999})
    given = (table, RAW_TRIP, ("passenger_count", "pulocationid", "store_and_fwd_flag"))
    staged = replayed(TripStager, *given, run=RUN).read("staged")
    assert rows(staged) == rows(
        stage(with_load_metadata(table, RUN), STAGING, RUN.clock)
    )
    assert rows(replayed(MartUpdater, *given).mart.read()) == rows(build_mart(table))
    hours = (
        replayed(HourlyChecker, *given, state_partitions=1)
        .read()
        .filter("bad_rows > 0")
    )
    assert rows(hours, "column_name", "total_rows", "bad_rows") == [
        ("pickup_location_id", 3, 1)
    ]
    alerter = replayed(
        FailureAlerter, failures(spark, {}), FAILURE_REPORT, ["column_name"]
    )
    assert rows(alerter.workspace.incidents.read(), "column_name") == [("fare",)]


def test_a_stream_refuses_files_that_lack_a_column(spark, tmp_path):
    trips(spark, {}).drop("fare_amount").coalesce(1).write.parquet(f"{tmp_path}/table")
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        read_parquet_stream(spark, f"{tmp_path}/table", RAW_TRIP)
    with pytest.raises(MissingColumnsError, match="fare_amount"):
        replay(TripStager(spark, f"{tmp_path}/job"), f"{tmp_path}/table", RAW_TRIP)


def test_a_backlog_is_paced_and_each_batch_stamped_with_its_own_time(spark, tmp_path):
    for number in range(3):
        trips(spark, {"trip_id": number}).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/{number}"
        )
    job = TripStager(spark, f"{tmp_path}/job", None, stamp_batches=True)
    run_to_completion(
        job, read_parquet_stream(spark, f"{tmp_path}/inbox", RAW_TRIP, batch_bytes=1)
    )
    assert rows(job.read("staged"), "count(*)", "count(DISTINCT dq_loaded_at)") == [
        (3, 3)
    ]


def test_the_librarys_own_log_is_loaded_in_the_order_it_was_written(spark, tmp_path):
    log = IncidentLog(spark, f"{tmp_path}/log")
    job = LogLoader(spark, f"{tmp_path}/job", None)
    for size, severity in enumerate(("info", "warning", "critical"), start=1):
        log.append(incidents(spark, *[{"severity": severity}] * size))
        if size > 1:
            run_to_completion(job, log.follow())
    for merged in (job.read(), first_entries(log.read())):
        assert collect_by_key(merged, "incident_id", "severity") == {
            "i1": "info",
            "i2": "warning",
            "i3": "critical",
        }


def test_a_late_copy_of_a_failure_raises_no_second_alert(spark, tmp_path):
    job = FailureAlerter(spark, str(tmp_path), None)
    run_batches_with_crashes(
        job, FAILURE_REPORT, failures(spark, {}), failures(spark, {}, {})
    )
    alerted = rows(job.workspace.outbox.read(), "incident_id")
    assert (
        len(set(alerted)) == 2
        and rows(job.workspace.incidents.read(), "incident_id") == alerted
    )


def test_streamed_alerts_match_the_batch_diagnoses(spark, small_tables):
    alerts = failure_stream_alerts(spark, small_tables)
    statement = f"""
        SELECT DISTINCT failure_id, outcome, severity, needs_human_review,
               if(severity = 'critical', 'primary', 'default') AS button_style,
               reported_at AS created_at
        FROM ({diagnosis_sql.DIAGNOSE_BATCH}) JOIN check_failures USING (failure_id)
    """
    compared = alerts.drop("incident_id", "check_name", "column_name", "header_text")
    assert_matches_sql(compared, statement, small_tables)
