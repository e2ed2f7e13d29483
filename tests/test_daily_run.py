"""Tests for the daily run and failure handling: results, reruns, crashes and failed steps."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from plumbline.feed import Feed
from plumbline.operators import assertions, counting
from plumbline.operators.diagnosis import FALLBACK_FIX, UNAVAILABLE_CAUSE
from plumbline.operators.frames import union_all
from plumbline.operators.staging import Field, StagingConfig
from plumbline.operators.suites import (
    BETWEEN,
    NOT_NULL,
    Metric,
    Rule,
    Suite,
    merge_expectation_types,
)
from plumbline.plans.daily_run import run_daily
from plumbline.plans.failure_handling import (
    Handling,
    handle_failures,
    assign_incident_ids,
)
from plumbline.plans.workspace import Workspace
from plumbline.queries import (
    assertions_sql,
    context_sql,
    diagnosis_sql,
    loading_sql,
    mart_sql,
    runs,
)
from plumbline.queries.diagnosis import failures_to_incidents
from plumbline.records import DIAGNOSIS_FIELDS, INCIDENT
from plumbline.sources.stores import IncidentLog
from tests.support import RUN, assert_matches_sql, connect, failures, create_df, rows

FINDING_COLUMNS = ("check_type", "check_name", "column_name", "failure_rate")

SENSOR_FEED = Feed(
    row_key="id",
    staging=StagingConfig(
        fields=[
            Field("id", "id", "int"),
            Field("site", "site", "string"),
            Field("temp", "celsius", "int"),
        ],
        required={"no_site": "site"},
        conditions={},
    ),
    staged_view="readings",
    staged_assertions=[assertions.positive("celsius")],
    suite=Suite.of("readings", (BETWEEN, {"column": "celsius", "max_value": 50})),
    build_mart=lambda raw_df: raw_df.groupBy("site").count(),
    mart_table="readings_by_site",
    mart_key="site",
    mart_assertions=[assertions.not_null("site")],
)


@pytest.fixture(scope="module")
def failed_checks(small_tables):
    query = (
        f"SELECT {', '.join(FINDING_COLUMNS)} FROM ({assertions_sql.UNION_FAILURES})"
    )
    return sorted(connect(small_tables).execute(query).fetchall())


@pytest.fixture
def monitor(spark, tmp_path):
    def run(*readings, schema="id int, site string, temp double", feed=SENSOR_FEED):
        source_path = f"{tmp_path}/{uuid.uuid4().hex}"
        if schema:
            create_df(spark, schema, readings).write.parquet(source_path)
        return run_daily(spark, feed, source_path, f"{tmp_path}/outputs", RUN)

    return run


def get_step_outcomes(report):
    return [step.outcome for step in report.steps.values()]


def read_stored_ids(workspace):
    stores = (workspace.incidents, workspace.log, workspace.outbox)
    return [rows(store.read(), "incident_id") for store in stores]


def test_run_creates_one_incident_per_failed_check(spark, small_tables, failed_checks):
    incidents_df = runs.monitor_run(spark, small_tables)
    assert incidents_df.dtypes == list(INCIDENT.items())
    assert rows(incidents_df, *FINDING_COLUMNS) == failed_checks
    assert len(set(rows(incidents_df, "incident_id"))) == len(failed_checks)
    assert set(rows(incidents_df, "run_id", "created_at", *DIAGNOSIS_FIELDS)) == {
        ("manual", RUN.clock, UNAVAILABLE_CAUSE, "low", FALLBACK_FIX, "warning", True)
    }


def test_restarted_run_matches_uninterrupted_run(spark, small_tables, failed_checks):
    connection = connect(small_tables)
    ((raw_count, prior_incident_count),) = connection.execute(
        "SELECT (SELECT count(*) FROM taxi_trips), (SELECT count(*) FROM incidents)"
    ).fetchall()
    layer_counts = {
        kind: count
        for _, kind, count in connection.execute(loading_sql.MATERIALIZE).fetchall()
    }
    assert dict(rows(runs.monitor_run_restart(spark, small_tables))) == {
        "raw": raw_count,
        "staged": layer_counts["view"],
        "mart": layer_counts["table"],
        "incidents": prior_incident_count + len(failed_checks),
        "log": len(failed_checks),
        "outbox": len(failed_checks),
    }


def test_next_day_trend_includes_previous_day(spark, small_tables, failed_checks):
    result_df = runs.monitor_run_next_day(spark, small_tables)
    day1_rows = [("day1", *check, 0, None) for check in failed_checks]
    day2_rows = [("day2", *check, 1, check[-1]) for check in failed_checks]
    assert (
        rows(result_df, "run_id", *FINDING_COLUMNS, "trend_days", "trend_rate")
        == day1_rows + day2_rows
    )


def test_clean_batch_from_custom_feed_creates_no_incidents(monitor):
    report = monitor((1, "roof", 20.0))
    assert report.is_clean and get_step_outcomes(report) == ["ok"] * 5
    assert read_stored_ids(report.workspace) == [[], [], []]


def test_staging_and_mart_failures_include_sample_rows(monitor):
    report = monitor((1, "roof", -3.0), (2, "roof", 99.0), (3, None, 20.0))
    sample_expr = "from_json(sample_bad_rows[0], 'id int, count int')"
    assert rows(report.workspace.diagnoses.read(), "check_name", sample_expr) == [
        (BETWEEN, {"id": 2, "count": None}),
        ("not_null", {"id": None, "count": 1}),
        ("positive_celsius", {"id": 1, "count": None}),
    ]
    assert not report.is_clean


def test_rerun_skips_sampling_and_reports_same_incidents(monitor, monkeypatch):
    first_run_incidents = rows(monitor((1, "roof", 99.0)).incidents)
    monkeypatch.setattr(
        "plumbline.operators.failures.sample_lists", lambda *_: pytest.fail("Scan")
    )
    assert (
        rows(monitor((1, "roof", 99.0)).incidents) == first_run_incidents
        and len(first_run_incidents) == 1
    )


def test_missing_column_creates_incidents_without_checking_stale_tables(monitor):
    monitor((1, "roof", 20.0))
    report = monitor((1, "roof"), schema="id int, site string")
    assert get_step_outcomes(report) == ["ok", "failed", "failed", "skipped", "ok"]
    assert "temp" in report.steps["transform"].error_output
    assert rows(report.incidents, *FINDING_COLUMNS) == [
        ("step", "assertions", "unknown", 1.0),
        ("step", "transform", "unknown", 1.0),
    ]
    assert (
        read_stored_ids(report.workspace) == [rows(report.incidents, "incident_id")] * 3
    )


def test_missing_source_creates_incident(monitor):
    report = monitor(schema=None)
    assert get_step_outcomes(report) == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
        "ok",
    ]
    assert rows(report.incidents, "check_name") == [("ingest",)]


def test_staging_cast_error_includes_invalid_value(monitor):
    report = monitor((1, "roof", 1e30))
    assert get_step_outcomes(report) == ["ok", "ok", "failed", "failed", "ok"]
    assert "1.0E30" in report.steps["expectations"].error_output


def test_unreadable_sample_does_not_drop_incident(monitor):
    id_check_feed = replace(
        SENSOR_FEED,
        staged_assertions=[assertions.positive("id")],
        suite=Suite.of("none"),
    )
    report = monitor((0, "roof", 1e30), feed=id_check_feed)
    assert rows(report.incidents, "check_name") == [("positive_id",)]


def test_check_errors_are_isolated_and_create_one_incident_each(monitor):
    suite = Suite.of(
        "faulty",
        (BETWEEN, {"column": "celcius"}),
        ("expect_a_miracle", {"column": "site"}),
        ("ratio", {"column": "id"}),
        (BETWEEN, {"column": "celsius", "max_value": 50}),
    )
    checks = [
        assertions.not_null("colour"),
        assertions.expression_is_true("celsius", "/ id > 0"),
        assertions.sql_test("garbled", "SELEKT {column} FROM {table}")("site"),
        assertions.unique("id"),
    ]
    expectation_types = merge_expectation_types(
        ratio=lambda _params: Rule(Metric.BAD_ROWS, "celsius / id > 5")
    )
    feed = replace(
        SENSOR_FEED,
        suite=suite,
        staged_assertions=checks,
        expectation_types=expectation_types,
    )
    report = monitor((0, "roof", 20.0), feed=feed)
    assert get_step_outcomes(report) == ["ok"] * 5 and not report.is_clean
    assert rows(report.incidents, *FINDING_COLUMNS) == [
        ("assertion", "expression_is_true", "celsius", 1.0),
        ("assertion", "garbled", "site", 1.0),
        ("assertion", "not_null", "colour", 1.0),
        ("expectation", "expect_a_miracle", "site", 1.0),
        ("expectation", BETWEEN, "celcius", 1.0),
        ("expectation", "ratio", "id", 1.0),
    ]
    errors_by_check = dict(
        rows(report.workspace.diagnoses.read(), "check_name", "error_output")
    )
    assert (
        "DIVIDE_BY_ZERO" in errors_by_check["ratio"]
        and "colour" in errors_by_check["not_null"]
    )
    results_df = union_all(report.results.values())
    assert rows(results_df.filter("success"), "check_name") == [
        (BETWEEN,),
        ("not_null",),
        ("unique",),
    ]
    assert set(rows(results_df, "run_id", "checked_at")) == {(RUN.run_id, RUN.clock)}


def test_failed_run_clears_stale_results_and_views(spark, monitor):
    monitor((1, "roof", 20.0))
    workspace = monitor((1, "roof"), schema="id int, site string").workspace
    for check_type in ("assertion", "expectation"):
        assert spark.read.parquet(workspace.results_path(check_type)).isEmpty()
    assert not any(
        map(
            spark.catalog.tableExists, (SENSOR_FEED.staged_view, SENSOR_FEED.mart_table)
        )
    )


def test_assertions_and_expectations_share_one_scan(monitor, monkeypatch):
    scans = []
    original_count_rows = counting.count_rows

    def count_rows_spy(df, *args):
        scans.append(df.columns[0])
        return original_count_rows(df, *args)

    monkeypatch.setattr(counting, "count_rows", count_rows_spy)
    assert monitor((1, "roof", 20.0)).is_clean and sorted(scans) == ["id", "site"]


def test_raw_checks_detect_rows_filtered_out_by_staging(monitor):
    readings = [(1, "roof", 20.0), (2, None, 20.0)]
    base_feed = replace(SENSOR_FEED, mart_assertions=[])
    assert monitor(*readings, feed=base_feed).is_clean
    raw_check_feed = replace(
        base_feed, raw_suite=Suite.of("raw", (NOT_NULL, {"column": "site"}))
    )
    diagnoses_df = monitor(*readings, feed=raw_check_feed).workspace.diagnoses.read()
    assert rows(
        diagnoses_df, *FINDING_COLUMNS, "from_json(sample_bad_rows[0], 'id int').id"
    ) == [("expectation", NOT_NULL, "site", 0.5, 2)]


def test_invalid_checks_are_reported_alongside_standard_checks(
    spark, small_tables, failed_checks
):
    results_df = runs.broken_check_incidents(spark, small_tables)
    assert (
        rows(results_df.filter("outcome = 'failed'"), *FINDING_COLUMNS) == failed_checks
    )
    assert rows(
        results_df.filter("error_output <> ''"),
        "column_name",
        "outcome",
        "failure_rate",
    ) == [
        ("cab_colour", "error", 1.0),
        ("fare_amt", "error", 1.0),
        ("store_and_fwd_flag", "skipped", 1.0),
        ("trip_distance", "error", 1.0),
    ]
    totals = rows(
        results_df, "count(*)", "count(DISTINCT incident_id)", "bool_or(run_clean)"
    )
    assert totals == [(44, len(failed_checks) + 4, False)]


def test_each_mart_signal_creates_incident_with_its_trips(spark, medium_tables):
    incidents_df = runs.mart_signal_incidents(spark, medium_tables)
    failures_df = incidents_df.drop(
        "incident_id", "severity", "needs_human_review", "created_at", "rate_text"
    )
    assert_matches_sql(failures_df, mart_sql.SIGNAL_FAILURES, medium_tables)
    assert len(set(rows(incidents_df, "incident_id"))) == incidents_df.count() > 0


def test_backlog_creates_one_incident_per_failure(spark, small_tables):
    incidents_df = failures_to_incidents(spark, small_tables)
    query = f"""
        SELECT failure_id, run_id, check_name, check_type, column_name, failure_rate,
               {", ".join(DIAGNOSIS_FIELDS)}, run_timestamp::TIMESTAMPTZ AS created_at
        FROM ({context_sql.BUILD_CONTEXT}) JOIN ({diagnosis_sql.DIAGNOSE_BATCH}) USING (failure_id)
    """
    assert_matches_sql(incidents_df.drop("incident_id"), query, small_tables)
    assert len(set(rows(incidents_df, "incident_id"))) == incidents_df.count()


def test_output_failure_is_isolated_and_retried_without_new_model_calls(
    spark, tmp_path, monkeypatch
):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_client(_request):
        Path(calls_dir, uuid.uuid4().hex).touch()
        return f'{{"root_cause": "{uuid.uuid4()}"}}'

    def raise_disk_full(_log, _rows):
        raise OSError("no space left")

    workspace = Workspace(spark, f"{tmp_path}/outputs")
    backlog_df = assign_incident_ids(
        failures(spark, {}, {}, {"failure_id": 2}), RUN.clock
    )
    config = Handling(client=fake_client, concurrent_calls=2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(IncidentLog, "append", raise_disk_full)
        handle_failures(backlog_df, workspace, RUN.clock, config)
    ids = rows(backlog_df, "incident_id")
    assert read_stored_ids(workspace) == [ids, [], ids]

    for _ in range(2):
        handle_failures(backlog_df, workspace, RUN.clock, config)
    assert read_stored_ids(workspace) == [ids] * 3
    assert rows(workspace.log.read(), *INCIDENT) == rows(workspace.incidents.read())
    assert len(list(calls_dir.iterdir())) == len(ids) == 2


def test_resuming_partial_attempt_also_diagnoses_new_failures(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    initial_df, extended_df = (
        assign_incident_ids(failures(spark, *[{}] * size), RUN.clock) for size in (1, 2)
    )
    handle_failures(initial_df, workspace, RUN.clock, Handling(outputs=["outbox"]))
    handle_failures(extended_df, workspace, RUN.clock, Handling())
    assert read_stored_ids(workspace) == [rows(extended_df, "incident_id")] * 3
    assert workspace.diagnoses.read().count() == 2


def test_log_is_not_read_unless_attempt_was_interrupted(spark, tmp_path, monkeypatch):
    workspace = Workspace(spark, str(tmp_path))
    monkeypatch.setattr(
        IncidentLog, "lines", lambda _log: pytest.fail("The log was read.")
    )
    for size in (1, 2, 2):
        backlog_df = assign_incident_ids(failures(spark, *[{}] * size), RUN.clock)
        handle_failures(backlog_df, workspace, RUN.clock, Handling())
    monkeypatch.undo()
    assert workspace.log.lines().count() == 2
