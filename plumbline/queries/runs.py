"""Daily run scenarios on the trip file: single run, restart, consecutive days, and extra checks."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.feed import Feed
from plumbline.functions.sql import literal, recode
from plumbline.operators.assertions import not_null
from plumbline.operators.frames import union_all
from plumbline.operators.suites import (
    NOT_NULL,
    ExpectationArguments,
    Metric,
    Rule,
    Suite,
    merge_expectation_types,
)
from plumbline.plans.daily_run import RunReport, run_daily
from plumbline.plans.failure_handling import Handling
from plumbline.plans.workspace import Workspace
from plumbline.queries.inputs import RUN, load_model_catalogue, table, get_table_path
from plumbline.records import Run
from plumbline.session import new_shared_path
from plumbline.trips import TRIPS
from plumbline.trips.schema import TRIP_DATE
from plumbline.trips.signals import signal_failures

CONSECUTIVE_RUNS = (
    Run("day1", datetime(2024, 1, 29, 6, tzinfo=UTC)),
    Run("day2", datetime(2024, 1, 30, 6, tzinfo=UTC)),
)


def monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end and return the incidents it adds to the history."""
    workspace_path = _create_workspace_with_history(spark, data_dir)
    return _run_monitor(
        spark, data_dir, workspace_path, RUN, _build_incident_config(spark, data_dir)
    ).incidents


def monitor_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's row count after a partial run (no log or outbox) and two reruns."""
    workspace_path = _create_workspace_with_history(spark, data_dir)
    config = _build_incident_config(spark, data_dir)
    _run_monitor(
        spark, data_dir, workspace_path, RUN, replace(config, outputs=["incidents"])
    )
    _run_monitor(spark, data_dir, workspace_path, RUN, config)
    workspace = _run_monitor(spark, data_dir, workspace_path, RUN, config).workspace
    outputs = {
        "raw": spark.read.parquet(workspace.raw_path),
        "staged": spark.table(TRIPS.staged_view),
        "mart": spark.table(TRIPS.mart_table),
        "incidents": workspace.incidents.read(),
        "log": workspace.log.lines(),
        "outbox": workspace.outbox.read(),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS output_name", "count(*) AS row_count")
        for name, df in outputs.items()
    )


def monitor_run_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents from two consecutive runs; the second run's trends include the first."""
    workspace_path = new_shared_path(spark, "monitor")
    config = _build_incident_config(spark, data_dir)
    reports = {
        run.run_id: _run_monitor(spark, data_dir, workspace_path, run, config)
        for run in CONSECUTIVE_RUNS
    }
    raw_row_counts = {
        run_id: report.steps["ingest"].rows_written
        for run_id, report in reports.items()
    }
    workspace = Workspace(spark, workspace_path)
    trends = workspace.diagnoses.read().select("incident_id", "trend")
    incidents = workspace.incidents.read().join(trends, "incident_id")
    return incidents.selectExpr(
        "run_id",
        "check_type",
        "check_name",
        "column_name",
        "failure_rate",
        "created_at",
        "size(trend) AS trend_days",
        "try_element_at(trend, -1).avg_failure_rate AS trend_rate",
        f"bigint({recode('run_id', raw_row_counts)}) AS raw_rows",
    )


def mart_signal_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident, alert and sample trip IDs for each null-rate breach and spike."""
    workspace_path = _create_workspace_with_history(spark, data_dir)
    config = _build_incident_config(spark, data_dir)
    feed_with_signals = replace(TRIPS, mart_signals=signal_failures)
    report = _run_monitor(
        spark, data_dir, workspace_path, RUN, config, feed_with_signals
    )
    signal_columns = (
        "incident_id",
        TRIP_DATE,
        "signal_value",
        "threshold",
        "sample_keys",
    )
    signals = (
        report.results["signals"]
        .select(*signal_columns)
        .join(report.incidents, "incident_id")
    )
    return signals.join(report.workspace.outbox.read(), "incident_id").selectExpr(
        TRIP_DATE,
        "column_name",
        "incident_id",
        "signal_value",
        "threshold",
        "failure_rate",
        "array_join(sample_keys, ',') AS sample_trip_ids",
        "severity",
        "needs_human_review",
        "created_at",
        "rate_text",
    )


def broken_check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's outcome and incident for a run with four faulty checks added."""
    workspace_path = _create_workspace_with_history(spark, data_dir)
    config = _build_incident_config(spark, data_dir)
    report = _run_monitor(
        spark, data_dir, workspace_path, RUN, config, _with_faulty_checks(TRIPS)
    )
    output_columns = (
        "check_type",
        "check_name",
        "column_name",
        "run_id",
        "outcome",
        "incident_id",
    )
    results = union_all(
        df.select(*output_columns, "note") for df in report.results.values()
    )
    failure_rates = report.incidents.select("incident_id", "failure_rate")
    return results.join(failure_rates, "incident_id", "left").selectExpr(
        *output_columns,
        "failure_rate",
        "note AS error_output",
        f"{literal(report.is_clean)} AS run_clean",
    )


def _with_faulty_checks(feed: Feed) -> Feed:
    """Add faulty checks: two misspelt columns, an unknown type, and a rule that raises on zero."""

    def build_fare_per_mile_rule(args: ExpectationArguments) -> Rule:
        error_expr = "raise_error('A trip without distance has no fare per mile.')"
        return Rule(
            Metric.BAD_ROWS, f"if({args.column} = 0, {error_expr}, FALSE)", args.mostly
        )

    expectations = [
        (expectation.type, expectation.arguments)
        for expectation in feed.suite.expectations
    ]
    suite = Suite.of(
        feed.suite.name,
        *expectations,
        (NOT_NULL, {"column": "fare_amt"}),
        ("expect_column_values_to_rhyme", {"column": "store_and_fwd_flag"}),
        ("fare_per_mile", {"column": "trip_distance"}),
    )
    return replace(
        feed,
        staged_assertions=(*feed.staged_assertions, not_null("cab_colour")),
        suite=suite,
        expectation_types=merge_expectation_types(
            fare_per_mile=build_fare_per_mile_rule
        ),
    )


def _build_incident_config(spark: SparkSession, data_dir: str) -> Handling:
    return Handling(load_model_catalogue(spark, data_dir))


def _create_workspace_with_history(spark: SparkSession, data_dir: str) -> str:
    workspace_path = new_shared_path(spark, "monitor")
    Workspace(spark, workspace_path).incidents.append(
        table(spark, data_dir, "incidents")
    )
    return workspace_path


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace_path: str,
    run: Run,
    config: Handling,
    feed: Feed = TRIPS,
) -> RunReport:
    return run_daily(
        spark, feed, get_table_path(data_dir, "taxi_trips"), workspace_path, run, config
    )
