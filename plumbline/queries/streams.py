"""Streaming queries. Each replays its input table in two runs, with a restart in between."""

from __future__ import annotations

from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.reports import daily_counts, headline_figures
from plumbline.plans.report import SUMMARY_COLUMNS
from plumbline.queries.diagnosis import build_replay_config
from plumbline.queries.inputs import RUN, get_table_path
from plumbline.records import FAILURE_REPORT, LOG_LINE
from plumbline.session import new_shared_path
from plumbline.streaming.incidents import FailureAlerter, LivePanel, LogLoader
from plumbline.streaming.runner import StreamJob, replay
from plumbline.streaming.trips import HourlyChecker, MartUpdater, TripStager
from plumbline.trips.schema import RAW_TRIP, TRIP_KEY

# State is small: these aggregates have one row per day, hour or check type.
STATE_PARTITIONS = 4

_SCHEMAS = {
    "incident_lines": LOG_LINE,
    "check_failures": FAILURE_REPORT,
    "taxi_trips": RAW_TRIP,
}

Job = TypeVar("Job", bound=StreamJob)


def incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per day and severity, updated incrementally from the log."""
    return _replay_stream(
        spark, data_dir, "incident_lines", LivePanel, panel=daily_counts
    ).read()


def incident_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per check type, updated incrementally from the log."""
    compute_kpis = partial(headline_figures, by=["check_type"])
    kpis = _replay_stream(
        spark, data_dir, "incident_lines", LivePanel, panel=compute_kpis
    ).read()
    return kpis.select("check_type", *SUMMARY_COLUMNS)


def incident_stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a deduplicated table, keeping the first line for each incident."""
    return _replay_stream(spark, data_dir, "incident_lines", LogLoader).read()


def failure_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create incidents from streamed failures and return the outbox, one alert per incident."""
    config = build_replay_config(spark, data_dir)
    workspace = _replay_stream(
        spark,
        data_dir,
        "check_failures",
        FailureAlerter,
        handling=config,
        clock=RUN.clock,
    ).workspace
    alerts = workspace.outbox.read().join(workspace.diagnoses.read(), "incident_id")
    return alerts.select(
        "failure_id",
        "incident_id",
        "check_name",
        "column_name",
        "outcome",
        "severity",
        "needs_human_review",
        "header_text",
        "button_style",
        "created_at",
    )


def trip_stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed trip with its destination: the staged table or the quarantine."""
    stager = _replay_stream(spark, data_dir, "taxi_trips", TripStager, run=RUN)
    staged_df = stager.read("staged").selectExpr(
        TRIP_KEY,
        "'staged' AS destination",
        "NULL AS reasons",
        "pickup_datetime",
        "fare_amount",
    )
    rejected_df = stager.read("quarantine").selectExpr(
        TRIP_KEY, "'quarantine'", "reasons", "tpep_pickup_datetime", "fare_amount"
    )
    return staged_df.union(rejected_df)


def trip_stream_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart, updated from streamed trips and corrected for late-arriving data."""
    return _replay_stream(spark, data_dir, "taxi_trips", MartUpdater).mart.read()


def trip_stream_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range expectation results per pickup hour, updated from streamed trips."""
    return (
        _replay_stream(spark, data_dir, "taxi_trips", HourlyChecker, run=RUN)
        .read()
        .drop("check_no")
    )


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_type: type[Job],
    **job_kwargs: Any,
) -> Job:
    job_path = new_shared_path(spark, "stream")
    job = job_type(spark, job_path, state_partitions=STATE_PARTITIONS, **job_kwargs)
    replay(job, get_table_path(data_dir, table_name), _SCHEMAS[table_name])
    return job
