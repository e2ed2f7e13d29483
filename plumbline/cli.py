"""The command line: one sub-command for each job that a scheduler or a person starts."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from plumbline.operators.alerts import REPORT_URL
from plumbline.operators.attribution import ModelCatalogue
from plumbline.operators.reports import SORT_KEYS, IncidentFilter
from plumbline.operators.retries import RETRY_STATES
from plumbline.operators.staging import stage
from plumbline.plans.alert_delivery import Sending, deliver_alerts
from plumbline.plans.daily_run import run_daily
from plumbline.plans.failure_handling import (
    Handling,
    handle_failures,
    assign_incident_ids,
)
from plumbline.plans.pacing import Pace
from plumbline.plans.rediagnosis import MAX_CALLS, retry_diagnoses
from plumbline.plans.report import write_report_from_store
from plumbline.plans.validation import validate_table
from plumbline.plans.workspace import Workspace
from plumbline.records import FAILURE_REPORT, LOG_LINE, Run
from plumbline.session import build_session
from plumbline.sources.deliveries import SourceMode, read_source
from plumbline.sources.model_clients import HostedClient
from plumbline.sources.models import read_model_files
from plumbline.sources.stores import IncidentLog, IncidentTable
from plumbline.sources.tables import BATCH_BYTES, publish_view
from plumbline.sources.webhooks import DELIVERED, Webhook
from plumbline.streaming.incidents import FailureAlerter, LivePanel, LogLoader
from plumbline.streaming.runner import (
    DEFAULT_INTERVAL,
    read_parquet_stream,
    run_to_completion,
)
from plumbline.streaming.trips import HourlyChecker, MartUpdater, TripStager
from plumbline.trips import TRIPS
from plumbline.trips.checks import RAW_SUITE, STAGED_SUITE_FILE
from plumbline.trips.schema import RAW_TRIP
from plumbline.trips.signals import signal_failures

_INCIDENT_STORES = {"log": IncidentLog, "table": IncidentTable}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a check did not pass or a step broke, else 0."""
    options = _build_parser().parse_args(arguments)
    options.clock = options.fixed_clock or datetime.now(UTC)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    return options.command(build_session(options.master), options)


def run(spark: SparkSession, options: Namespace) -> int:
    """Load, stage and check a trip delivery, and turn each failure into an incident."""
    mode = SourceMode.DIRECT if options.direct else SourceMode.TABLE
    handling = _build_handling_config(spark, options)
    feed = replace(
        TRIPS,
        raw_suite=RAW_SUITE if options.raw_checks else None,
        mart_signals=signal_failures if options.mart_signals else None,
    )
    report = run_daily(
        spark, feed, options.source, options.output, _build_run(options), handling, mode
    )
    for step in report.steps.values():
        rows = "" if step.rows_written is None else f" ({step.rows_written} rows)"
        print(f"{step.name}: {step.outcome}{rows}")
    return 0 if report.is_clean else 1


def validate(spark: SparkSession, options: Namespace) -> int:
    """Evaluate a suite on the staged trips of a delivery, or on any table, and print the report."""
    if options.as_is:
        rows = spark.read.parquet(options.source)
    else:
        raw = read_source(spark, options.source, _build_run(options), TRIPS.row_key)
        rows = stage(raw, TRIPS.staging, options.clock)
    view = "source" if options.as_is else TRIPS.staged_view
    publish_view(rows, view)
    row_key = options.row_key or rows.columns[0]
    summary = validate_table(
        spark, view, row_key, options.suite, options.output, options.run_id
    )
    print(spark.read.text(f"{options.output}/report").first()[0])
    return 0 if summary.first()["success"] else 1


def backlog(spark: SparkSession, options: Namespace) -> int:
    """Turn a table of reported failures into incidents, log lines and alerts."""
    failures = assign_incident_ids(spark.read.parquet(options.source), options.clock)
    workspace = Workspace(spark, options.output)
    handle_failures(
        failures, workspace, options.clock, _build_handling_config(spark, options)
    )
    return 0


def retry(spark: SparkSession, options: Namespace) -> int:
    """Ask the model again about the incidents whose stand-in diagnosis is due for another try."""
    workspace = Workspace(spark, options.output)
    handling = _build_handling_config(spark, options)
    asked = retry_diagnoses(
        workspace, options.clock, handling, options.max_calls, options.states
    )
    print(f"{asked} asked")
    return 0


def send(spark: SparkSession, options: Namespace) -> int:
    """Post the outbox's undelivered messages to the webhook that ALERT_WEBHOOK_URL names."""
    sending = Sending(Webhook(), Pace(options.concurrent_calls), options.max_attempts)
    attempts = deliver_alerts(Workspace(spark, options.output), sending)
    tried, sent = attempts.selectExpr(
        "count(*)", f"count_if(result = '{DELIVERED}')"
    ).first()
    print(f"{sent} sent, {tried - sent} failed")
    return 0 if sent == tried else 1


def report(spark: SparkSession, options: Namespace) -> int:
    """Write the panels of the incident report from the log or the table; print the headline."""
    selection = IncidentFilter(
        *options.dates,
        options.severities,
        options.check_types,
        review_only=options.review_only,
    )
    store = _INCIDENT_STORES[options.store](spark, options.source)
    today = options.clock.astimezone(UTC).date()
    order = (options.sort_by, not options.ascending)
    write_report_from_store(
        store, options.output, today, selection, *order
    ).headline.show()
    return 0


def stream(spark: SparkSession, options: Namespace) -> int:
    """Follow a folder of trips (staging, mart, checks), failures (alerts) or log lines."""
    place = (spark, options.output, None if options.once else options.interval)
    state = {"state_partitions": options.state_partitions}
    match options.job:
        case "staging":
            job = TripStager(*place, _build_run(options), not options.fixed_clock)
            schema = RAW_TRIP
        case "mart":
            job, schema = MartUpdater(*place), RAW_TRIP
        case "checks":
            job = HourlyChecker(*place, run=_build_run(options), **state)
            schema = RAW_TRIP
        case "alerts":
            job = FailureAlerter(
                *place, _build_handling_config(spark, options), options.fixed_clock
            )
            schema = FAILURE_REPORT
        case _:
            job = (
                LivePanel(*place, **state)
                if options.job == "feed"
                else LogLoader(*place)
            )
            schema = LOG_LINE if options.numbered_lines else None
    if schema is None:
        rows = IncidentLog(spark, options.source).follow(options.batch_bytes)
    else:
        rows = read_parquet_stream(
            spark, options.source, schema, batch_bytes=options.batch_bytes
        )
    run_to_completion(job, rows)
    return 0


def _build_run(options: Namespace) -> Run:
    return Run(options.run_id, options.clock)


def _build_handling_config(spark: SparkSession, options: Namespace) -> Handling:
    catalogue = None
    if options.sql_models:
        models = read_model_files(spark, options.sql_models)
        catalogue = ModelCatalogue.of(models, default_model=TRIPS.staged_view)
    return Handling(
        catalogue,
        client=(
            HostedClient(options.model_url, options.model_name)
            if options.model_url
            else None
        ),
        concurrent_calls=options.concurrent_calls,
        report_url=options.report_url,
    )


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="the folder to write into")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--clock", dest="fixed_clock", type=_instant, help="default: now"
    )

    reading = ArgumentParser(add_help=False, parents=[common])
    reading.add_argument("--source", required=True, help="the file or folder to read")

    handling = ArgumentParser(add_help=False)
    handling.add_argument(
        "--sql-models", help="a folder of .sql files to quote in prompts"
    )
    handling.add_argument(
        "--model-url", help="a chat-completions endpoint; needs MODEL_API_KEY"
    )
    handling.add_argument(
        "--model-name", default="", help="the model to ask at that endpoint"
    )
    handling.add_argument(
        "--concurrent-calls", type=int, help="the most calls at a time"
    )
    handling.add_argument(
        "--report-url", default=REPORT_URL, help="where alerts link to"
    )

    parser = ArgumentParser(
        prog="plumbline", description="Data-quality monitoring on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    daily = add(run, reading, handling)
    daily.add_argument(
        "--run-id", required=True, help="repeat it to restart the same run"
    )
    daily.add_argument(
        "--direct", action="store_true", help="stage the file without copying it"
    )
    daily.add_argument(
        "--raw-checks", action="store_true", help="also check the unstaged rows"
    )
    daily.add_argument(
        "--mart-signals", action="store_true", help="watch null rates and spikes"
    )

    check = add(validate, reading)
    check.add_argument("--run-id", default="manual")
    check.add_argument("--suite", default=STAGED_SUITE_FILE, help="a JSON suite")
    check.add_argument(
        "--as-is", action="store_true", help="check the table without staging it"
    )
    check.add_argument(
        "--row-key", help="the column that orders samples; default: the first"
    )

    add(backlog, reading, handling)

    again = add(retry, common, handling)
    again.add_argument(
        "--max-calls", type=int, default=MAX_CALLS, help="per incident, in all"
    )
    again.add_argument(
        "--states", nargs="+", choices=RETRY_STATES, default=["due"], help="whom to ask"
    )

    post = add(send, common)
    post.add_argument("--concurrent-calls", type=int, help="the most calls at a time")
    post.add_argument(
        "--max-attempts", type=int, default=Sending.max_attempts, help="per message"
    )

    panels = add(report, reading)
    panels.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, default=(None, None)
    )
    panels.add_argument("--severities", nargs="+", default=())
    panels.add_argument("--check-types", nargs="+", default=())
    panels.add_argument("--review-only", action="store_true")
    panels.add_argument(
        "--store", choices=_INCIDENT_STORES, default="log", help="what the source is"
    )
    panels.add_argument("--sort-by", choices=SORT_KEYS, default="time")
    panels.add_argument("--ascending", action="store_true")

    follow = add(stream, reading, handling)
    follow.add_argument(
        "job", choices=["staging", "mart", "checks", "alerts", "feed", "load"]
    )
    follow.add_argument("--run-id", default="stream")
    follow.add_argument(
        "--numbered-lines", action="store_true", help="the log is a Parquet table"
    )
    follow.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="the input per batch"
    )
    follow.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    follow.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="the time between batches"
    )
    follow.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )
    return parser
