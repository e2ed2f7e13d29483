"""Daily pipeline: ingest a delivery, stage it, build the mart, run checks, and handle failures."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.feed import Feed
from plumbline.functions.sql import literal
from plumbline.operators.failures import (
    ASSERTION,
    EXPECTATION,
    SIGNAL,
    STEP,
    CheckedTable,
    broken_steps,
    failed_checks,
    with_defaults,
    with_samples,
)
from plumbline.operators.frames import (
    create_constant_df,
    empty_frame,
    union_all,
    with_columns,
)
from plumbline.operators.incidents import incident_id
from plumbline.operators.staging import find_missing_columns, stage
from plumbline.plans.checking import TableChecker
from plumbline.plans.failure_handling import Handling, handle_failures
from plumbline.plans.layers import MART, RAW, STAGED, publish_layers, unpublish_layers
from plumbline.plans.workspace import Workspace
from plumbline.records import Run, Schema
from plumbline.session import SPARK_ERRORS, cut_lineage, run_in_parallel
from plumbline.sources.deliveries import SourceMode, ingest_source
from plumbline.sources.files import exists
from plumbline.sources.tables import overwrite_table

log = logging.getLogger(__name__)

STEP_NAMES = ("ingest", "transform", "assertions", "expectations", "handle_failures")
MAX_ERROR_LENGTH = 3000

# Maps each step that writes check results to the name used in its output path.
RESULT_NAMES = {
    "assertions": "assertion",
    "expectations": "expectation",
    "raw_expectations": "raw_expectation",
    "signals": "signal",
}

_CHECK_KEY = (
    "run_id",
    "table_name",
    "check_type",
    "check_no",
    "check_name",
    "column_name",
)
_RESULT_SCHEMA: Schema = {
    "run_id": "string",
    "checked_at": "timestamp",
    "success": "boolean",
}
_STEP_SCHEMA: Schema = {
    "step_name": "string",
    "outcome": "string",
    "rows_written": "bigint",
    "error_output": "string",
}


@dataclass
class Step:
    """The outcome of a pipeline step: ok, failed (with the tail of its traceback), or skipped."""

    name: str
    outcome: str = "skipped"
    rows_written: int | None = None
    error_output: str | None = None


@dataclass(frozen=True)
class RunReport:
    """The step outcomes, incidents and check results of a daily run.

    ``incidents`` holds this run's rows from the incident table. ``results`` holds the persisted
    check results of each step that wrote any, with an ``incident_id`` on checks that did not pass.
    """

    workspace: Workspace
    steps: dict[str, Step]
    incidents: DataFrame
    results: dict[str, DataFrame]

    @property
    def is_clean(self) -> bool:
        """Whether no step failed and every check ran and passed."""
        return self.steps["handle_failures"].rows_written == 0

    def step_outcomes(self) -> DataFrame:
        """Return one row per step, joined to its incident if the step failed."""
        incident_cols = ("check_name", "check_type", "column_name", "failure_rate")
        step_incidents = self.incidents.filter(f"check_type = '{STEP}'")
        return (
            create_constant_df(
                self.workspace.spark, map(astuple, self.steps.values()), _STEP_SCHEMA
            )
            .join(
                step_incidents.selectExpr("check_name AS step_name", *incident_cols),
                "step_name",
                "left",
            )
            .select(
                "step_name", "outcome", "rows_written", *incident_cols, "error_output"
            )
        )


def run_daily(
    spark: SparkSession,
    feed: Feed,
    source: str,
    folder: str,
    run: Run,
    config: Handling = Handling(),
    mode: SourceMode = SourceMode.TABLE,
) -> RunReport:
    """Run the monitoring pipeline for one delivery, writing to ``folder``. Safe to rerun.

    A check that fails or cannot run is recorded as an incident without aborting the run. The same
    applies to a failed step, whose downstream steps are skipped. The assertions are the exception:
    they are still attempted after a failed transform, because missing tables are reported as a
    separate incident. Views and check results from earlier runs are replaced or cleared.
    """
    pipeline = _DailyRun(Workspace(spark, folder), feed, run)
    unpublish_layers(spark, feed)
    if (raw_df := pipeline.ingest(source, mode)) is not None:
        independent_steps = (
            pipeline.transform,
            pipeline.expect,
            pipeline.expect_of_raw,
        )
        run_in_parallel(spark, *(partial(step, raw_df) for step in independent_steps))
        run_in_parallel(
            spark, pipeline.assert_layers, partial(pipeline.watch_mart, raw_df)
        )
    pipeline.clear_stale_results()
    incidents = pipeline.handle_failures(config)
    return RunReport(pipeline.workspace, pipeline.steps, incidents, pipeline.results)


class _DailyRun:
    """Implements the steps of one run and tracks their outcomes and check results."""

    def __init__(self, workspace: Workspace, feed: Feed, run: Run):
        self.workspace = workspace
        self.feed = feed
        self.run = run
        optional_steps = {
            "raw_expectations": feed.raw_suite,
            "signals": feed.mart_signals,
        }
        step_names = [
            *STEP_NAMES[:-1],
            *filter(optional_steps.get, optional_steps),
            STEP_NAMES[-1],
        ]
        self.steps = {name: Step(name) for name in step_names}
        self.results: dict[str, DataFrame] = {}
        self._tables: dict[str, CheckedTable] = {}
        self._checkers: dict[str, TableChecker] = {}

    def ingest(self, source: str, mode: SourceMode) -> DataFrame | None:
        spark = self.workspace.spark
        raw_path = self.workspace.raw_path
        with self._attempt("ingest") as step:
            load = ingest_source(
                spark, source, raw_path, self.run, mode, self.feed.row_key
            )
            step.rows_written = load.row_count
            return load.rows
        return None

    def transform(self, raw_df: DataFrame) -> None:
        with self._attempt("transform"):
            mart_df = publish_layers(
                raw_df, self.feed, self.run, self.workspace.mart_path
            ).mart
            self._tables[MART] = CheckedTable(MART, mart_df, self.feed.mart_key)
            self._checkers[MART] = TableChecker(mart_df, self.feed.mart_assertions)

    def expect(self, raw_df: DataFrame) -> None:
        feed = self.feed
        if find_missing_columns(raw_df, feed.staging.fields):
            return
        with self._attempt("expectations") as step:
            staged_df = stage(raw_df, feed.staging, self.run.clock)
            self._tables[STAGED] = CheckedTable(STAGED, staged_df, feed.row_key)
            checker = self._checkers[STAGED] = TableChecker(
                staged_df, feed.staged_assertions
            )
            results = checker.expectation_results(feed.suite, feed.expectation_types)
            self._store(step, EXPECTATION, {STAGED: results})

    def expect_of_raw(self, raw_df: DataFrame) -> None:
        feed = self.feed
        if feed.raw_suite is None:
            return
        with self._attempt("raw_expectations") as step:
            self._tables[RAW] = CheckedTable(RAW, raw_df, feed.row_key)
            results = TableChecker(raw_df).expectation_results(
                feed.raw_suite, feed.expectation_types
            )
            self._store(step, EXPECTATION, {RAW: results})

    def assert_layers(self) -> None:
        feed, layer_names = self.feed, (STAGED, MART)
        with self._attempt("assertions") as step:
            if not self._checkers.keys() >= set(layer_names):
                raise LookupError(
                    f"This run has no {feed.staged_view} and no {feed.mart_table}."
                )
            jobs = (self._checkers[name].assertion_results for name in layer_names)
            self._store(
                step,
                ASSERTION,
                dict(zip(layer_names, run_in_parallel(self.workspace.spark, *jobs))),
            )

    def watch_mart(self, raw_df: DataFrame) -> None:
        if self.feed.mart_signals is None or MART not in self._tables:
            return
        with self._attempt("signals") as step:
            self._store(
                step,
                SIGNAL,
                {MART: self.feed.mart_signals(raw_df, self._tables[MART].rows)},
            )

    def clear_stale_results(self) -> None:
        spark = self.workspace.spark
        for step_name in RESULT_NAMES.keys() - self.results.keys():
            if exists(
                spark, path := self.workspace.results_path(RESULT_NAMES[step_name])
            ):
                with suppress(FileExistsError):
                    overwrite_table(empty_frame(spark, _RESULT_SCHEMA), path)

    def handle_failures(self, config: Handling) -> DataFrame:
        """Publish and return incidents. Errors here require a rerun: no later step can report them."""
        errors = {
            name: step.error_output
            for name, step in self.steps.items()
            if step.error_output
        }
        check_failures = (failed_checks(results) for results in self.results.values())
        combined_df = union_all(
            [broken_steps(self.workspace.spark, errors), *check_failures]
        )
        failures = with_columns(
            self._with_signal_samples(self._identified(self._sampled(combined_df))),
            created_at=literal(self.run.clock),
            failure_id="bigint(NULL)",
        )
        handle_failures(with_defaults(failures), self.workspace, self.run.clock, config)
        failure_count = failures.count()
        self.steps["handle_failures"] = Step("handle_failures", "ok", failure_count)
        # Try today's date first. Only a rerun on a different date has incidents outside it.
        table = self.workspace.incidents
        today = self.run.today
        incidents = table.read_dates(today, today).join(
            failures, "incident_id", "left_semi"
        )
        return (
            incidents
            if incidents.count() == failure_count
            else table.matching(failures)
        )

    def _store(
        self, step: Step, check_type: str, results: dict[str, DataFrame]
    ) -> None:
        labelled_df = union_all(
            with_columns(
                df, table_name=literal(table_name), check_type=literal(check_type)
            )
            for table_name, df in results.items()
        )
        output_df = with_columns(
            self._identified(labelled_df),
            incident_id="if(success, NULL, incident_id)",
            checked_at=literal(self.run.clock),
        )
        path = self.workspace.results_path(RESULT_NAMES[step.name])
        self.results[step.name] = overwrite_table(output_df, path)

    def _identified(self, checks: DataFrame) -> DataFrame:
        checks_with_run_id = with_columns(checks, run_id=literal(self.run.run_id))
        return with_columns(checks_with_run_id, incident_id=incident_id(*_CHECK_KEY))

    def _sampled(self, failures: DataFrame) -> DataFrame:
        """Attach sample rows for diagnosis, skipping the scan if all failures are already diagnosed.

        Sampling reads unchecked columns and may fail. If so, return the failures without samples.
        """
        diagnoses = self.workspace.diagnoses
        if not (
            diagnoses.exists()
            and diagnoses.lacking(self._identified(failures)).isEmpty()
        ):
            try:
                return cut_lineage(with_samples(failures, list(self._tables.values())))
            except SPARK_ERRORS as error:
                log.error("Could not take samples: %s", _format_error(error))
        return with_samples(failures, tables=[])

    def _with_signal_samples(self, failures: DataFrame) -> DataFrame:
        if "signals" not in self.results:
            return failures
        signal_samples = self.results["signals"].selectExpr(
            "incident_id", "sample_bad_rows AS brought"
        )
        joined_df = failures.join(signal_samples, "incident_id", "left")
        return with_columns(
            joined_df, sample_bad_rows="nvl(brought, sample_bad_rows)"
        ).drop("brought")

    @contextmanager
    def _attempt(self, step_name: str) -> Iterator[Step]:
        """Record the step's outcome, logging and suppressing exceptions so the run continues."""
        step = self.steps[step_name]
        try:
            yield step
        except Exception as error:
            step.outcome, step.error_output = "failed", _format_error(error)
            log.error("Step %s failed: %s", step_name, step.error_output)
        else:
            step.outcome = "ok"


def _format_error(error: Exception) -> str:
    """Return the tail of the traceback, dropping JVM frames so the message survives truncation."""
    lines = "".join(traceback.format_exception(error)).splitlines()
    return "\n".join(line for line in lines if not line.startswith("\t"))[
        -MAX_ERROR_LENGTH:
    ]
