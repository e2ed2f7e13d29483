"""Diagnose failures and idempotently publish them as incidents, log entries and alerts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from plumbline.functions.sql import literal
from plumbline.operators.alerts import REPORT_URL, build_alert_messages
from plumbline.operators.attribution import ModelCatalogue
from plumbline.operators.context import (
    with_prompt,
    with_context_text,
    with_trend_and_owner,
)
from plumbline.operators.diagnosis import ask_model, diagnose, with_recorded_reply
from plumbline.operators.failures import deduplicate_failures
from plumbline.operators.frames import with_columns
from plumbline.operators.incidents import incident_id, build_incident_records
from plumbline.operators.joins import prefilter_by_keys
from plumbline.operators.trends import get_trend_start
from plumbline.plans.pacing import CALLS_PER_TASK, Pace
from plumbline.plans.workspace import Workspace
from plumbline.session import cut_lineage, run_in_parallel
from plumbline.sources.model_clients import ModelClient
from plumbline.sources.stores import AppendOnlyTable, BatchJournal

OUTPUTS = ("incidents", "log", "outbox")


@dataclass(frozen=True)
class Handling:
    """Settings for failure diagnosis and alerting.

    Prompts include SQL from ``catalogue``. Without a ``client``, every failure gets the fallback
    diagnosis. With one, ``concurrent_calls`` limits concurrency, and a crash loses at most
    ``calls_per_task`` calls per running task. For a replay client, ``recorded_calls`` are joined to
    the failures: the latest call per failure, or the matching attempt with ``replay_in_order``.
    Omit the outbox from ``outputs`` to disable alerts.
    """

    catalogue: ModelCatalogue | None = None
    client: ModelClient | None = None
    concurrent_calls: int | None = None
    recorded_calls: DataFrame | None = None
    report_url: str = REPORT_URL
    outputs: Collection[str] = OUTPUTS
    calls_per_task: int = CALLS_PER_TASK
    replay_in_order: bool = False

    @property
    def pace(self) -> Pace:
        """The concurrency and batching settings for model calls."""
        return Pace(self.concurrent_calls, self.calls_per_task)


def assign_incident_ids(
    reports: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Deduplicate reported failures and assign one incident ID per ``failure_id``.

    ``created_at`` defaults to each failure's ``reported_at``.
    """
    return with_columns(
        deduplicate_failures(reports),
        incident_id=incident_id("failure_id"),
        created_at=literal(created_at) if created_at else "reported_at",
    )


def handle_failures(
    failures: DataFrame,
    workspace: Workspace,
    clock: datetime,
    config: Handling,
    same_dates: bool = False,
) -> None:
    """Diagnose the failures (one row per ``incident_id``) and publish their incidents.

    The job is safe to interrupt and rerun: ``workspace.receipts`` tracks each failure's status.
    Failures that were started but not completed indicate an interrupted attempt, in which case its
    diagnoses are reused and only missing rows are appended to each output. Otherwise, only the
    status store is checked for already processed failures.

    Set ``same_dates`` if a resubmitted failure always has the same ``created_at``.
    """
    status_store = workspace.receipts
    diagnoses = workspace.diagnoses
    if status_store.exists():
        failures = cut_lineage(status_store.unfinished(failures, same_dates))
    else:
        failures = cut_lineage(with_columns(failures, begun="FALSE"))
    pending_count, is_resuming = failures.selectExpr(
        "count(*)", "bool_or(begun)"
    ).first()
    if not pending_count:
        return
    today = clock.astimezone(UTC).date()
    history = workspace.incidents.read_dates(get_trend_start(today), today)
    status_store.issue(failures.filter("NOT begun"), done=False)
    if is_resuming:
        if not (undiagnosed_df := cut_lineage(diagnoses.lacking(failures))).isEmpty():
            record_diagnoses(undiagnosed_df, history, clock, config, diagnoses)
        incidents = cut_lineage(build_incident_records(diagnoses.matching(failures)))
    else:
        diagnosed_df = record_diagnoses(failures, history, clock, config, diagnoses)
        incidents = build_incident_records(diagnosed_df)
    _publish(incidents, workspace, config, is_resuming)


def record_diagnoses(
    failures: DataFrame,
    history: DataFrame,
    clock: datetime,
    config: Handling,
    journal: BatchJournal,
) -> DataFrame:
    """Make the first model call for each materialized failure and return the persisted diagnoses."""
    first_attempts = with_columns(failures, attempt="1")
    catalogue = config.catalogue
    context_df = with_trend_and_owner(
        first_attempts, failures, history, catalogue, clock, "incident_id"
    )
    return record_calls(context_df, clock, config, journal)


def record_calls(
    context_df: DataFrame, clock: datetime, config: Handling, journal: BatchJournal
) -> DataFrame:
    """Call the model for failures enriched with trend and owner, committing results per task.

    Model SQL and prompts are added only after the failures have been repartitioned into tasks.
    """
    concurrency, batches = config.pace, [context_df]
    if config.client is not None:
        row_count = context_df.count()
        if config.recorded_calls is not None:
            calls = prefilter_by_keys(config.recorded_calls, context_df, "failure_id")
            context_df = with_recorded_reply(context_df, calls, config.replay_in_order)
        batches = concurrency.waves(context_df, row_count)

    def diagnose_batch(batch_df: DataFrame) -> DataFrame:
        prompts = with_prompt(
            with_context_text(batch_df, config.catalogue, clock, "incident_id")
        )
        responses = ask_model(prompts, config.client, concurrency.threads)
        return with_columns(diagnose(responses), replied_at=literal(clock))

    return journal.record_each(map(diagnose_batch, batches))


def _publish(
    incidents: DataFrame, workspace: Workspace, config: Handling, is_resuming: bool
) -> None:
    """Write the outputs in parallel. If one fails, the others finish before its error is raised."""

    def make_writer(store: AppendOnlyTable, df: DataFrame) -> Callable[[], None]:
        return partial(store.add_missing if is_resuming else store.append, df)

    writers = {
        "incidents": make_writer(workspace.incidents, incidents),
        "log": make_writer(workspace.log, incidents),
        "outbox": make_writer(
            workspace.outbox, build_alert_messages(incidents, config.report_url)
        ),
    }
    run_in_parallel(workspace.spark, *(writers[output] for output in config.outputs))
    if set(config.outputs) == set(OUTPUTS):
        workspace.receipts.issue(incidents, done=True)
