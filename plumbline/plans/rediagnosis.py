"""Retry model calls for incidents that have only a fallback diagnosis."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from plumbline.functions.sql import is_in, named_columns
from plumbline.operators.retries import schedule_retries
from plumbline.plans.failure_handling import Handling, record_calls
from plumbline.plans.workspace import CALL_SCHEMA, Workspace
from plumbline.records import DIAGNOSIS_FIELDS
from plumbline.sources.tables import snapshot

MAX_CALLS = 3


def get_retry_queue(workspace: Workspace, clock: datetime) -> DataFrame:
    """Build the retry queue from the latest recorded call for each ``incident_id``."""
    latest_call_expr = (
        "max_by(struct(attempt, call_status, replied_at, outcome), attempt)"
    )
    latest_calls = (
        workspace.calls()
        .groupBy("incident_id")
        .agg(*named_columns(last=latest_call_expr))
    )
    return schedule_retries(
        latest_calls.select("incident_id", "last.*"), "incident_id", clock
    )


def retry_diagnoses(
    workspace: Workspace,
    clock: datetime,
    config: Handling,
    max_calls: int = MAX_CALLS,
    states: Collection[str] = ("due",),
) -> int:
    """Retry each queued incident in one of the given ``states`` and return the number retried.

    Prompts are built from the context stored with the first call. Calls are committed per task,
    so a rerun does not repeat them. No incident, log entry or alert is added or changed.
    Without a client this is a no-op and does not consume an attempt.
    """
    if config.client is None:
        return 0
    queue = get_retry_queue(workspace, clock).filter(
        f"next_attempt <= {max_calls} AND {is_in('state', states)}"
    )
    context_df = workspace.diagnoses.read().drop(
        *(CALL_SCHEMA.keys() - {"incident_id", "failure_id"})
    )
    retry_df = snapshot(
        context_df.join(
            queue.selectExpr("incident_id", "next_attempt AS attempt"), "incident_id"
        )
    )
    if retry_count := retry_df.count():
        record_calls(retry_df, clock, config, workspace.retries)
    return retry_count


def get_current_diagnoses(workspace: Workspace) -> DataFrame:
    """Return each incident's ``calls``, ``first_outcome`` and model diagnosis (or first fallback)."""
    fields = ", ".join(["outcome", *DIAGNOSIS_FIELDS])
    agg_exprs = named_columns(
        calls="max(attempt)",
        first_outcome="min_by(outcome, attempt)",
        current=f"min_by(struct({fields}), struct(outcome <> 'diagnosed', attempt))",
    )
    incidents = workspace.calls().groupBy("failure_id", "incident_id").agg(*agg_exprs)
    return incidents.select("*", "current.*").drop("current")
