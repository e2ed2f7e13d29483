"""Deliver alerts from the outbox in a separate job, so a chat outage cannot affect a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from plumbline.functions.sql import named_columns
from plumbline.operators.calls import call_for_each_row
from plumbline.operators.frames import empty_frame
from plumbline.plans.pacing import Pace
from plumbline.plans.workspace import DELIVERY_SCHEMA, SEND_RESULT_SCHEMA, Workspace
from plumbline.session import cut_lineage
from plumbline.sources import webhooks
from plumbline.sources.webhooks import DELIVERED, WebhookRequest, Sender, try_to_send

cloudpickle.register_pickle_by_value(webhooks)


@dataclass(frozen=True)
class Sending:
    """Sender, concurrency and retry settings for alert delivery.

    Without a ``sender``, nothing is sent and messages remain in the outbox. ``recorded_answers``
    holds recorded responses, which are joined to the messages for a sender that replays them.
    """

    sender: Sender | None = None
    pace: Pace = Pace()
    max_attempts: int = 3
    recorded_answers: DataFrame | None = None


def deliver_alerts(workspace: Workspace, config: Sending) -> DataFrame:
    """Make one attempt per undelivered message with attempts remaining, and return the results.

    A failed message does not block others. Each task persists its results on completion, so a
    restarted job skips recorded attempts. Only messages from unfinished tasks are sent twice.
    """
    spark, sender = workspace.spark, config.sender
    if sender is None:
        return empty_frame(spark, DELIVERY_SCHEMA)
    pending_df = cut_lineage(
        workspace.outbox.read()
        .select("incident_id")
        .join(get_delivery_states(workspace), "incident_id", "left")
        .filter(f"outcome IS DISTINCT FROM '{DELIVERED}'")
        .selectExpr("incident_id", "coalesce(attempts, 0) + 1 AS attempt")
        .filter(f"attempt <= {config.max_attempts}")
    )
    if not (pending_count := pending_df.count()):
        return empty_frame(spark, DELIVERY_SCHEMA)
    if config.recorded_answers is not None:
        pending_df = _with_recorded_response(pending_df, config.recorded_answers)
    columns = ["payload", *getattr(sender, "columns", ())]
    messages_df = workspace.outbox.read().join(pending_df, "incident_id")

    def send(row: dict) -> dict:
        return try_to_send(sender, WebhookRequest(row.pop("payload"), row))

    requests_df = messages_df.select(
        *dict.fromkeys(["incident_id", "attempt", *columns])
    )
    return workspace.deliveries.record_each(
        call_for_each_row(
            batch_df, columns, send, SEND_RESULT_SCHEMA, config.pace.threads
        )
        for batch_df in config.pace.waves(requests_df, pending_count)
    )


def deliver_with_retries(workspace: Workspace, config: Sending) -> None:
    """Repeat ``deliver_alerts`` until every message is delivered or out of attempts."""
    while not deliver_alerts(workspace, config).isEmpty():
        continue


def get_delivery_states(workspace: Workspace) -> DataFrame:
    """Return the attempt count, result history and latest outcome for each attempted alert."""
    aggregations = named_columns(
        attempts="max(attempt)",
        results="array_join(sort_array(collect_set(struct(attempt, result))).result, ',')",
        outcome="max_by(result, attempt)",
        http_status="max_by(http_status, attempt)",
        delivered_at=f"min(answered_at) FILTER (WHERE result = '{DELIVERED}')",
    )
    return workspace.deliveries.read().groupBy("incident_id").agg(*aggregations)


def _with_recorded_response(
    pending_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Join each attempt to its first recorded response. Deduplicating also reduces key skew."""
    first_response = "min_by(struct(http_status, wait_ms, answered_at), answer_id)"
    deduplicated_df = responses_df.groupBy("incident_id", "attempt").agg(
        *named_columns(recorded=first_response)
    )
    return pending_df.join(deduplicated_df, ["incident_id", "attempt"], "left")
