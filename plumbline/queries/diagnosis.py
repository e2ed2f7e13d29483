"""Queries that diagnose the failure backlog and create incidents and alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.alerts import build_alert_messages
from plumbline.operators.diagnosis import diagnose, parse_replies
from plumbline.operators.frames import ensure_parallelism
from plumbline.operators.incidents import build_incident_records
from plumbline.operators.retries import RETRY_STATES, build_retry_queue
from plumbline.plans.alert_delivery import (
    Sending,
    deliver_alerts,
    deliver_with_retries,
    get_delivery_states,
)
from plumbline.plans.failure_handling import (
    Handling,
    handle_failures,
    assign_incident_ids,
    record_diagnoses,
)
from plumbline.plans.rediagnosis import retry_diagnoses, get_current_diagnoses
from plumbline.plans.workspace import Workspace
from plumbline.queries.inputs import (
    RUN,
    load_model_catalogue,
    load_reported_failures,
    table,
)
from plumbline.records import DIAGNOSIS_FIELDS, INCIDENT
from plumbline.session import cut_lineage, new_shared_path
from plumbline.sources.model_clients import HostedClient, ReplayClient
from plumbline.sources.webhooks import ReplaySender

MODEL_URL_SETTING = "spark.plumbline.model.url"
MODEL_NAME_SETTING = "spark.plumbline.model.name"
MODEL_CALLS_SETTING = "spark.plumbline.model.concurrentCalls"

_CALL = ["failure_id", "attempt"]
_ANSWERED = "call_status = 'ok'"


def parse_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip code fences from each successful call's reply and check that it is a JSON object."""
    return parse_replies(_load_model_calls(spark, data_dir, _ANSWERED)).selectExpr(
        *_CALL,
        "cleaned_text",
        "answer IS NOT NULL AS parsed",
        "array_join(array_sort(map_keys(answer)), ',') AS field_names",
    )


def validate_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each parseable reply to the five diagnosis fields, applying safe defaults."""
    diagnoses = diagnose(_load_model_calls(spark, data_dir, _ANSWERED)).filter(
        "outcome = 'diagnosed'"
    )
    return diagnoses.select(*_CALL, *DIAGNOSIS_FIELDS)


def fallback_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback diagnosis for each call that failed or had an unparseable reply."""
    fallbacks = diagnose(_load_model_calls(spark, data_dir)).filter(
        "outcome <> 'diagnosed'"
    )
    return fallbacks.select(*_CALL, "outcome", *DIAGNOSIS_FIELDS)


def diagnose_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each failure by replaying recorded model calls and return the stored results."""
    diagnoses = _diagnose_backlog(spark, data_dir, build_replay_config(spark, data_dir))
    return diagnoses.select("failure_id", "outcome", *DIAGNOSIS_FIELDS)


def diagnose_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each failure using the hosted model configured by ``spark.plumbline.model.*``.

    If the endpoint or API key is missing, no requests are sent, ``call_status`` reports this,
    and every failure gets the fallback diagnosis.
    """
    url = spark.conf.get(MODEL_URL_SETTING, "")
    model = spark.conf.get(MODEL_NAME_SETTING, "")
    concurrency = int(spark.conf.get(MODEL_CALLS_SETTING, "0")) or None
    handling = Handling(client=HostedClient(url, model), concurrent_calls=concurrency)
    diagnoses = _diagnose_backlog(spark, data_dir, handling)
    return diagnoses.select("failure_id", "call_status", "outcome", *DIAGNOSIS_FIELDS)


def diagnosis_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures that have only a fallback diagnosis, with their next retry times."""
    calls = table(spark, data_dir, "model_replies")
    return build_retry_queue(load_reported_failures(spark, data_dir), calls, RUN.clock)


def incident_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the incidents that the backlog would create, without sending alerts."""
    return build_incident_records(
        _diagnose_backlog(spark, data_dir, build_replay_config(spark, data_dir))
    )


def failures_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog and return the incidents added to the table, log and outbox."""
    handling = replace(
        build_replay_config(spark, data_dir),
        catalogue=load_model_catalogue(spark, data_dir),
    )
    workspace = _process_backlog(spark, data_dir, handling)
    id_mapping = workspace.diagnoses.read().select("failure_id", "incident_id")
    return id_mapping.join(workspace.incidents.read(), "incident_id").select(
        "failure_id", *INCIDENT
    )


def incident_rediagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry all fallback diagnoses and return each incident's current diagnosis.

    Each failure gets at most three calls in total. Every pass is a separate job that resumes
    from the stored calls.
    """
    catalogue = load_model_catalogue(spark, data_dir)
    handling = replace(
        build_replay_config(spark, data_dir), catalogue=catalogue, replay_in_order=True
    )
    workspace = _process_backlog(spark, data_dir, handling)
    while retry_diagnoses(workspace, RUN.clock, handling, states=RETRY_STATES):
        continue
    return get_current_diagnoses(workspace)


def alert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a chat message payload for every incident to the outbox and return its contents."""
    return _build_outbox_workspace(spark, data_dir).outbox.read()


def outbox_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's delivery state after up to three attempts against a replayed webhook.

    Delivery stops after the first pass and then resumes from the stored results.
    """
    workspace = _build_outbox_workspace(spark, data_dir)
    config = Sending(
        ReplaySender(), recorded_answers=table(spark, data_dir, "webhook_answers")
    )
    deliver_alerts(workspace, config)
    deliver_with_retries(workspace, config)
    return get_delivery_states(workspace)


def build_replay_config(spark: SparkSession, data_dir: str) -> Handling:
    """Build a config that replays each failure's last recorded call in place of a live model."""
    return Handling(
        client=ReplayClient(), recorded_calls=table(spark, data_dir, "model_replies")
    )


def _load_model_calls(
    spark: SparkSession, data_dir: str, condition: str = "TRUE"
) -> DataFrame:
    return ensure_parallelism(
        table(spark, data_dir, "model_replies").filter(condition).dropDuplicates(_CALL)
    )


def _load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_incident_ids(table(spark, data_dir, "check_failures"), RUN.clock)


def _process_backlog(
    spark: SparkSession, data_dir: str, handling: Handling
) -> Workspace:
    workspace = Workspace(spark, new_shared_path(spark, "backlog"))
    workspace.incidents.append(table(spark, data_dir, "incidents"))
    handle_failures(_load_backlog(spark, data_dir), workspace, RUN.clock, handling)
    return workspace


def _build_outbox_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, new_shared_path(spark, "alerts"))
    workspace.outbox.add_missing(
        build_alert_messages(table(spark, data_dir, "incidents"))
    )
    return workspace


def _diagnose_backlog(
    spark: SparkSession, data_dir: str, handling: Handling
) -> DataFrame:
    diagnoses_table = Workspace(spark, new_shared_path(spark, "diagnoses")).diagnoses
    failures = _load_backlog(spark, data_dir)
    incidents = table(spark, data_dir, "incidents")
    handling = replace(handling, catalogue=load_model_catalogue(spark, data_dir))
    return record_diagnoses(
        cut_lineage(failures), incidents, RUN.clock, handling, diagnoses_table
    )
