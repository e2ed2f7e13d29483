"""Tests for model and webhook calls: concurrency, crash recovery and retries. All URLs are fake."""

import contextlib
import json
import time
import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from plumbline.operators.alerts import build_alert_messages
from plumbline.operators.attribution import ModelCatalogue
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
)
from plumbline.plans.pacing import Pace
from plumbline.plans.rediagnosis import (
    retry_diagnoses,
    get_current_diagnoses,
    get_retry_queue,
)
from plumbline.plans.workspace import Workspace
from plumbline.queries.diagnosis import incident_rediagnosis
from plumbline.queries.diagnosis_sql import DIAGNOSES_AFTER_RETRIES
from plumbline.session import SPARK_ERRORS
from plumbline.sources.stores import BatchJournal
from plumbline.sources.webhooks import (
    WebhookResponse,
    WebhookRequest,
    Webhook,
    try_to_send,
)
from tests.support import (
    RUN,
    assert_matches_sql,
    failures,
    create_df,
    incidents,
    plan_of,
    rows,
)


@pytest.fixture
def workspace(spark, tmp_path):
    (tmp_path / "calls").mkdir()
    return Workspace(spark, f"{tmp_path}/outputs")


def backlog(spark, num_failures):
    return assign_incident_ids(failures(spark, *[{}] * num_failures), RUN.clock)


def test_restart_after_crash_does_not_repeat_persisted_calls(
    spark, tmp_path, workspace
):
    def client(request):
        if (
            len(list(Path(tmp_path, "calls").iterdir())) >= 20
            and not (tmp_path / "fixed").exists()
        ):
            raise KeyboardInterrupt
        Path(
            tmp_path, "calls", f"{request.details['failure_id']}-{uuid.uuid4().hex}"
        ).touch()
        return "{}"

    client.columns = ["failure_id"]
    config = Handling(client=client, concurrent_calls=1, calls_per_task=8)
    with pytest.raises(SPARK_ERRORS):
        handle_failures(backlog(spark, 40), workspace, RUN.clock, config)
    persisted_ids = rows(workspace.diagnoses.read(), "string(failure_id)")
    assert 0 < len(persisted_ids) <= 20

    (tmp_path / "fixed").touch()
    handle_failures(backlog(spark, 40), workspace, RUN.clock, config)
    call_counts = Counter(
        file.name.partition("-")[0] for file in (tmp_path / "calls").iterdir()
    )
    assert len(call_counts) == 40 and {
        call_counts[key] for (key,) in persisted_ids
    } == {1}
    assert rows(workspace.outbox.read(), "incident_id") == rows(
        backlog(spark, 40), "incident_id"
    )


def test_model_calls_run_concurrently_up_to_limit(spark, workspace):
    def client(_request):
        start = time.time()
        time.sleep(0.1)
        return json.dumps({"root_cause": json.dumps([start, time.time()])})

    config = Handling(client=client, concurrent_calls=3)
    handle_failures(backlog(spark, 12), workspace, RUN.clock, config)
    spans = [
        json.loads(span) for (span,) in rows(workspace.incidents.read(), "root_cause")
    ]
    assert max(sum(start <= ts < end for start, end in spans) for ts, _ in spans) == 3


def test_model_sql_is_joined_after_last_shuffle(spark, workspace, monkeypatch):
    def capture_plans(journal, batches):
        plans.extend(map(plan_of, batches))
        return journal.read()

    plans = []
    models_df = create_df(
        spark, "model_name string, model_sql string", [("m", "select fare")]
    )
    monkeypatch.setattr(BatchJournal, "record_each", capture_plans)
    config = Handling(
        ModelCatalogue.of(models_df, "m"), lambda _request: "{}", concurrent_calls=16
    )
    handle_failures(backlog(spark, 3), workspace, RUN.clock, config)
    post_shuffle, _, subplan = plans[0].partition("Exchange hashpartitioning")
    pre_shuffle = subplan.rpartition("BroadcastExchange")[0]
    assert (
        "model_sql" in post_shuffle
        and "model_name" in pre_shuffle
        and "model_sql" not in pre_shuffle
    )


def test_fallback_diagnosis_is_retried_after_cooldown_without_duplicate_alert(
    spark, workspace
):
    def client(request):
        failure_id, attempt = request.details.values()
        if attempt < failure_id:
            raise HTTPError("https://example.com", 429, "slow down", None, None)
        return json.dumps(
            {"severity": "critical", "suggested_fix": request.prompt[:330]}
        )

    client.columns = ["failure_id", "attempt"]
    config = Handling(client=client)
    handle_failures(backlog(spark, 4), workspace, RUN.clock, config)
    published = rows(workspace.incidents.read()), rows(workspace.outbox.read())
    assert rows(get_retry_queue(workspace, RUN.clock), "state") == [("waiting",)] * 3
    assert retry_diagnoses(workspace, RUN.clock + timedelta(days=1), Handling()) == 0

    retry_times = [
        RUN.clock + timedelta(minutes=minutes) for minutes in (0, 1, 2, 3, 600)
    ]
    assert [retry_diagnoses(workspace, ts, config) for ts in retry_times] == [
        0,
        3,
        0,
        2,
        0,
    ]
    has_prompt_expr = "contains(suggested_fix, 'Column:        fare')"
    assert rows(
        get_current_diagnoses(workspace),
        "failure_id",
        "calls",
        "severity",
        has_prompt_expr,
    ) == [
        (1, 1, "critical", True),
        (2, 2, "critical", True),
        (3, 3, "critical", True),
        (4, 3, "warning", False),
    ]
    assert (
        rows(workspace.incidents.read()),
        rows(workspace.outbox.read()),
    ) == published


def test_replayed_retries_match_sql(spark, small_tables):
    diagnoses_df = incident_rediagnosis(spark, small_tables)
    assert_matches_sql(
        diagnoses_df.drop("incident_id"), DIAGNOSES_AFTER_RETRIES, small_tables
    )
    assert len(set(rows(diagnoses_df, "incident_id"))) == diagnoses_df.count()


def test_only_failed_messages_are_retried(spark, workspace):
    def fail_second_incident(message):
        if "`i2`" in message.payload:
            raise HTTPError(
                "https://example.com/made-up-secret", 503, "down", None, None
            )

    def run_delivery(sender):
        return rows(
            deliver_alerts(workspace, Sending(sender, Pace(2))).drop("answered_at")
        )

    workspace.outbox.append(build_alert_messages(incidents(spark, {}, {})))
    assert run_delivery(None) == []
    assert run_delivery(fail_second_incident) == [
        ("i1", 1, "delivered", None, None),
        ("i2", 1, "http_error", 503, "HTTPError"),
    ]
    assert run_delivery(lambda _message: WebhookResponse(204)) == [
        ("i2", 2, "delivered", 204, None)
    ]
    assert run_delivery(fail_second_incident) == []


def test_delivery_stops_after_max_attempts(spark, workspace):
    workspace.outbox.append(build_alert_messages(incidents(spark, *[{}] * 5)))
    config = Sending(
        lambda _message: WebhookResponse(500), Pace(1, calls_per_task=2), max_attempts=2
    )
    deliver_with_retries(workspace, config)
    states = rows(get_delivery_states(workspace).drop("incident_id"))
    assert states == [(2, "http_error,http_error", "http_error", 500, None)] * 5


@pytest.mark.parametrize(
    ("error", "result"),
    [
        (TimeoutError(), "timeout"),
        (URLError(TimeoutError()), "timeout"),
        (URLError("https://example.com/made-up-secret"), "request_error"),
    ],
)
def test_errors_are_classified_without_leaking_secrets(error, result):
    def failing_sender(_message):
        raise error

    outcome = try_to_send(failing_sender, WebhookRequest("{}"))
    assert outcome["result"] == result and "secret" not in str(outcome)


def test_webhook_posts_payload_unchanged(monkeypatch):
    def fake_urlopen(request, timeout):
        sent_requests.append((request.get_method(), request.data.decode(), timeout))
        return contextlib.nullcontext(SimpleNamespace(status=202))

    sent_requests = []
    webhook = Webhook(open_url=fake_urlopen)
    monkeypatch.setenv(webhook.url_variable, "https://example.com/made-up-secret")
    assert webhook(WebhookRequest('{"blocks":["—"]}')).http_status == 202
    assert sent_requests == [("POST", '{"blocks":["—"]}', 10)]
