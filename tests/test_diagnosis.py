"""Tests for model clients, replies, fallbacks and alerts. All replies and API keys are fake."""

import io
import json
from functools import partial
from urllib.error import HTTPError

import pytest

from plumbline.operators.alerts import build_alert_messages
from plumbline.operators.diagnosis import (
    ask_model,
    diagnose,
    parse_replies,
    with_recorded_reply,
)
from plumbline.operators.incidents import incident_id, build_incident_records
from plumbline.operators.retries import build_retry_queue
from plumbline.queries import diagnosis as queries
from plumbline.records import DIAGNOSIS_FIELDS, INCIDENT
from plumbline.sources.model_clients import (
    HostedClient,
    ModelRequest,
    ReplayClient,
    call_model,
)
from tests.support import (
    at,
    collect_by_key,
    failures,
    create_df,
    incidents,
    collect_records,
    rows,
)

CALL_SCHEMA = "failure_id bigint, attempt int, call_status string, reply_text string"
VALID_DIAGNOSIS = dict(
    zip(DIAGNOSIS_FIELDS, ("cause", "high", "fix", "critical", False))
)
VALID_REPLY = json.dumps(VALID_DIAGNOSIS)
DEFAULTS = ("Unknown root cause.", "low", "No fix suggested.", "warning", True)
FALLBACK_DIAGNOSIS = (
    "low",
    "Check the API key and network connectivity, then re-run.",
    "warning",
    True,
)


def calls(spark, *replies, status="ok"):
    call_rows = [(index, status, reply) for index, reply in enumerate(replies)]
    return create_df(spark, "n int, call_status string, reply_text string", call_rows)


def diagnoses(calls_df):
    return [
        row[1:] for row in rows(diagnose(calls_df), "n", "outcome", *DIAGNOSIS_FIELDS)
    ]


def test_strips_code_fences_and_surrounding_whitespace(spark):
    replies = [
        VALID_REPLY,
        f"\n ```json\r\n{VALID_REPLY}\r\n``` ",
        f"```\r{VALID_REPLY}\r```",
    ]
    assert (
        diagnoses(calls(spark, *replies))
        == [("diagnosed", *VALID_DIAGNOSIS.values())] * 3
    )


def test_fields_are_coerced_independently(spark):
    cases = [
        ("confidence", "HIGH", "high"),
        ("confidence", " high", "low"),
        ("severity", "Info", "info"),
        ("severity", "fatal", "warning"),
        ("needs_human_review", "TRUE", True),
        ("needs_human_review", "yes", False),
        ("needs_human_review", 1, False),
        ("needs_human_review", None, True),
        ("root_cause", "🧾" * 600, "🧾" * 500),
        ("root_cause", "", ""),
        ("root_cause", None, "Unknown root cause."),
        ("suggested_fix", "x" * 1200, "x" * 1000),
        ("suggested_fix", {"z": [1.0, "é"], "a": None}, '{"z":[1.0,"é"],"a":null}'),
    ]
    defaults = dict(zip(DIAGNOSIS_FIELDS, DEFAULTS))
    replies = [
        json.dumps({name: raw_value, "Severity": "info"})
        for name, raw_value, _ in cases
    ]
    expected = [
        ("diagnosed", *{**defaults, name: value}.values()) for name, _, value in cases
    ]
    assert diagnoses(calls(spark, *replies)) == expected


def test_fallback_diagnosis_quotes_unparseable_reply(spark):
    invalid_replies = [
        f"Sure:\n```\n{VALID_REPLY}\n```",
        f"{VALID_REPLY} Bye.",
        "{'a': 1}",
        "[1]",
        "x" * 300,
    ]
    excerpts = [*(reply[:200] for reply in invalid_replies), "", ""]
    prefix = "AI diagnosis returned unparseable response. Raw: "
    actual = diagnoses(
        calls(spark, *invalid_replies, f"```json {VALID_REPLY} ```", None)
    )
    assert actual == [
        ("unparseable", prefix + excerpt, *FALLBACK_DIAGNOSIS) for excerpt in excerpts
    ]


@pytest.mark.parametrize(
    ("status", "outcome", "cause"),
    [
        (
            "rate_limited",
            "rate_limited",
            "Model API rate limit exceeded. Retry after cooldown.",
        ),
        (
            "auth_error",
            "unavailable",
            "Model API unavailable. Manual investigation required.",
        ),
        ("OK", "unavailable", "Model API unavailable. Manual investigation required."),
    ],
)
def test_ignores_reply_text_of_failed_call(spark, status, outcome, cause):
    assert diagnoses(calls(spark, VALID_REPLY, status=status)) == [
        (outcome, cause, *FALLBACK_DIAGNOSIS)
    ]


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = parse_replies(calls(spark, '{"b": 1, "a": {"c": 2}, "b": 3}'))
    assert rows(parsed_df, "answer") == [([("a", '{"c":2}'), ("b", "3")],)]


def test_client_errors_are_isolated_per_row(spark):
    def fake_client(request):
        if request.prompt == "busy":
            raise HTTPError("https://example.com", 429, "slow down", None, None)
        return {"fine": f"{request.temperature} {request.max_tokens}", "odd": 7}[
            request.prompt
        ]

    prompts_df = create_df(
        spark, "prompt string", [("fine",), ("busy",), ("crash",), ("odd",)]
    )
    replies_df = ask_model(prompts_df, fake_client)
    assert collect_by_key(
        replies_df, "prompt", "if(call_status = 'ok', reply_text, call_status)"
    ) == {
        "fine": "0.0 1024",
        "busy": "rate_limited",
        "crash": "connection_error",
        "odd": "connection_error",
    }


def test_replay_uses_latest_attempt_even_if_earlier_one_succeeded(spark):
    recorded_calls = [
        (1, 1, "ok", VALID_REPLY),
        (1, 2, "rate_limited", None),
        (9, 1, "ok", VALID_REPLY),
    ]
    recorded_calls += [(2, 1, "ok", VALID_REPLY)] * 2
    joined_df = with_recorded_reply(
        failures(spark, {}, {}, {}), create_df(spark, CALL_SCHEMA, recorded_calls)
    )
    diagnoses_df = diagnose(
        ask_model(joined_df.selectExpr("*", "'' AS prompt"), ReplayClient())
    )
    assert rows(diagnoses_df, "failure_id", "outcome") == [
        (1, "rate_limited"),
        (2, "diagnosed"),
        (3, "unavailable"),
    ]


def test_hosted_client_sends_request_only_with_api_key(monkeypatch):
    sent_requests = []

    def fake_open_url(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": VALID_REPLY}}]})
        )

    client = HostedClient(
        "https://example.com/chat", "some-model", open_url=fake_open_url
    )
    monkeypatch.delenv(client.key_variable, raising=False)
    assert (
        call_model(client, ModelRequest("why?"))["call_status"] == "no_credentials"
        and not sent_requests
    )

    monkeypatch.setenv(client.key_variable, "made-up-key")
    assert call_model(client, ModelRequest("why?")) == {
        "call_status": "ok",
        "reply_text": VALID_REPLY,
    }
    body = json.loads(sent_requests[0].data)
    assert (body["temperature"], body["max_tokens"]) == (0, 1024)
    assert body["messages"][1] == {"role": "user", "content": "why?"}
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_live_diagnosis_reports_unavailable_without_endpoint(spark, small_tables):
    outcomes_df = queries.diagnose_live(spark, small_tables).select(
        "call_status", "outcome"
    )
    assert rows(outcomes_df.distinct()) == [("no_credentials", "unavailable")]


def test_live_diagnosis_sends_every_prompt_to_endpoint(
    spark, small_tables, configure, monkeypatch
):
    def fake_open_url(request, timeout):
        title = json.loads(request.data)["messages"][1]["content"].splitlines()[0]
        reply = json.dumps(
            {"root_cause": f"{request.full_url} {title}", "severity": "info"}
        )
        return io.StringIO(json.dumps({"choices": [{"message": {"content": reply}}]}))

    # Any environment variable set on the executors works as a dummy API key.
    client_factory = partial(HostedClient, key_variable="PATH", open_url=fake_open_url)
    monkeypatch.setattr(queries, "HostedClient", client_factory)
    configure(queries.MODEL_URL_SETTING, "https://example.com/chat")
    diagnoses_df = queries.diagnose_live(spark, small_tables).select(
        "outcome", "root_cause", "severity"
    )
    expected_cause = "https://example.com/chat # A data check failed"
    assert rows(diagnoses_df.distinct()) == [("diagnosed", expected_cause, "info")]


def test_incident_ids_avoid_key_concatenation_collisions(spark):
    keys_df = create_df(
        spark,
        "a string, b string",
        [("x", "yz"), ("xy", "z"), ("x", None), (None, "x")],
    )
    ids = rows(keys_df.union(keys_df), incident_id("a", "b"))
    assert len(set(ids)) == 4
    assert [len(part) for part in ids[0][0].split("-")] == [8, 4, 4, 4, 12]


def test_incident_record_has_no_nulls(spark, small_tables):
    null_fields_df = incidents(spark, dict.fromkeys(list(INCIDENT)[2:-1]))
    (record,) = rows(build_incident_records(null_fields_df))
    assert record[2:-1] == ("", "", "", 0, "", "low", "", "warning", True)
    incident_rows = rows(queries.incident_record(spark, small_tables))
    failures_df = spark.read.parquet(f"{small_tables}/check_failures.parquet")
    assert (
        len({row[0] for row in incident_rows})
        == failures_df.select("failure_id").distinct().count()
    )
    assert not any(None in row for row in incident_rows)


def test_alert_payload_renders_text_fields_in_eight_blocks(spark):
    overrides = {
        "severity": "critical",
        "failure_rate": 0.152,
        "needs_human_review": True,
    }
    incident_df = incidents(
        spark, {**overrides, "root_cause": 'a "quote"\\\n🧾 {x} %s'}
    )
    (alert,) = collect_records(
        build_alert_messages(incident_df, "https://example.com/r")
    )
    blocks = json.loads(alert.pop("payload"))["blocks"]
    assert alert == {
        "incident_id": "i1",
        "header_text": ":red_circle: Data Quality Incident — CRITICAL",
        "check_text": "*Check:*\n`not_null`",
        "column_text": "*Column:*\n`fare`",
        "rate_text": "*Failure rate:*\n15.20%",
        "confidence_text": "*Confidence:*\n:white_check_mark: high",
        "cause_text": '*Root Cause:*\na "quote"\\\n🧾 {x} %s',
        "fix_text": "*Suggested Fix:*\n```fix```",
        "ids_text": ":rotating_light: *Human review required*\n"
        "*Run ID:* `run`  |  *Incident ID:* `i1`",
        "button_style": "primary",
    }
    expected_types = [
        "header",
        "divider",
        "section",
        "divider",
        "section",
        "section",
        "section",
        "actions",
    ]
    assert [block["type"] for block in blocks] == expected_types
    text_elements = [
        blocks[0]["text"],
        *blocks[2]["fields"],
        *(block["text"] for block in blocks[4:7]),
    ]
    assert [element["text"] for element in text_elements] == list(alert.values())[1:-1]
    (button,) = blocks[7]["elements"]
    assert (button["url"], button["style"]) == ("https://example.com/r", "primary")


def test_alert_uses_defaults_for_nulls_and_unknown_labels(spark):
    incidents_df = incidents(
        spark, dict.fromkeys(list(INCIDENT)[1:-1]), {"severity": "Critical"}
    )
    columns = ("incident_id", "header_text", "column_text", "rate_text", "button_style")
    yellow = ":large_yellow_circle:"
    white = ":white_circle:"
    assert [row[1:] for row in rows(build_alert_messages(incidents_df), *columns)] == [
        (f"{yellow} Data Quality Incident — WARNING", "*Column:*\n`unknown`")
        + ("*Failure rate:*\nN/A", "default"),
        (f"{white} Data Quality Incident — CRITICAL", "*Column:*\n`fare`")
        + ("*Failure rate:*\n10.00%", "default"),
    ]


def test_outbox_payload_is_valid_json_for_every_incident(spark, medium_tables):
    payloads = collect_by_key(
        queries.alert_payload(spark, medium_tables), "incident_id", "payload"
    )
    incidents_df = spark.read.parquet(f"{medium_tables}/incidents.parquet")
    expected = collect_by_key(
        incidents_df, "incident_id", r"'*Root Cause:*\n' || coalesce(root_cause, '')"
    )
    actual = {
        key: json.loads(payload)["blocks"][4]["text"]["text"]
        for key, payload in payloads.items()
    }
    assert actual == expected


def test_retry_queue_applies_backoff_and_blocks_auth_errors(spark):
    replied_at = at("2024-01-30T12:00")
    recorded_calls = [
        (1, 1, "ok"),
        (2, 3, "rate_limited"),
        (3, 40, "status_error"),
        (4, 1, "auth_error"),
    ]
    schema = f"{CALL_SCHEMA}, replied_at timestamp"
    calls_df = create_df(
        spark, schema, [(*call, VALID_REPLY, replied_at) for call in recorded_calls]
    )
    assert rows(
        build_retry_queue(failures(spark, *[{}] * 5), calls_df, at("2024-01-30T12:04"))
    ) == [
        (2, "rate_limited", 4, at("2024-01-30T12:04"), "due"),
        (3, "unavailable", 41, at("2024-01-30T13:00"), "waiting"),
        (4, "unavailable", 2, at("2024-01-30T12:01"), "blocked"),
        (5, "unavailable", 1, at("2024-01-30T06:00"), "due"),
    ]
