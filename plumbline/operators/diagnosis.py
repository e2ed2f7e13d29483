"""Parse model replies into complete diagnoses, with fallbacks for missing or invalid replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from plumbline.functions.json_text import parse_all_fields
from plumbline.functions.sql import is_in, literal, named_columns
from plumbline.functions.text import strip
from plumbline.operators.calls import call_for_each_row
from plumbline.operators.frames import compute_once, with_columns
from plumbline.records import CONFIDENCES, SEVERITIES
from plumbline.sources import model_clients
from plumbline.sources.model_clients import ModelClient, ModelRequest, call_model

cloudpickle.register_pickle_by_value(model_clients)

CAUSE_LENGTH = 500
FIX_LENGTH = 1000
QUOTED_REPLY_LENGTH = 200

# Fallback messages for incomplete, unparseable or missing replies.
NO_CAUSE = "Unknown root cause."
NO_FIX = "No fix suggested."
UNPARSEABLE_CAUSE = "AI diagnosis returned unparseable response. Raw: "
RATE_LIMITED_CAUSE = "Model API rate limit exceeded. Retry after cooldown."
UNAVAILABLE_CAUSE = "Model API unavailable. Manual investigation required."
FALLBACK_FIX = "Check the API key and network connectivity, then re-run."

_FENCE = "```"
_LINE_BREAK_PATTERN = literal("\r\n|\r|\n")
_NEWLINE = literal("\n")


def ask_model(
    prompts: DataFrame, client: ModelClient | None, num_threads: int = 1
) -> DataFrame:
    """Send each ``prompt`` to the model client, adding ``call_status`` and ``reply_text``.

    The calls are repeated every time the result is evaluated, so materialize it before reusing it.
    If ``client`` is None, no Python worker is started.
    """
    if client is None:
        return with_columns(
            prompts, call_status="'no_credentials'", reply_text="string(NULL)"
        )

    def send_request(row: dict) -> dict:
        return call_model(client, ModelRequest(row.pop("prompt"), row))

    columns = ["prompt", *getattr(client, "columns", ())]
    reply_schema = {"call_status": "string", "reply_text": "string"}
    return call_for_each_row(prompts, columns, send_request, reply_schema, num_threads)


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest recorded attempt for each failure, even if an earlier one was better."""
    latest_df = calls.groupBy("failure_id").agg(
        *named_columns(call="max_by(struct(*), attempt)")
    )
    call_fields = (f"call.{name}" for name in calls.columns if name != "failure_id")
    return latest_df.selectExpr("failure_id", *call_fields)


def with_recorded_reply(
    failures: DataFrame, calls: DataFrame, match_attempt: bool = False
) -> DataFrame:
    """Add ``recorded_status`` and ``recorded_text`` from each failure's latest call, if any.

    With ``match_attempt``, use the call matching the failure's ``attempt`` instead. Calls are
    deduplicated on the join key first, so neither side of the join is skewed.
    """
    replies_df = calls.selectExpr(
        "failure_id",
        "attempt",
        "call_status AS recorded_status",
        "reply_text AS recorded_text",
    )
    if match_attempt:
        join_keys = ["failure_id", "attempt"]
        return failures.join(replies_df.dropDuplicates(join_keys), join_keys, "left")
    return failures.join(
        get_latest_calls(replies_df).drop("attempt"), "failure_id", "left"
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add each reply's ``cleaned_text`` and parse it as one strict JSON object into ``answer``.

    Code fence lines are removed only if the reply starts with one. ``answer`` maps top-level keys
    to strings; it is null if the reply is unparseable or the call failed.
    """
    lines = f"split(_stripped, {_LINE_BREAK_PATTERN})"
    content_lines = f"filter({lines}, line -> NOT startswith(line, '{_FENCE}'))"
    content_text = strip(f"array_join({content_lines}, {_NEWLINE})")
    cleaned_df = with_columns(
        with_columns(calls, _stripped=strip("coalesce(reply_text, '')")),
        cleaned_text=f"if(startswith(_stripped, '{_FENCE}'), {content_text}, _stripped)",
    )
    answer = (
        f"if(call_status = 'ok', {parse_all_fields('cleaned_text', 'string')}, NULL)"
    )
    return compute_once(cleaned_df.drop("_stripped"), "answer", answer)


def diagnose(calls: DataFrame) -> DataFrame:
    """Add an ``outcome`` and the five non-null diagnosis fields to each call.

    A parseable reply is coerced field by field (diagnosed). Any other call gets a conservative
    fallback diagnosis flagged for human review (unparseable, rate_limited or unavailable).
    """
    outcome = """
        CASE WHEN answer IS NOT NULL THEN 'diagnosed'
             WHEN call_status = 'ok' THEN 'unparseable'
             WHEN call_status = 'rate_limited' THEN 'rate_limited'
             ELSE 'unavailable'
        END
    """
    root_cause = f"""
        CASE outcome
            WHEN 'diagnosed' THEN {_coerce_text("root_cause", CAUSE_LENGTH, NO_CAUSE)}
            WHEN 'unparseable'
                THEN {literal(UNPARSEABLE_CAUSE)} || left(cleaned_text, {QUOTED_REPLY_LENGTH})
            WHEN 'rate_limited' THEN {literal(RATE_LIMITED_CAUSE)}
            ELSE {literal(UNAVAILABLE_CAUSE)}
        END
    """
    suggested_fix = _coerce_text("suggested_fix", FIX_LENGTH, NO_FIX)
    return with_columns(
        with_columns(parse_replies(calls), outcome=outcome),
        root_cause=root_cause,
        confidence=_coerce_label("confidence", CONFIDENCES, "low"),
        suggested_fix=f"if(outcome = 'diagnosed', {suggested_fix}, {literal(FALLBACK_FIX)})",
        severity=_coerce_label("severity", SEVERITIES, "warning"),
        needs_human_review="coalesce(lower(answer['needs_human_review']) = 'true', TRUE)",
    ).drop("answer", "cleaned_text")


def _coerce_text(field: str, max_length: int, default: str) -> str:
    return f"coalesce(left(answer['{field}'], {max_length}), {literal(default)})"


def _coerce_label(field: str, allowed: Sequence[str], default: str) -> str:
    label = f"lower(answer['{field}'])"
    return f"if({is_in(label, allowed)}, {label}, {literal(default)})"
