"""Identify undiagnosed failures and schedule retries of their LLM calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from plumbline.functions.sql import is_in, literal
from plumbline.operators.diagnosis import diagnose, get_latest_calls
from plumbline.operators.frames import with_columns

MAX_BACKOFF_MINUTES = 60
BLOCKING_STATUSES = ("no_credentials", "auth_error")
RETRY_STATES = ("due", "waiting", "blocked")


def build_retry_queue(
    failures: DataFrame, calls: DataFrame, now: datetime
) -> DataFrame:
    """Apply ``schedule_retries`` to the latest recorded call for each reported failure.

    A failure with no recorded calls is due as of its report time.
    """
    diagnoses_df = diagnose(
        failures.join(get_latest_calls(calls), "failure_id", "left")
    )
    timestamped_df = with_columns(
        diagnoses_df, replied_at="coalesce(replied_at, reported_at)"
    )
    return schedule_retries(timestamped_df, "failure_id", now)


def schedule_retries(calls: DataFrame, key: str, now: datetime) -> DataFrame:
    """Return undiagnosed calls with their next retry time, given the latest call per ``key``.

    Exponential backoff starts at one minute and doubles with each attempt, capped at one hour.
    Retrying cannot fix missing or rejected credentials, so those calls are marked ``blocked``.
    All others are ``due`` or ``waiting``.
    """
    backoff_minutes = f"int(least(pow(2, attempt - 1), {MAX_BACKOFF_MINUTES}))"
    state_expr = f"""
        CASE WHEN {is_in("call_status", BLOCKING_STATUSES)} THEN 'blocked'
             WHEN retry_at <= {literal(now)} THEN 'due'
             ELSE 'waiting'
        END
    """
    return calls.filter("outcome <> 'diagnosed'").selectExpr(
        key,
        "outcome",
        "coalesce(attempt, 0) + 1 AS next_attempt",
        f"replied_at + INTERVAL 1 MINUTE * if(attempt IS NULL, 0, {backoff_minutes}) AS retry_at",
        f"{state_expr} AS state",
    )
