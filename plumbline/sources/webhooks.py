"""Chat webhook senders for alerts. Like the model clients, this module is shipped to executors."""

from __future__ import annotations

import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, ClassVar

TIMEOUT_SECONDS = 10.0
DELIVERED = "delivered"


@dataclass(frozen=True)
class WebhookRequest:
    """A single request. ``details`` holds the alert columns listed in the sender's ``columns``."""

    payload: str
    details: Mapping[str, Any] = field(default_factory=dict)
    timeout_seconds: float = TIMEOUT_SECONDS


@dataclass(frozen=True)
class WebhookResponse:
    """The HTTP status and timestamp of a response."""

    http_status: int | None = None
    answered_at: datetime = field(default_factory=lambda: datetime.now(UTC))


Sender = Callable[[WebhookRequest], WebhookResponse | None]
"""Returns the response, or None if the message was accepted; raises if none arrives in time."""


@dataclass(frozen=True)
class Webhook:
    """Posts to the secret URL stored in the environment variable named by ``url_variable``."""

    url_variable: str = "ALERT_WEBHOOK_URL"
    open_url: Callable[..., Any] = urllib.request.urlopen

    def __call__(self, message: WebhookRequest) -> WebhookResponse:
        url = os.environ[self.url_variable]
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(url, message.payload.encode(), headers)
        with self.open_url(request, timeout=message.timeout_seconds) as response:
            return WebhookResponse(response.status)


class ReplaySender:
    """Replays recorded responses joined to the alerts, for audits and dry runs."""

    columns: ClassVar = ("recorded",)

    def __call__(self, message: WebhookRequest) -> WebhookResponse:
        recorded = message.details["recorded"] or {}
        if (recorded.get("wait_ms") or 0) > 1000 * message.timeout_seconds:
            raise TimeoutError
        if recorded.get("http_status") is None:
            raise ConnectionError
        return WebhookResponse(recorded["http_status"], recorded["answered_at"])


def try_to_send(sender: Sender, message: WebhookRequest) -> dict[str, Any]:
    """Send once and return ``result``, ``http_status``, ``answered_at`` and ``error``.

    The result is delivered, timeout, http_error or request_error. Sender exceptions are caught and
    only their type is recorded, since the exception message may contain the secret URL.
    """
    result, error_type = DELIVERED, None
    try:
        response = sender(message) or WebhookResponse()
        status = response.http_status
    except Exception as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        result, error_type = "timeout" if timed_out else "request_error", type(
            error
        ).__name__
        response, status = WebhookResponse(), getattr(error, "code", None)
    status = int(status) if isinstance(status, int) else None
    return {
        "result": "http_error" if status in range(400, 600) else result,
        "http_status": status,
        "answered_at": response.answered_at,
        "error": error_type,
    }
