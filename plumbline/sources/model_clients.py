"""Clients that send check failures to a language model.

A client is any picklable callable that takes a ``ModelRequest`` and returns the response text, or
raises. It runs on the executors. This module uses only the standard library and is shipped to
the executors with each job.
"""

from __future__ import annotations

import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any, ClassVar

SYSTEM_TEXT = (
    "You investigate failed data-quality checks for a data engineering team. "
    "Keep it short and specific, and answer with a bare JSON object."
)

_STATUS_OF_HTTP_CODE = {
    HTTPStatus.UNAUTHORIZED: "auth_error",
    HTTPStatus.FORBIDDEN: "auth_error",
    HTTPStatus.TOO_MANY_REQUESTS: "rate_limited",
}


@dataclass(frozen=True)
class ModelRequest:
    """A model request. ``details`` holds the failure columns listed in the client's ``columns``."""

    prompt: str
    details: Mapping[str, Any] = field(default_factory=dict)
    system: str = SYSTEM_TEXT
    temperature: float = 0.0
    max_tokens: int = 1024


ModelClient = Callable[[ModelRequest], str | None]


class ModelCallError(Exception):
    """Raised when a model call fails with a known status."""

    def __init__(self, call_status: str):
        super().__init__(call_status)
        self.call_status = call_status


def call_model(client: ModelClient, request: ModelRequest) -> dict[str, str | None]:
    """Call the client once and return ``call_status`` and ``reply_text``, even if it raises."""
    try:
        reply = client(request)
        text = None if reply is None else reply.encode(errors="replace").decode()
    except Exception as error:
        return {"call_status": _classify_error(error), "reply_text": ascii(error)}
    return {"call_status": "ok", "reply_text": text}


class ReplayClient:
    """Replays recorded responses that were joined to the failures, for audits or dry runs."""

    columns: ClassVar = ("recorded_status", "recorded_text")

    def __call__(self, request: ModelRequest) -> str | None:
        status = request.details["recorded_status"]
        if status != "ok":
            raise ModelCallError(status or "connection_error")
        return request.details["recorded_text"]


@dataclass(frozen=True)
class HostedClient:
    """Calls an HTTP endpoint that implements the common chat-completions API.

    The API key is read on each executor from the environment variable named by ``key_variable``,
    so it never appears in a query plan or a log.
    """

    url: str
    model: str
    key_variable: str = "MODEL_API_KEY"
    timeout_seconds: float = 60.0
    open_url: Callable[..., Any] = urllib.request.urlopen

    def __call__(self, request: ModelRequest) -> str:
        api_key = os.environ.get(self.key_variable)
        if not api_key or not self.url:
            raise ModelCallError("no_credentials")
        body = {
            "model": self.model,
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
            "messages": [
                {"role": "system", "content": request.system},
                {"role": "user", "content": request.prompt},
            ],
        }
        http_request = urllib.request.Request(self.url, json.dumps(body).encode())
        http_request.add_header("Content-Type", "application/json")
        http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with self.open_url(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _classify_error(error: Exception) -> str:
    """Classify an error by its attributes, not its type, to support any HTTP or vendor library."""
    if status := getattr(error, "call_status", None):
        return str(status)
    code = getattr(error, "status_code", None) or getattr(error, "code", None)
    if isinstance(code, int):
        return _STATUS_OF_HTTP_CODE.get(code, "status_error")
    return "connection_error"
