"""Record schemas, labels and run metadata shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

Schema = Mapping[str, str]
"""Column names and their Spark SQL types, in column order."""

# Severity and confidence levels, each ordered from highest to lowest.
SEVERITIES = ("critical", "warning", "info")
CONFIDENCES = ("high", "medium", "low")

UNKNOWN = "unknown"

FAILURE_REPORT: Schema = {
    "failure_id": "bigint",
    "run_id": "string",
    "check_name": "string",
    "check_type": "string",
    "column_name": "string",
    "failure_rate": "double",
    "observed_value": "double",
    "sample_bad_rows": "array<string>",
    "error_output": "string",
    "reported_at": "timestamp",
}

INCIDENT: Schema = {
    "incident_id": "string",
    "run_id": "string",
    "check_name": "string",
    "check_type": "string",
    "column_name": "string",
    "failure_rate": "double",
    "root_cause": "string",
    "confidence": "string",
    "suggested_fix": "string",
    "severity": "string",
    "needs_human_review": "boolean",
    "created_at": "timestamp",
}

LOG_ENTRY: Schema = {**INCIDENT, "failure_rate_pct": "double"}

LOG_LINE: Schema = {"line_no": "bigint", "line_text": "string"}

DIAGNOSIS_FIELDS = (
    "root_cause",
    "confidence",
    "suggested_fix",
    "severity",
    "needs_human_review",
)


@dataclass(frozen=True)
class Run:
    """A run's ID and timestamp. Jobs never read the system clock, so reruns are deterministic."""

    run_id: str = "manual"
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("The clock of a run needs a time zone.")

    @property
    def today(self) -> date:
        """The UTC date of the run timestamp."""
        return self.clock.astimezone(UTC).date()
