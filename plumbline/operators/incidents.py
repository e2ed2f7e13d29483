"""Build, deduplicate and reconcile incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.json_text import to_json
from plumbline.functions.sql import literal, named_columns, struct
from plumbline.operators.ranking import get_first_per_group
from plumbline.records import INCIDENT

# Default values for fields left null by the failure context or diagnosis.
_DEFAULTS = {
    "check_name": "",
    "check_type": "",
    "column_name": "",
    "failure_rate": 0.0,
    "root_cause": "",
    "confidence": "low",
    "suggested_fix": "",
    "severity": "warning",
    "needs_human_review": True,
}

_DEDUP_KEY = ("run_id", "check_type", "check_name", "column_name")


def incident_id(*key_columns: str) -> str:
    """Build an expression that hashes ``key_columns`` into a UUID that is stable across reruns."""
    digest = f"sha2({to_json(struct(**{name: name for name in key_columns}))}, 256)"
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return (
        f"regexp_replace({digest}, {literal(pattern)}, {literal('$1-$2-8$3-a$4-$5')})"
    )


def build_incident_records(diagnosed_failures: DataFrame) -> DataFrame:
    """Select the twelve incident fields from diagnosed failures, filling nulls with defaults."""
    return diagnosed_failures.selectExpr(
        *(
            (
                f"coalesce({name}, {literal(_DEFAULTS[name])}) AS {name}"
                if name in _DEFAULTS
                else name
            )
            for name in INCIDENT
        )
    )


def deduplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Keep the earliest incident per run, check and column, with the group size as ``copies``."""
    return get_first_per_group(incidents, _DEDUP_KEY, ["created_at", "incident_id"])


def first_entries(entries: DataFrame) -> DataFrame:
    """Return the log entry with the lowest ``line_no`` for each incident."""
    records = entries.selectExpr(*INCIDENT, "line_no")
    return get_first_per_group(records, ["incident_id"], ["line_no"]).drop("copies")


def reconcile(table: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the table with the log, returning ``log_lines`` and ``agreement`` per incident.

    Only the SHA-256 of each record is shuffled, and an incident's records match if their minimum
    and maximum digests are equal. This avoids a join, and partial aggregation reduces a frequently
    logged id to one row before the shuffle.
    """
    fields = {name: name for name in INCIDENT} | {"failure_rate": "failure_rate + 0D"}
    row_hash = f"unhex(sha2({to_json(struct(**fields))}, 256)) AS version"
    table_hashes = table.selectExpr("incident_id", row_hash, "FALSE AS logged")
    log_hashes = entries.selectExpr("incident_id", row_hash, "TRUE AS logged")
    agreement = """
        CASE WHEN count_if(logged) = 0 THEN 'table_only'
             WHEN count_if(logged) = count(*) THEN 'log_only'
             WHEN min(version) = max(version) THEN 'same'
             ELSE 'differs'
        END
    """
    aggregates = named_columns(log_lines="count_if(logged)", agreement=agreement)
    return table_hashes.unionByName(log_hashes).groupBy("incident_id").agg(*aggregates)
