"""Serialize and parse the JSON Lines incident log, which has one object per incident."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.json_text import to_json, parse_typed_fields
from plumbline.functions.numbers import to_percent
from plumbline.functions.sql import literal
from plumbline.functions.text import strip
from plumbline.functions.times import parse_timestamp
from plumbline.operators.frames import compute_once, with_columns
from plumbline.operators.ranking import number_rows
from plumbline.records import INCIDENT, LOG_ENTRY

_INFINITE_RATE_PATTERN = r'("failure_rate(?:_pct)?":)"(-?)Infinity"'
_REJECTION_REASON = f"""
    CASE WHEN NOT is_object THEN if({strip("line_text")} = '', 'blank', 'not_object')
         WHEN incident_id IS NULL THEN 'no_id'
         WHEN created_at IS NULL THEN 'bad_time'
    END
"""


def with_rate_percent(incidents: DataFrame) -> DataFrame:
    """Select the log entry columns: the twelve incident fields plus ``failure_rate_pct``."""
    return incidents.selectExpr(
        *INCIDENT, f"{to_percent('failure_rate')} AS failure_rate_pct"
    )


def format_lines(incidents: DataFrame) -> DataFrame:
    """Serialize each incident to a JSON ``line_text`` whose fields round-trip unchanged.

    An infinite rate is written as a number that overflows a double. NaN is the exception: it has
    no JSON number form, so it is written as a string and parsed as null like any mistyped field.
    """
    line = f"regexp_replace({to_json('struct(*)')}, {literal(_INFINITE_RATE_PATTERN)}, '$1$21e999')"
    return with_rate_percent(incidents).selectExpr(f"{line} AS line_text")


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign ``line_no``, ordering by file split (``origin``) and then by read order."""
    indexed_lines = with_columns(lines, _read="monotonically_increasing_id()")
    return number_rows(
        indexed_lines, ["origin", "_read"], "line_no", keep=["line_text"]
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and an ``is_object`` flag. Supports streaming.

    Fields that are missing or have the wrong JSON type are null. Bad lines never fail the job.
    """
    entry = parse_typed_fields("_stripped", {**LOG_ENTRY, "created_at": "string"})
    parsed_df = compute_once(
        with_columns(lines, _stripped=strip("line_text")), "_entry", entry
    )
    fields = {name: f"_entry.{name}" for name in LOG_ENTRY}
    fields.update(
        created_at=parse_timestamp("_entry.created_at"), is_object="_entry IS NOT NULL"
    )
    return with_columns(parsed_df, **fields).drop("_stripped", "_entry")


def filter_valid_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have an id and a valid timestamp, keeping duplicates."""
    valid_df = parsed_df.filter("incident_id IS NOT NULL AND created_at IS NOT NULL")
    return valid_df.drop("line_text", "is_object")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines, each with its first rejection ``reason``."""
    rejected_df = with_columns(parsed_df, reason=_REJECTION_REASON).filter(
        "reason <> 'blank'"
    )
    return rejected_df.drop(*LOG_ENTRY, "is_object")


def read_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and return the valid entries."""
    return filter_valid_entries(parse_lines(lines))
