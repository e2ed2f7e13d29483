"""Validate and cast raw rows for staging, and report why rows are rejected."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from plumbline.functions.sql import all_of, literal, named_columns, quote
from plumbline.operators.frames import with_columns
from plumbline.records import Run

LOAD_COLUMNS = ("_run_id", "_loaded_at")
STAGED_AT = "dq_loaded_at"
AUDIT_TIMESTAMP_COLUMNS = ("_loaded_at", STAGED_AT)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class MissingColumnsError(ValueError):
    """Raised when the source data is missing columns required for staging."""


class Field(NamedTuple):
    """A staging column mapping: source column, target name and target type."""

    source: str
    name: str
    type: str


@dataclass(frozen=True)
class StagingConfig:
    """Column mappings and validation rules for staging one feed.

    ``required`` and ``conditions`` are keyed by rejection reason. Both reference source columns,
    so they are pushed down to the file scan and evaluated before any cast can fail.
    """

    fields: Sequence[Field]
    required: Mapping[str, str]
    conditions: Mapping[str, str]

    @property
    def is_complete(self) -> str:
        """SQL predicate that checks all required columns are non-null. NaN counts as non-null."""
        return all_of(
            f"{quote(column)} IS NOT NULL" for column in self.required.values()
        )

    @property
    def is_plausible(self) -> str:
        """SQL predicate that checks a raw row meets all conditions."""
        return all_of(self.conditions.values())

    @property
    def keeps(self) -> str:
        """SQL predicate that selects the raw rows to stage."""
        return f"({self.is_complete} AND {self.is_plausible})"


def with_load_metadata(source_df: DataFrame, run: Run) -> DataFrame:
    """Add the run ID and load timestamp to every row."""
    return with_columns(
        source_df, _run_id=literal(run.run_id), _loaded_at=literal(run.clock)
    )


def stamp(df: DataFrame, column: str, timestamp: datetime) -> DataFrame:
    """Add an audit timestamp column recording when the layer was built."""
    return with_columns(df, **{column: literal(timestamp)})


def find_missing_columns(raw_df: DataFrame, fields: Sequence[Field]) -> list[str]:
    """Return the source columns missing from ``raw_df``, matching names case-insensitively."""
    available_columns = {name.lower() for name in raw_df.columns}
    return [
        field.source
        for field in fields
        if field.source.lower() not in available_columns
    ]


def build_cast_exprs(raw_df: DataFrame, fields: Sequence[Field]) -> dict[str, str]:
    """Build the cast expression for each staged column.

    Fractional values cast to integers are rounded half to even, whereas a plain cast would
    truncate. A value that cannot be cast fails the job regardless of the session's ANSI setting.
    A missing source column raises ``MissingColumnsError``.
    """
    if missing := find_missing_columns(raw_df, fields):
        raise MissingColumnsError(
            f"The source lacks these columns: {', '.join(missing)}."
        )
    source_types = {column.name.lower(): column.dataType for column in raw_df.schema}

    def cast_field(field: Field) -> str:
        value = quote(field.source)
        source_type = source_types[field.source.lower()]
        if source_type.simpleString() == field.type:
            return value
        error_message = (
            f"{literal(f'{field.source} holds no {field.type}: ')} || string({value})"
        )
        if isinstance(source_type, FractionalType) and field.type in _INTEGER_TYPES:
            value = f"rint({value})"
        error_expr = f"if({value} IS NULL, NULL, raise_error({error_message}))"
        return f"coalesce(try_cast({value} AS {field.type}), {error_expr})"

    return {field.name: cast_field(field) for field in fields}


def cast_and_rename(
    raw_df: DataFrame, fields: Sequence[Field], passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Select the cast and renamed fields, then ``passthrough_cols``. Drop all other columns."""
    return raw_df.select(
        *named_columns(**build_cast_exprs(raw_df, fields)), *passthrough_cols
    )


def stage(raw_df: DataFrame, config: StagingConfig, staged_at: datetime) -> DataFrame:
    """Return the valid rows with their columns cast and renamed.

    The input must include load metadata. Requires no shuffle and supports streaming.
    """
    cast_exprs = build_cast_exprs(raw_df, config.fields)
    return raw_df.filter(config.keeps).selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in cast_exprs.items()),
        *LOAD_COLUMNS,
        f"{literal(staged_at)} AS {STAGED_AT}",
    )


def rejected_rows(raw_df: DataFrame, config: StagingConfig) -> DataFrame:
    """Return exactly the rows that ``stage`` drops, unchanged, with all rejection ``reasons``.

    A condition that evaluates to null is listed as a reason only if no required value is
    missing from the row.
    """
    violations = {
        reason: f"{quote(column)} IS NULL" for reason, column in config.required.items()
    }
    for reason, condition in config.conditions.items():
        violations[reason] = f"coalesce(NOT ({condition}), {config.is_complete})"
    reasons = ", ".join(
        f"if({predicate}, {literal(name)}, NULL)"
        for name, predicate in violations.items()
    )
    rejected_df = raw_df.filter(f"{config.keeps} IS NOT TRUE")
    return with_columns(rejected_df, reasons=f"concat_ws(',', {reasons})")
