"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.records import Schema

# The dollar sign is escaped because Spark would expand ${...} even inside a literal.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Convert a value to a SQL literal. Floats map to DOUBLE, naive datetimes to TIMESTAMP_NTZ."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case float():
            return f"{value}D" if math.isfinite(value) else f"double('{value}')"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case datetime():
            sql_type = "TIMESTAMP_NTZ" if value.tzinfo is None else "TIMESTAMP_LTZ"
            return f"{sql_type} '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case Mapping():
            return f"map({', '.join(literal(part) for item in value.items() for part in item)})"
        case list() | tuple():
            return array(map(literal, value))
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}.")


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in fields.items())})"


def is_in(value: str, allowed_values: Iterable[Any]) -> str:
    """Build an IN predicate, or FALSE if ``allowed_values`` is empty."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, returning TRUE if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning FALSE if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "FALSE"


def recode(value: str, mapping: Mapping[Any, Any], default: Any = None) -> str:
    """Look up ``value`` in ``mapping`` with a CASE expression, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {literal(default)} END"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in schema.items())


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{value} AS {quote(name)}") for name, value in expressions.items()]
