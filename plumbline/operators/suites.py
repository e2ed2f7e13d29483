"""Expectation suites: JSON parsing and the validation rule for each expectation type."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import StrEnum
from types import MappingProxyType
from typing import Any

from pyspark.sql.types import AtomicType, DataType, NumericType, StructType

from plumbline.functions.numbers import is_floating, is_missing
from plumbline.functions.sql import any_of, literal, quote

# Built-in expectation type names, as used in suite definitions.
NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
ROW_COUNT = "expect_table_row_count_to_be_between"
DISTINCT_SHARE = "expect_column_proportion_of_unique_values_to_be_between"

WHOLE_TABLE = "table"


class SuiteError(ValueError):
    """Raised when a suite or one of its expectations is invalid."""


@dataclass(frozen=True)
class Expectation:
    """A single unvalidated entry from a suite definition."""

    number: int
    type: str | None
    arguments: Mapping[str, Any]

    @property
    def column_name(self) -> str:
        """The column that results are reported under."""
        column = _as_text(self.arguments.get("column"))
        return WHOLE_TABLE if column is None else column


@dataclass(frozen=True)
class Suite:
    """A named, ordered list of expectations."""

    name: str
    expectations: tuple[Expectation, ...]

    @classmethod
    def of(cls, name: str, *entries: tuple[str | None, Mapping[str, Any]]) -> Suite:
        """Create a suite from ``(type, arguments)`` entries, numbered from 1."""
        expectations = (
            Expectation(number, *entry) for number, entry in enumerate(entries, start=1)
        )
        return cls(name, tuple(expectations))

    @classmethod
    def from_json(cls, name: str, text: str) -> Suite:
        """Parse a JSON suite. Malformed entries are kept so that evaluation can report them."""
        try:
            document = json.loads(text, parse_constant=_reject_constant)
        except (ValueError, RecursionError) as error:
            raise SuiteError(f"Suite {name!r} is not valid JSON: {error}") from error
        entries = _as_object(document).get("expectations")
        if not isinstance(entries, list):
            raise SuiteError(f"Suite {name!r} has no list of expectations.")
        parsed_entries = (
            (_as_text(entry.get("expectation_type")), _as_object(entry.get("kwargs")))
            for entry in map(_as_object, entries)
        )
        return cls.of(name, *parsed_entries)

    def only(self, *types: str) -> Suite:
        """Return a suite filtered to the given types, preserving expectation numbers."""
        return Suite(
            self.name,
            tuple(entry for entry in self.expectations if entry.type in types),
        )


class Metric(StrEnum):
    """The metric that a rule evaluates."""

    BAD_ROWS = "bad_rows"
    ROW_COUNT = "row_count"
    DISTINCT_SHARE = "distinct_share"


@dataclass(frozen=True)
class Rule:
    """An expectation resolved against a specific table.

    For ``BAD_ROWS``, ``expression`` is true for a failing row and ``mostly`` is the fraction of
    rows that must pass. Other metrics must fall within the inclusive bounds. For
    ``DISTINCT_SHARE``, ``expression`` provides the values for the distinct count.
    """

    measure: Metric
    expression: str | None = None
    mostly: float = 1.0
    min_value: float | None = None
    max_value: float | None = None


@dataclass(frozen=True)
class ExpectationArguments:
    """An expectation's arguments, validated against the table schema on access."""

    values: Mapping[str, Any]
    schema: StructType

    def number(self, name: str, default: float | None = None) -> float | None:
        """Return a numeric argument, or ``default`` if it is missing or null."""
        value = self.values.get(name)
        if value is None:
            return default
        if isinstance(value, bool) or not isinstance(value, int | float):
            raise SuiteError(f"{name} must be a number, not {value!r}.")
        return value if abs(value) < 2**63 else float(str(value))

    @property
    def mostly(self) -> float:
        """The minimum fraction of rows that must pass."""
        return self.number("mostly", 1.0)

    @property
    def bounds(self) -> dict[str, float | None]:
        """The ``min_value`` and ``max_value`` bounds, where ``None`` means unbounded."""
        return {name: self.number(name) for name in ("min_value", "max_value")}

    @property
    def column(self) -> str:
        """The checked column, quoted for use in an expression."""
        return quote(self._column_name)

    @property
    def column_type(self) -> DataType:
        """The type of the checked column."""
        return self.schema[self._column_name].dataType

    @property
    def _column_name(self) -> str:
        name = self.values.get("column")
        if name not in self.schema.names:
            raise SuiteError(f"The table has no column {name!r}.")
        return name


ExpectationType = Callable[[ExpectationArguments], Rule]


def build_range_violation_exprs(arguments: ExpectationArguments) -> dict[str, str]:
    """Build a predicate for each type of range violation: ``missing``, ``below`` and ``above``."""
    if not isinstance(arguments.column_type, NumericType):
        raise SuiteError(
            f"A range needs a numeric column, and {arguments.column} is not one."
        )
    value = _nan_to_null(arguments)
    min_value, max_value = arguments.bounds.values()
    return {
        "missing": is_missing(arguments.column, arguments.column_type),
        "below": "FALSE" if min_value is None else f"{value} < {literal(min_value)}",
        "above": "FALSE" if max_value is None else f"{value} > {literal(max_value)}",
    }


def merge_expectation_types(
    **custom_types: ExpectationType,
) -> Mapping[str, ExpectationType]:
    """Merge custom expectation types with the built-in types."""
    if conflicts := sorted(custom_types.keys() & BUILT_IN_TYPES.keys()):
        raise ValueError(f"Built-in types cannot be replaced: {', '.join(conflicts)}.")
    return MappingProxyType({**BUILT_IN_TYPES, **custom_types})


def _build_not_null_rule(arguments: ExpectationArguments) -> Rule:
    missing_expr = is_missing(arguments.column, arguments.column_type)
    return Rule(Metric.BAD_ROWS, missing_expr, arguments.mostly, **arguments.bounds)


def _build_between_rule(arguments: ExpectationArguments) -> Rule:
    violation_expr = any_of(build_range_violation_exprs(arguments).values())
    return Rule(Metric.BAD_ROWS, violation_expr, arguments.mostly, **arguments.bounds)


def _build_row_count_rule(arguments: ExpectationArguments) -> Rule:
    return Rule(Metric.ROW_COUNT, None, arguments.mostly, **arguments.bounds)


def _build_distinct_ratio_rule(arguments: ExpectationArguments) -> Rule:
    if not isinstance(arguments.column_type, AtomicType):
        raise SuiteError(
            f"A distinct share needs plain values, unlike {arguments.column}."
        )
    value = _nan_to_null(arguments)
    return Rule(Metric.DISTINCT_SHARE, value, arguments.mostly, **arguments.bounds)


BUILT_IN_TYPES: Mapping[str, ExpectationType] = MappingProxyType(
    {
        NOT_NULL: _build_not_null_rule,
        BETWEEN: _build_between_rule,
        ROW_COUNT: _build_row_count_rule,
        DISTINCT_SHARE: _build_distinct_ratio_rule,
    }
)


def _nan_to_null(arguments: ExpectationArguments) -> str:
    column = arguments.column
    return f"nanvl({column}, NULL)" if is_floating(arguments.column_type) else column


def _as_object(value: Any) -> Mapping[str, Any]:
    return value if isinstance(value, dict) else {}


def _as_text(value: Any) -> str | None:
    """Convert to a string, replacing unpaired surrogates, which JSON allows but Spark does not."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
