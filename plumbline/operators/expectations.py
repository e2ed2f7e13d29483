"""Evaluate expectations: data quality checks that tolerate a fraction of invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from plumbline.functions.numbers import (
    RATE_PLACES,
    is_sampled,
    round_half_up,
    share,
    within_tolerance,
)
from plumbline.functions.sql import literal, named_columns, quote
from plumbline.operators.counting import Counter, count_rows
from plumbline.operators.frames import inline_rows, with_columns
from plumbline.operators.suites import (
    BETWEEN,
    BUILT_IN_TYPES,
    ExpectationArguments,
    Expectation,
    ExpectationType,
    Metric,
    Rule,
    Suite,
    build_range_violation_exprs,
)
from plumbline.records import Schema

log = logging.getLogger(__name__)

RESULT_COLUMNS = (
    "check_no",
    "check_name",
    "column_name",
    "success",
    "failure_rate",
    "observed_value",
)

_CHECK_SCHEMA: Schema = {
    "suite_name": "string",
    "check_no": "int",
    "check_name": "string",
    "column_name": "string",
    "problem": "string",
    "note": "string",
    "measure": "string",
    "expression": "string",
    "slot": "int",
    "mostly": "double",
    "min_value": "double",
    "max_value": "double",
}


@dataclass(frozen=True)
class _Check:
    """An expectation with either its resolved rule or the reason it could not be resolved."""

    suite_name: str
    expectation: Expectation
    rule: Rule | None = None
    problem: str | None = None
    note: str | None = None


def evaluate_suites(
    df: DataFrame,
    *suites: Suite,
    by: Sequence[str] = (),
    expected_groups: DataFrame | None = None,
    types: Mapping[str, ExpectationType] = BUILT_IN_TYPES,
    count: Counter = count_rows,
    broken: Mapping[int, str] | None = None,
) -> DataFrame:
    """Evaluate all expectations in one scan, returning a row per expectation and ``by`` group.

    ``outcome`` is passed, failed, skipped (unknown type) or error (invalid for this table).
    Skipped and error rows have null metrics, give the reason in ``note`` and do not affect other
    results. ``failure_rate`` and ``observed_value`` are rounded, but pass/fail uses the unrounded
    ``measured``. ``offending`` is the predicate matching a row-level expectation's invalid rows.

    Groups in ``expected_groups`` are evaluated even if they are empty. ``count`` computes the
    counts when there is no grouping. ``broken`` maps expectation numbers to error messages for
    expectations that are known to raise on this data.
    """
    checks = [
        (
            _Check(
                suite.name,
                expectation,
                problem="error",
                note=broken[expectation.number],
            )
            if broken and expectation.number in broken
            else _resolve_check(df, suite.name, expectation, types)
        )
        for suite in suites
        for expectation in suite.expectations
    ]
    rules = [check.rule for check in checks if check.rule]
    conditions = _distinct_expressions(rules, Metric.BAD_ROWS)
    distinct_exprs = _distinct_expressions(rules, Metric.DISTINCT_SHARE)
    counts_df = (
        count_rows(df, conditions, distinct_exprs, by)
        if by
        else count(df, conditions, distinct_exprs)
    )
    if expected_groups is not None:
        counts_df = _add_empty_groups(counts_df, expected_groups, by)
    check_rows = [_to_check_row(check, conditions, distinct_exprs) for check in checks]
    return _build_results(
        counts_df.selectExpr("*", inline_rows(check_rows, _CHECK_SCHEMA)), by
    )


def evaluate_on_sample(
    df: DataFrame, suite: Suite, row_key: str, sample_size: int
) -> DataFrame:
    """Evaluate a suite on a uniform, deterministic sample of about ``sample_size`` rows.

    ``table_rows`` is the row count of the full table; ``total_rows`` is that of the sample.
    """
    table_rows = df.count()
    sample_df = df.filter(
        is_sampled(
            quote(row_key), sample_size / max(table_rows, 1), "validation sample"
        )
    )
    return with_columns(
        evaluate_suites(sample_df, suite), table_rows=f"bigint({table_rows})"
    )


def summarize_results(results: DataFrame, run_id: str, table_name: str) -> DataFrame:
    """Aggregate a suite's results into one row. Any unevaluated expectation prevents success."""
    failed_numbers = "sort_array(collect_list(check_no) FILTER (WHERE NOT success))"
    return results.selectExpr(
        f"{literal(run_id)} AS run_id",
        f"{literal(table_name)} AS table_name",
        "count_if(success IS NOT TRUE) = 0 AS success",
        "count(success) AS total_expectations",
        "count_if(success) AS passed",
        "count_if(NOT success) AS failed",
        "count_if(success IS NULL) AS not_evaluated",
        f"array_join(cast({failed_numbers} AS array<string>), ',') AS failed_checks",
    )


def range_breakdown(df: DataFrame, suite: Suite) -> DataFrame:
    """Evaluate a suite's range expectations, splitting violations into missing, below and above."""
    conditions, range_rows = [], []
    for expectation in suite.only(BETWEEN).expectations:
        arguments = ExpectationArguments(expectation.arguments, df.schema)
        range_rows.append((expectation.column_name, arguments.mostly, len(conditions)))
        conditions.extend(build_range_violation_exprs(arguments).values())
    schema = {"column_name": "string", "mostly": "double", "slot": "int"}
    failure_rate = share("bad_rows", "total_rows")
    return (
        count_rows(df, conditions)
        .selectExpr("*", inline_rows(range_rows, schema))
        .selectExpr(
            "column_name",
            "counts[slot] AS missing_rows",
            "counts[slot + 1] AS below_rows",
            "counts[slot + 2] AS above_rows",
            "total_rows",
            "missing_rows + below_rows + above_rows AS bad_rows",
            f"{round_half_up(failure_rate, RATE_PLACES)} AS failure_rate",
            f"{within_tolerance(failure_rate, 'mostly')} AS success",
        )
    )


def offending_conditions(df: DataFrame, suite: Suite) -> dict[int, str]:
    """Map each row-level expectation's number to the predicate matching its invalid rows."""
    checks = (
        _resolve_check(df, suite.name, expectation, BUILT_IN_TYPES)
        for expectation in suite.expectations
    )
    return {
        check.expectation.number: check.rule.expression
        for check in checks
        if check.rule and check.rule.measure == Metric.BAD_ROWS
    }


def _resolve_check(
    df: DataFrame,
    suite_name: str,
    expectation: Expectation,
    types: Mapping[str, ExpectationType],
) -> _Check:
    """Build an expectation's rule in isolation, so an invalid one cannot fail the shared scan."""
    if expectation.type not in types:
        outcome = "skipped"
        reason = f"Unknown expectation type {expectation.type!r}."
    else:
        try:
            rule = types[expectation.type](
                ExpectationArguments(expectation.arguments, df.schema)
            )
            if expectation.type not in BUILT_IN_TYPES:
                _validate_rule(df, rule)
            return _Check(suite_name, expectation, rule)
        except (
            PySparkException,
            ArithmeticError,
            LookupError,
            TypeError,
            ValueError,
        ) as error:
            outcome, reason = "error", str(error)
    log.warning(
        "Expectation %d of suite %r: %s", expectation.number, suite_name, reason
    )
    return _Check(suite_name, expectation, problem=outcome, note=reason)


def _validate_rule(df: DataFrame, rule: Rule) -> None:
    """Validate a custom expression's names and types with Spark's analyzer; no data is read."""
    conditions = _distinct_expressions([rule], Metric.BAD_ROWS)
    count_rows(df, conditions, _distinct_expressions([rule], Metric.DISTINCT_SHARE))


def _distinct_expressions(rules: Sequence[Rule], metric: Metric) -> list[str]:
    return list(
        dict.fromkeys(rule.expression for rule in rules if rule.measure == metric)
    )


def _to_check_row(
    check: _Check, conditions: list[str], distinct_exprs: list[str]
) -> tuple:
    """Convert a check to a ``_CHECK_SCHEMA`` row, where ``slot`` is its index in ``counts``."""
    expectation, rule = check.expectation, check.rule
    fields = {
        "suite_name": check.suite_name,
        "check_no": expectation.number,
        "check_name": expectation.type,
        "column_name": expectation.column_name,
        "problem": check.problem,
        "note": check.note,
        **(asdict(rule) if rule else {}),
    }
    if rule and rule.measure == Metric.BAD_ROWS:
        fields["slot"] = conditions.index(rule.expression)
    elif rule and rule.measure == Metric.DISTINCT_SHARE:
        fields["slot"] = len(conditions) + distinct_exprs.index(rule.expression)
    return tuple(map(fields.get, _CHECK_SCHEMA))


def _add_empty_groups(
    counts: DataFrame, groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    return (
        counts.unionByName(groups.select(*by), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *named_columns(
                total_rows="coalesce(max(total_rows), 0)", counts="max(counts)"
            )
        )
    )


def _build_results(checks: DataFrame, by: Sequence[str]) -> DataFrame:
    is_row_level = f"measure = '{Metric.BAD_ROWS}'"
    is_row_count = f"measure = '{Metric.ROW_COUNT}'"
    is_distinct_share = f"measure = '{Metric.DISTINCT_SHARE}'"
    count = "coalesce(get(counts, slot), 0)"
    metric_value = f"""
        CASE WHEN {is_row_level} THEN {share(count, "total_rows")}
             WHEN {is_row_count} THEN double(total_rows)
             WHEN {is_distinct_share} THEN {count} / greatest(total_rows, 1)
        END
    """
    success = f"""
        CASE WHEN {is_row_level} THEN {within_tolerance("measured", "mostly")}
             WHEN problem IS NULL THEN (measured BETWEEN min_value AND max_value) IS NOT FALSE
        END
    """
    failure_rate = f"""
        CASE WHEN {is_row_level} THEN measured
             WHEN success THEN 0D
             WHEN {is_row_count} THEN 1D
             ELSE 1D - measured
        END
    """
    evaluated_df = checks.selectExpr(
        "*", f"{metric_value} AS measured", f"{success} AS success"
    )
    return evaluated_df.selectExpr(
        *by,
        "suite_name",
        "check_no",
        "check_name",
        "column_name",
        "coalesce(problem, if(success, 'passed', 'failed')) AS outcome",
        "success",
        f"{round_half_up(failure_rate, RATE_PLACES)} AS failure_rate",
        f"{round_half_up('measured', RATE_PLACES)} AS observed_value",
        "measured",
        "mostly",
        "total_rows",
        f"if({is_row_level}, {count}, NULL) AS bad_rows",
        f"if({is_distinct_share}, {count}, NULL) AS distinct_values",
        f"if({is_row_level}, expression, NULL) AS offending",
        "note",
    )
