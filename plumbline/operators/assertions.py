"""Data quality assertions: checks that fail if any row violates them.

Nulls violate only ``not_null``. NaN is not null, and it is greater than any number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numbers import RATE_PLACES, round_half_up
from plumbline.functions.sql import array, is_in, literal, named_columns, quote
from plumbline.operators.counting import Counter, count_rows
from plumbline.operators.frames import inline_rows, tag_matches, union_all, with_columns
from plumbline.records import Schema
from plumbline.session import get_error_message

RECORDS_PER_TASK = 250_000
# Maximum number of values that ``freqItems`` tracks.
FREQUENT_RECORDS = 10_000

_CHECK: Schema = {
    "check_no": "int",
    "check_name": "string",
    "column_name": "string",
    "offending": "string",
    "slot": "int",
    "note": "string",
}


@dataclass(frozen=True)
class RowAssertion:
    """A row-level assertion; ``offending`` is a SQL predicate that is true for failing rows."""

    name: str
    column: str
    offending: str


@dataclass(frozen=True)
class QueryAssertion:
    """An assertion defined by a query. Each returned row counts as ``weight`` failing rows."""

    name: str
    column: str
    violations: Callable[[DataFrame, str], DataFrame]
    weight: str = "1"


Assertion = RowAssertion | QueryAssertion


def not_null(column: str) -> RowAssertion:
    """Assert that the column contains no nulls."""
    return RowAssertion("not_null", column, f"{quote(column)} IS NULL")


def accepted_values(column: str, values: Iterable[Any]) -> RowAssertion:
    """Assert that every non-null value in the column is one of ``values``."""
    quoted_col = quote(column)
    predicate = f"{quoted_col} IS NOT NULL AND NOT {is_in(quoted_col, values)}"
    return RowAssertion("accepted_values", column, predicate)


def expression_is_true(column: str, condition: str) -> RowAssertion:
    """Assert that the column satisfies a SQL condition appended to its name, such as ``>= 0``."""
    return RowAssertion(
        "expression_is_true", column, f"NOT ({quote(column)} {condition})"
    )


def positive(column: str) -> RowAssertion:
    """Assert that the column's values are greater than zero."""
    return RowAssertion(f"positive_{column}", column, f"{quote(column)} <= 0")


def unique(column: str) -> QueryAssertion:
    """Assert that the column has no duplicates. Every row with a duplicated value fails."""
    return QueryAssertion("unique", column, repeated_values, weight="n_records")


def refers_to(column: str, parent_df: DataFrame, parent_column: str) -> QueryAssertion:
    """Assert referential integrity: every non-null value exists in the parent table's column.

    Both sides are deduplicated on the join key first, so hot keys cannot skew the join.
    """

    def find_orphan_keys(df: DataFrame, name: str) -> DataFrame:
        parent_keys_df = parent_df.selectExpr(
            f"{quote(parent_column)} AS {quote(name)}"
        ).distinct()
        return _value_counts(df, name).join(parent_keys_df, name, "left_anti")

    return QueryAssertion("refers_to", column, find_orphan_keys, weight="n_records")


def sql_test(name: str, template: str) -> Callable[[str], QueryAssertion]:
    """Build a reusable assertion from a SQL template that selects failing rows.

    The template can reference ``{table}`` and ``{column}``.
    """

    def find_violations(df: DataFrame, column: str) -> DataFrame:
        return df.sparkSession.sql(template, table=df, column=df[quote(column)])

    return lambda column: QueryAssertion(name, column, find_violations)


def evaluate_assertions(
    df: DataFrame,
    assertions: Sequence[Assertion],
    count: Counter = count_rows,
    broken: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return one result row per assertion. Row assertions and the row count share one scan.

    ``outcome`` is passed, failed or error. An assertion errors if it raises ``AnalysisException``
    or its check number is in ``broken``. Error rows have a ``note`` and null failure metrics, and
    do not affect the other assertions.
    """
    checks = dict(enumerate(assertions, start=1))
    errors = dict(broken or {})
    try:
        return _results(df, checks, errors, count)
    except AnalysisException:
        for check_no, check in checks.items():
            try:
                _results(df, {check_no: check}, errors, count_rows)
            except AnalysisException as error:
                errors[check_no] = get_error_message(error)
        return _results(df, checks, errors, count)


def offending_rows(df: DataFrame, assertions: Sequence[RowAssertion]) -> DataFrame:
    """Return each row once per assertion it fails, tagged with ``check_no`` and ``column_name``."""
    predicates = {
        check_no: check.offending for check_no, check in enumerate(assertions, start=1)
    }
    column_names = literal([check.column for check in assertions])
    violations_df = tag_matches(df, predicates, "check_no")
    return with_columns(
        violations_df, column_name=f"element_at({column_names}, check_no)"
    )


def offending_values(df: DataFrame, assertions: Sequence[RowAssertion]) -> DataFrame:
    """Return ``offending_rows`` with ``bad_value`` added. Checked columns need a common type."""
    values = array(quote(check.column) for check in assertions)
    return with_columns(
        offending_rows(df, assertions), bad_value=f"element_at({values}, check_no)"
    )


def offending_value_counts(
    df: DataFrame, assertions: Sequence[RowAssertion]
) -> DataFrame:
    """Count violations by checked column and failing value."""
    bad_df = offending_values(df, assertions)
    return bad_df.groupBy("column_name", "bad_value").agg(
        *named_columns(n_records="count(*)")
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its row count."""
    return _value_counts(df, column).filter("n_records > 1")


def find_duplicate_records(df: DataFrame, row_key: str) -> DataFrame:
    """Find records that are identical apart from ``row_key``, with their min and max keys.

    Most records are unique, so map-side aggregation would only waste memory. They are first
    repartitioned by content, about ``RECORDS_PER_TASK`` per task regardless of table size. Heavy
    hitters that would skew a partition are detected up front and do use map-side aggregation.
    Both paths compare full record contents rather than hashes.
    """
    key = quote(row_key)
    content = [quote(name) for name in df.columns if name != row_key]
    aggs = named_columns(
        first_key=f"min({key})", last_key=f"max({key})", n_records="count(*)"
    )
    tasks = max(
        df.count() // RECORDS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_frequent = _heavy_hitter_condition(
        df, content, share=1 / min(tasks, FREQUENT_RECORDS)
    )
    splits = df.filter(f"NOT {is_frequent}").repartition(tasks, *content), df.filter(
        is_frequent
    )
    return union_all(split.groupBy(*content).agg(*aggs) for split in splits).filter(
        "n_records > 1"
    )


def _heavy_hitter_condition(df: DataFrame, content: Sequence[str], share: float) -> str:
    """Build a predicate matching records that account for more than ``share`` of the rows.

    The match is approximate and may include false positives.
    """
    hash_expr = f"xxhash64({', '.join(content)})"
    hashes_df = df.selectExpr(f"{hash_expr} AS digest")
    return is_in(hash_expr, hashes_df.freqItems(["digest"], share).first()[0])


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    key = quote(column)
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(n_records="count(*)"))
    )


def _results(
    df: DataFrame,
    checks: Mapping[int, Assertion],
    errors: Mapping[int, str],
    count: Counter,
) -> DataFrame:
    valid = {
        check_no: check for check_no, check in checks.items() if check_no not in errors
    }
    predicates = {
        n: check.offending
        for n, check in valid.items()
        if isinstance(check, RowAssertion)
    }
    queries = {
        check_no: check
        for check_no, check in valid.items()
        if check_no not in predicates
    }
    counts_df = count(df, list(predicates.values()))
    if queries:
        subqueries = F.array(
            *(_count_violations(df, check).scalar() for check in queries.values())
        )
        counts_df = counts_df.withColumn("counts", F.concat("counts", subqueries))
    count_indices = {
        check_no: index for index, check_no in enumerate([*predicates, *queries])
    }
    check_rows = [
        (
            n,
            check.name,
            check.column,
            predicates.get(n),
            count_indices.get(n),
            errors.get(n),
        )
        for n, check in checks.items()
    ]
    return counts_df.selectExpr("*", inline_rows(check_rows, _CHECK)).selectExpr(
        "check_no",
        "check_name",
        "column_name",
        "total_rows",
        "counts[slot] AS bad_rows",
        f"{round_half_up('try_divide(bad_rows, total_rows)', RATE_PLACES)} AS failure_rate",
        "bad_rows = 0 AS success",
        "CASE WHEN success THEN 'passed' WHEN NOT success THEN 'failed' ELSE 'error' END outcome",
        "offending",
        "note",
    )


def _count_violations(df: DataFrame, check: QueryAssertion) -> DataFrame:
    return check.violations(df, check.column).selectExpr(
        f"coalesce(sum({check.weight}), 0)"
    )
