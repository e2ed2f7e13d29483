"""Failure records with a common schema for assertions, expectations and pipeline step errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import literal
from plumbline.operators.frames import create_constant_df, union_all, with_columns
from plumbline.operators.samples import sample_lists
from plumbline.records import UNKNOWN, Schema

ASSERTION = "assertion"
EXPECTATION = "expectation"
SIGNAL = "signal"
STEP = "step"

FAILURE_SCHEMA: Schema = {
    "table_name": "string",
    "check_type": "string",
    "check_no": "int",
    "check_name": "string",
    "column_name": "string",
    "failure_rate": "double",
    "observed_value": "double",
    "run_id": "string",
    "offending": "string",
    "error_output": "string",
}


class CheckedTable(NamedTuple):
    """A table, its name in check results, and the key column used to order its sample rows."""

    name: str
    rows: DataFrame
    row_key: str


def failed_checks(
    results: DataFrame,
    check_type: str | None = None,
    table_name: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the check results that did not pass as ``FAILURE_SCHEMA`` records.

    The optional arguments fill in columns missing from ``results``. A check that could not be
    evaluated has validated no rows, so its failure rate is 1. Its note becomes ``error_output``.
    """
    results = with_columns(
        results.withColumnRenamed("note", "error_output"),
        failure_rate="if(success IS NULL, 1D, failure_rate)",
    )
    defaults = {"check_type": check_type, "table_name": table_name, "run_id": run_id}
    columns = set(results.columns)
    return results.filter("success IS NOT TRUE").selectExpr(
        *(
            (
                name
                if name in columns
                else f"cast({literal(defaults.get(name))} AS {dtype}) AS {name}"
            )
            for name, dtype in FAILURE_SCHEMA.items()
        )
    )


def broken_steps(spark: SparkSession, errors: Mapping[str, str]) -> DataFrame:
    """Build a ``FAILURE_SCHEMA`` record for each step that raised, including its error message."""
    common = {"check_type": STEP, "column_name": UNKNOWN, "failure_rate": 1.0}
    records = (
        dict(common, check_name=step, error_output=error)
        for step, error in errors.items()
    )
    return create_constant_df(
        spark,
        (tuple(map(record.get, FAILURE_SCHEMA)) for record in records),
        FAILURE_SCHEMA,
    )


def order_failures(*failures: DataFrame) -> DataFrame:
    """Union one run's failures and number them with ``failure_no``, without deduplicating.

    Assertions come first, sorted by name and column, then expectations in suite order. The result
    has at most one row per configured check, regardless of data volume.
    """
    suite_position = f"if(check_type = '{EXPECTATION}', check_no, 0)"
    entry = f"struct(check_type, {suite_position}, check_name, column_name, struct(*) AS failure)"
    return (
        union_all(failures)
        .selectExpr(f"sort_array(collect_list({entry})) AS entries")
        .selectExpr("posexplode(entries.failure) AS (place, failure)")
        .selectExpr("place + 1 AS failure_no", "failure.*")
    )


def with_samples(failures: DataFrame, tables: Sequence[CheckedTable]) -> DataFrame:
    """Add the first offending rows to a run's failures as ``sample_keys`` and ``sample_bad_rows``.

    The failures, at most one per configured check, are collected to the driver first. Each table
    is then queried once for all of its failed checks. Tables with no failed checks are not read.
    """
    records = failures.select(*FAILURE_SCHEMA).collect()
    collected_df = create_constant_df(failures.sparkSession, records, FAILURE_SCHEMA)
    samples = []
    for table in tables:
        predicates = {
            record.offending for record in records if record.table_name == table.name
        }
        if conditions := sorted(predicates - {None}):
            samples.append(_samples_by_condition(table, conditions))
    empty_array = "cast(array() AS array<string>)"
    if not samples:
        return with_columns(
            collected_df, sample_keys=empty_array, sample_bad_rows=empty_array
        )
    return with_columns(
        collected_df.join(union_all(samples), ["table_name", "offending"], "left"),
        sample_keys=f"coalesce(sample_keys, {empty_array})",
        sample_bad_rows=f"coalesce(sample_bad_rows, {empty_array})",
    )


def with_defaults(failures: DataFrame) -> DataFrame:
    """Fill null identifiers with ``unknown`` and null rates with 0. Empty strings are preserved."""
    columns = ("run_id", "check_name", "check_type", "column_name")
    defaults = {name: f"coalesce({name}, '{UNKNOWN}')" for name in columns}
    return with_columns(failures, **defaults, failure_rate="coalesce(failure_rate, 0D)")


def deduplicate_failures(failures: DataFrame) -> DataFrame:
    """Deduplicate reported failures by ``failure_id`` and fill in defaults."""
    return with_defaults(failures.dropDuplicates(["failure_id"]))


def _samples_by_condition(table: CheckedTable, conditions: list[str]) -> DataFrame:
    return sample_lists(
        table.rows, dict(enumerate(conditions)), table.row_key
    ).selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{literal(conditions)}[check_no] AS offending",
        "sample_keys",
        "sample_bad_rows",
    )
