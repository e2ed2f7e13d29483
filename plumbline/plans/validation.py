"""Validate a table on demand and backfill daily validation results."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.json_text import to_json
from plumbline.functions.sql import struct
from plumbline.operators.expectations import (
    RESULT_COLUMNS,
    evaluate_suites,
    summarize_results,
)
from plumbline.operators.failures import (
    EXPECTATION,
    CheckedTable,
    failed_checks,
    with_samples,
)
from plumbline.operators.suites import BUILT_IN_TYPES, ExpectationType, Suite
from plumbline.plans.checking import TableChecker
from plumbline.sources.files import claim_output_path
from plumbline.sources.suites import read_suite_file
from plumbline.sources.tables import read_or_empty, overwrite_date_partitions

_REPORT_COLUMNS = (
    "check_no",
    "check_name",
    "column_name",
    "failure_rate",
    "observed_value",
    "error_output",
)


def validate_table(
    spark: SparkSession,
    table_name: str,
    row_key: str,
    suite_file: str | Traversable,
    folder: str,
    run_id: str = "manual",
    label: str | None = None,
    types: Mapping[str, ExpectationType] = BUILT_IN_TYPES,
) -> DataFrame:
    """Evaluate a suite on a named table or view, write ``folder/report`` and return its summary.

    The report is a single JSON object containing the summary and the ``failures`` with their
    sample rows. ``label`` overrides the table name in the summary. Failed validation is reported
    in the result, while a missing suite or table raises an exception.
    """
    suite = read_suite_file(suite_file)
    if not spark.catalog.tableExists(table_name):
        raise LookupError(
            f"There is no table or view {table_name}. Stage a delivery first."
        )
    table = CheckedTable(label or table_name, spark.table(table_name), row_key)
    results = TableChecker(table.rows).expectation_results(suite, types)
    summary = summarize_results(results, run_id, table.name)

    failures = with_samples(
        failed_checks(results, EXPECTATION, table.name, run_id), [table]
    )
    samples_expr = "transform(sample_bad_rows, row -> parse_json(row))"
    failure_struct = struct(
        **{name: name for name in _REPORT_COLUMNS}, sample_bad_rows=samples_expr
    )
    sorted_failures_expr = (
        f"array_sort(collect_list({failure_struct}), (a, b) -> a.check_no - b.check_no)"
    )
    report = summary.withColumn(
        "failures", failures.selectExpr(sorted_failures_expr).scalar()
    )
    claim_output_path(spark, f"{folder}/report")
    report.selectExpr(to_json("struct(*)")).write.mode("overwrite").text(
        f"{folder}/report"
    )
    return summary


def backfill_suite(
    df: DataFrame, suite: Suite, date_col: str, results_path: str
) -> DataFrame:
    """Evaluate a suite for each date in ``date_col`` and return all stored results.

    All dates are evaluated in one scan. Only the result partitions for those dates are overwritten.
    """
    results = evaluate_suites(df, suite, by=[date_col]).select(
        date_col, *RESULT_COLUMNS
    )
    overwrite_date_partitions(results, results_path, date_col)
    return read_or_empty(df.sparkSession, results_path, dict(results.dtypes))
