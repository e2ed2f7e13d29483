"""Queries that run expectation suites on trips and other tables."""

from __future__ import annotations

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import recode
from plumbline.functions.times import explode_date_range
from plumbline.operators.expectations import (
    RESULT_COLUMNS,
    evaluate_on_sample,
    evaluate_suites,
    offending_conditions,
    range_breakdown,
    summarize_results,
)
from plumbline.operators.failures import (
    EXPECTATION,
    CheckedTable,
    failed_checks,
    with_samples,
)
from plumbline.operators.frames import union_all, with_columns
from plumbline.operators.ranking import get_first_rows
from plumbline.operators.samples import get_first_bad_rows
from plumbline.operators.suites import BETWEEN, DISTINCT_SHARE, NOT_NULL, ROW_COUNT
from plumbline.plans.validation import backfill_suite, validate_table
from plumbline.queries.inputs import (
    RUN,
    load_dated_trips,
    load_source_trips,
    staged_trips,
    table,
)
from plumbline.session import new_shared_path
from plumbline.sources.suites import read_stored_suites, read_suite_file
from plumbline.sources.tables import publish_view
from plumbline.trips import TRIPS
from plumbline.trips.checks import (
    BILLING_SUITE,
    BILLING_TYPES,
    RAW_SUITE,
    STAGED_SUITE,
    STAGED_SUITE_FILE,
)
from plumbline.trips.schema import TRIP_DATE, TRIP_KEY

STAGED_LABEL = f"staging.{TRIPS.staged_view}"
QUICK_CHECK_ROWS = 50_000
DELIVERED_DATES = (date(2024, 1, 1), date(2024, 1, 31))
OTHER_TABLES = ("lineitem", "orders", "events")

_COUNTS = ("total_rows", "bad_rows", "failure_rate", "success")


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the suite's 13 expectations on all staged trips."""
    return evaluate_suites(staged_trips(spark, data_dir), STAGED_SUITE).select(
        *RESULT_COLUMNS
    )


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suite's overall result on the staged trips, with pass and fail counts."""
    return summarize_results(run_suite(spark, data_dir), RUN.run_id, STAGED_LABEL)


def validate_standalone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged view on demand, write a JSON report and return the overall result."""
    publish_view(staged_trips(spark, data_dir), TRIPS.staged_view)
    report_path = new_shared_path(spark, "validation")
    return validate_table(
        spark,
        TRIPS.staged_view,
        TRIP_KEY,
        STAGED_SUITE_FILE,
        report_path,
        RUN.run_id,
        STAGED_LABEL,
    )


def suite_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a failure record for each failed expectation, with its first bad rows as samples."""
    staged = CheckedTable(STAGED_LABEL, staged_trips(spark, data_dir), TRIP_KEY)
    results = evaluate_suites(staged.rows, STAGED_SUITE)
    failures = failed_checks(results, EXPECTATION, staged.name, RUN.run_id)
    return with_samples(failures, [staged]).selectExpr(
        "check_no",
        "check_name",
        "check_type",
        "column_name",
        "failure_rate",
        "observed_value",
        "run_id",
        "size(sample_bad_rows) AS sample_count",
        "array_join(sample_keys, ',') AS sample_trip_ids",
        "'[' || array_join(sample_bad_rows, ',') || ']' AS sample_bad_rows",
    )


def bad_row_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten source trips that violate each not-null and range expectation."""
    trips = load_source_trips(spark, data_dir)
    kind_by_type = {NOT_NULL: "not_null", BETWEEN: "between"}
    kind_by_check = {
        check.number: kind_by_type[check.type] for check in RAW_SUITE.expectations
    }
    column_by_check = {
        check.number: check.column_name for check in RAW_SUITE.expectations
    }
    return get_first_bad_rows(
        trips, offending_conditions(trips, RAW_SUITE), TRIP_KEY
    ).selectExpr(
        f"{recode('check_no', kind_by_check)} AS check_kind",
        f"{recode('check_no', column_by_check)} AS column_name",
        "sample_no",
        *trips.columns,
    )


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of the source trips, before staging masks missing values."""
    results = evaluate_suites(
        load_source_trips(spark, data_dir), RAW_SUITE.only(NOT_NULL)
    )
    return results.select("column_name", "mostly", *_COUNTS)


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check value ranges in the source trips, separating lower and upper bound violations."""
    return range_breakdown(load_source_trips(spark, data_dir), RAW_SUITE)


def expect_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the minimum row count per day to detect low-volume and missing days."""
    date_spine = spark.sql(
        f"SELECT {explode_date_range(*DELIVERED_DATES)} AS {TRIP_DATE}"
    )
    results = evaluate_suites(
        load_dated_trips(spark, data_dir),
        STAGED_SUITE.only(ROW_COUNT),
        by=[TRIP_DATE],
        expected_groups=date_spine,
    )
    return results.selectExpr(
        TRIP_DATE, "total_rows AS row_count", "success", "failure_rate"
    )


def expect_unique_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the distinct ratio of pickup times per day and vendor to detect stuck meter clocks."""
    trips = load_dated_trips(spark, data_dir)
    group_keys = [TRIP_DATE, "vendor_id"]
    return evaluate_suites(
        trips, STAGED_SUITE.only(DISTINCT_SHARE), by=group_keys
    ).select(
        *group_keys,
        "total_rows",
        "distinct_values",
        "observed_value",
        "failure_rate",
        "success",
    )


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the billing suite, which combines custom expectation types with a built-in one."""
    results = evaluate_suites(
        staged_trips(spark, data_dir), BILLING_SUITE, types=BILLING_TYPES
    )
    return results.select("check_name", *_COUNTS)


def run_stored_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all user-defined suites on the source trips in one scan, reporting invalid entries."""
    stored = read_stored_suites(table(spark, data_dir, "expectation_suites"))
    return evaluate_suites(load_source_trips(spark, data_dir), *stored.suites).select(
        "suite_name",
        "check_no",
        "check_name",
        "column_name",
        "outcome",
        "failure_rate",
        "observed_value",
    )


def suite_other_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a JSON suite on each of three unrelated tables, numbering checks across all suites."""
    table_results, check_offset = [], 0
    for table_name in OTHER_TABLES:
        suite = read_suite_file(files(__package__) / "suites" / f"{table_name}.json")
        results = evaluate_suites(table(spark, data_dir, table_name), suite)
        table_results.append(
            with_columns(results, check_no=f"check_no + {check_offset}")
        )
        check_offset += len(suite.expectations)
    return union_all(table_results).selectExpr(
        "suite_name AS table_name", *RESULT_COLUMNS
    )


def validation_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick validation on only the first 50,000 staged trips."""
    first_trips = get_first_rows(
        staged_trips(spark, data_dir), TRIP_KEY, QUICK_CHECK_ROWS
    )
    results = evaluate_suites(first_trips, STAGED_SUITE)
    return results.selectExpr(*RESULT_COLUMNS, "total_rows AS rows_checked")


def suite_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate range expectation results from an unbiased sample of about 50,000 staged trips."""
    range_suite = STAGED_SUITE.only(BETWEEN)
    results = evaluate_on_sample(
        staged_trips(spark, data_dir), range_suite, TRIP_KEY, QUICK_CHECK_ROWS
    )
    return results.selectExpr(
        "column_name",
        "table_rows AS total_rows",
        "total_rows AS sample_rows",
        "measured AS failure_rate",
        "success",
    )


def suite_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store the suite's results by pickup date to show when a check began failing."""
    results_path = new_shared_path(spark, "daily-results")
    return backfill_suite(
        load_dated_trips(spark, data_dir), STAGED_SUITE, TRIP_DATE, results_path
    )
