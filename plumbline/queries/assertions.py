"""Queries that run assertions on trips and other tables and report violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.assertions import (
    evaluate_assertions,
    expression_is_true,
    not_null,
    offending_rows,
    offending_value_counts,
    offending_values,
    positive,
    refers_to,
    find_duplicate_records,
    repeated_values,
    sql_test,
)
from plumbline.operators.failures import (
    ASSERTION,
    EXPECTATION,
    failed_checks,
    order_failures,
)
from plumbline.operators.frames import union_all
from plumbline.plans.layers import assert_layers, build_layers
from plumbline.queries.expectations import run_suite
from plumbline.queries.inputs import (
    RUN,
    load_source_trips,
    raw_trips,
    staged_trips,
    table,
)
from plumbline.trips import TRIPS
from plumbline.trips.checks import CODE_ASSERTIONS, STAGED_ASSERTIONS
from plumbline.trips.schema import STAGING, TRIP_KEY

IS_POSITIVE = sql_test("is_positive", "SELECT * FROM {table} WHERE {column} <= 0")
POSITIVE_COLUMNS = {
    "taxi_trips": ("total_amount", "trip_distance"),
    "lineitem": ("l_quantity", "l_discount"),
    "customer": ("c_acctbal",),
    "events": ("value",),
}


def run_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 27 assertions on the staged trips and the mart."""
    layers = build_layers(raw_trips(spark, data_dir), TRIPS, RUN)
    return assert_layers(layers, TRIPS).drop("check_no", "outcome", "offending", "note")


def union_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the failed assertions and expectations and number them, assertions first."""
    failures = order_failures(
        failed_checks(run_assertions(spark, data_dir), ASSERTION),
        failed_checks(run_suite(spark, data_dir), EXPECTATION, run_id=RUN.run_id),
    )
    return failures.select(
        "failure_no",
        "check_type",
        "check_name",
        "column_name",
        "failure_rate",
        "observed_value",
        "run_id",
    )


def assert_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the source columns that have a not-null assertion in staging."""
    required_fields = [
        field for field in STAGING.fields if not_null(field.name) in STAGED_ASSERTIONS
    ]
    assertions = [not_null(field.source) for field in required_fields]
    violations = offending_rows(load_source_trips(spark, data_dir), assertions)
    return violations.select(
        TRIP_KEY, "column_name", "vendorid", "tpep_pickup_datetime"
    )


def assert_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each staged code that is not an accepted value."""
    return offending_value_counts(staged_trips(spark, data_dir), CODE_ASSERTIONS)


def assert_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate pickup times in the staged trips, with their row counts."""
    return repeated_values(staged_trips(spark, data_dir), "pickup_datetime")


def assert_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with a negative distance or a non-positive total amount."""
    assertions = [
        expression_is_true("trip_distance", ">= 0"),
        expression_is_true("total_amount", "> 0"),
    ]
    violations = offending_values(staged_trips(spark, data_dir), assertions)
    return violations.select(
        "column_name", TRIP_KEY, "bad_value", "vendor_id", "pickup_datetime"
    )


def assert_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source trips with a zero or negative fare, with the columns needed to trace them."""
    violations = load_source_trips(spark, data_dir).filter(
        positive("fare_amount").offending
    )
    return violations.selectExpr(
        TRIP_KEY,
        "fare_amount",
        "tpep_pickup_datetime AS pickup_datetime",
        "tpep_dropoff_datetime AS dropoff_datetime",
        "trip_distance",
        "vendorid AS vendor_id",
    )


def assert_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded model calls for each failure ID missing from ``check_failures``."""
    assertion = refers_to(
        "failure_id", table(spark, data_dir, "check_failures"), "failure_id"
    )
    return assertion.violations(
        table(spark, data_dir, "model_replies"), assertion.column
    )


def custom_sql_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reusable ``is_positive`` SQL test to six columns across four tables."""

    def check_table(table_name: str) -> DataFrame:
        assertions = [IS_POSITIVE(column) for column in POSITIVE_COLUMNS[table_name]]
        return evaluate_assertions(
            table(spark, data_dir, table_name), assertions
        ).selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "total_rows",
            "bad_rows",
            "success",
        )

    return union_all(map(check_table, POSITIVE_COLUMNS))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records in the source trips, ignoring the trip ID."""
    return find_duplicate_records(
        load_source_trips(spark, data_dir), TRIP_KEY
    ).selectExpr(
        "first_key AS first_trip_id",
        "last_key AS last_trip_id",
        "n_records",
        "tpep_pickup_datetime",
        "pulocationid",
        "total_amount",
    )
