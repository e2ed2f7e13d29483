"""Data analysis queries: profiling, failure segmentation, drift, proposed bounds and ML models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import literal
from plumbline.operators.bounds import propose_bounds
from plumbline.operators.expectations import offending_conditions
from plumbline.operators.imputation import fit_linear_models, with_estimates
from plumbline.operators.profiling import (
    count_bad_rows_by_segment,
    estimate_distinct_ratios,
    detect_null_rate_shifts,
    profile_columns,
)
from plumbline.operators.severity import train_severity_model
from plumbline.operators.signals import compute_daily_drift
from plumbline.operators.suites import BETWEEN
from plumbline.queries.inputs import (
    load_dated_trips,
    load_source_trips,
    staged_trips,
    table,
)
from plumbline.trips.checks import STAGED_SUITE
from plumbline.trips.schema import RAW_PICKUP_DATE, TRIP_DATE, TRIP_KEY

MIN_DISTINCT_SHARE = 0.01
SEGMENT_DIMENSIONS = ("vendor_id", "pickup_location_id", "payment_type", TRIP_DATE)
FARE_HOLDOUT_START = datetime(2024, 1, 25)
SEVERITY_HOLDOUT_START = datetime(2024, 1, 16, tzinfo=UTC)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column's null, NaN and distinct counts and range to guide thresholds."""
    trips = load_source_trips(spark, data_dir).drop(TRIP_KEY)
    return profile_columns(trips, trips.columns)


def unique_proportion_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the distinct ratio of all source columns at once, using approximate counts."""
    trips = load_source_trips(spark, data_dir).drop(TRIP_KEY)
    return estimate_distinct_ratios(trips, trips.columns, MIN_DISTINCT_SHARE)


def failure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each range expectation's bad rows by vendor, pickup zone, payment type and date."""
    trips = load_dated_trips(spark, data_dir)
    range_suite = STAGED_SUITE.only(BETWEEN)
    predicates = offending_conditions(trips, range_suite)
    conditions = {
        check.column_name: predicates[check.number]
        for check in range_suite.expectations
    }
    return count_bad_rows_by_segment(trips, conditions, SEGMENT_DIMENSIONS)


def null_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date on which the fare null rate increased in each pickup zone."""
    trips = load_source_trips(spark, data_dir)
    return detect_null_rate_shifts(
        trips, "fare_amount", "pulocationid", RAW_PICKUP_DATE
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift in fares, distances and totals against the preceding week."""
    measures = ("fare_amount", "trip_distance", "total_amount")
    return compute_daily_drift(load_dated_trips(spark, data_dir), TRIP_DATE, measures)


def fare_bounds_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a fare range for each pickup zone, excluding outliers."""
    bounds = propose_bounds(
        staged_trips(spark, data_dir), "pickup_location_id", "fare_amount"
    )
    return bounds.selectExpr(
        "pickup_location_id",
        "total_rows AS total_trips",
        "kept_rows AS kept_trips",
        "rounds",
        "greatest(min_value, 0D) AS min_value",
        "max_value",
    )


def estimate_missing_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing and holdout fares by linear regression on distance for each rate code."""
    valid_trips = load_source_trips(spark, data_dir).filter(
        "trip_distance > 0 AND trip_distance <= 500"
    )
    has_valid_fare = "fare_amount > 0 AND fare_amount <= 1000"
    is_holdout = f"tpep_pickup_datetime >= {literal(FARE_HOLDOUT_START)}"
    training_df = valid_trips.filter(f"{has_valid_fare} AND NOT {is_holdout}")
    scoring_df = valid_trips.filter(
        f"fare_amount IS NULL OR ({has_valid_fare} AND {is_holdout})"
    )
    models = fit_linear_models(
        training_df, "ratecodeid", "trip_distance", "fare_amount"
    )
    return with_estimates(
        scoring_df, models, "ratecodeid", "trip_distance", TRIP_KEY
    ).selectExpr(
        TRIP_KEY,
        "if(fare_amount IS NULL, 'missing', 'holdout') AS row_role",
        "fare_amount",
        "estimate AS estimated_fare",
    )


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on incidents created before 16 January and predict the severity of later ones."""
    incidents = table(spark, data_dir, "incidents")
    is_holdout = f"created_at >= {literal(SEVERITY_HOLDOUT_START)}"
    model = train_severity_model(incidents.filter(f"NOT {is_holdout}"))
    predictions = model.predict(incidents.filter(is_holdout))
    return predictions.select("incident_id", "severity", "predicted_severity")
