"""Data quality checks for trips: assertions, expectation suites and custom expectation types."""

from __future__ import annotations

from importlib.resources import files

from plumbline.functions.numbers import is_missing
from plumbline.functions.sql import literal, quote
from plumbline.operators.assertions import (
    accepted_values,
    expression_is_true,
    not_null,
    positive,
    unique,
)
from plumbline.operators.suites import (
    ExpectationArguments,
    Metric,
    Rule,
    merge_expectation_types,
)
from plumbline.sources.suites import read_suite_file

SUITE_FOLDER = files(__package__) / "suites"
STAGED_SUITE_FILE = SUITE_FOLDER / "staged_trips.json"

# Bounds and tolerances for staged and raw trips, plus the billing rules.
STAGED_SUITE = read_suite_file(STAGED_SUITE_FILE)
RAW_SUITE = read_suite_file(SUITE_FOLDER / "raw_trips.json")
BILLING_SUITE = read_suite_file(SUITE_FOLDER / "billing.json")

# Valid vendor, rate and payment codes, and passenger counts within a taxi's capacity.
CODE_ASSERTIONS = (
    accepted_values("vendor_id", (1, 2)),
    accepted_values("passenger_count", (1, 2, 3, 4, 5, 6)),
    accepted_values("rate_code_id", (1, 2, 3, 4, 5, 6)),
    accepted_values("payment_type", (1, 2, 3, 4, 5, 6)),
)

STAGED_ASSERTIONS = (
    not_null("vendor_id"),
    not_null("pickup_datetime"),
    not_null("dropoff_datetime"),
    not_null("passenger_count"),
    not_null("trip_distance"),
    not_null("fare_amount"),
    not_null("payment_type"),
    not_null("pickup_location_id"),
    not_null("dropoff_location_id"),
    not_null("dq_loaded_at"),
    *CODE_ASSERTIONS,
    expression_is_true("trip_distance", ">= 0"),
    positive("fare_amount"),
)

MART_ASSERTIONS = (
    not_null("trip_date"),
    not_null("total_trips"),
    not_null("avg_fare"),
    not_null("p95_fare"),
    not_null("avg_distance"),
    not_null("p95_distance"),
    not_null("null_fare_pct"),
    not_null("null_distance_pct"),
    not_null("updated_at"),
    unique("trip_date"),
    expression_is_true("total_trips", "> 0"),
)

# The mart's quality signals: those with a fixed threshold, and those monitored for spikes.
SIGNAL_THRESHOLDS = {"null_fare_pct": 0.01, "null_distance_pct": 0.01}
SPIKE_SIGNALS = ("p95_fare", "p95_distance")


def total_matches_charges(arguments: ExpectationArguments) -> Rule:
    """Expect ``column`` to be present and within ``tolerance`` of the sum of ``charges``.

    Null and NaN charges count as zero.
    """
    charges_sum = " + ".join(
        f"coalesce(nanvl({quote(name)}, NULL), 0D)"
        for name in arguments.values["charges"]
    )
    tolerance = literal(arguments.number("tolerance", 0.0))
    missing = is_missing(arguments.column, arguments.column_type)
    mismatch = f"abs({arguments.column} - ({charges_sum})) > {tolerance}"
    return Rule(Metric.BAD_ROWS, f"{missing} OR {mismatch}", arguments.mostly)


def duration_at_most(arguments: ExpectationArguments) -> Rule:
    """Expect ``column`` to be at most ``hours`` after the column named by ``start``."""
    max_duration = f"INTERVAL 1 HOUR * {literal(float(arguments.values['hours']))}"
    deadline = f"{quote(arguments.values['start'])} + {max_duration}"
    return Rule(Metric.BAD_ROWS, f"{arguments.column} > {deadline}", arguments.mostly)


BILLING_TYPES = merge_expectation_types(
    total_matches_charges=total_matches_charges, duration_at_most=duration_at_most
)
