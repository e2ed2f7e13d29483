"""Fault injection for the trip checks: corrupt a copy of the data and test whether they detect it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns
from plumbline.operators.expectations import evaluate_suites
from plumbline.operators.faults import inject_altered_row, inject_values
from plumbline.operators.frames import union_all, with_columns
from plumbline.operators.staging import stage, with_load_metadata
from plumbline.operators.suites import BETWEEN, NOT_NULL, Suite
from plumbline.records import Run
from plumbline.trips.schema import STAGING, TRIP_KEY


def blank_fares(trips: DataFrame) -> DataFrame:
    """Set the fare to null in 15% of the raw trips."""
    return inject_values(trips, "fare_amount", None, 0.15, TRIP_KEY)


def inflate_fares(trips: DataFrame) -> DataFrame:
    """Set the fare to an extreme outlier in 5% of the raw trips."""
    return inject_values(trips, "fare_amount", 9999.0, 0.05, TRIP_KEY)


def add_crowded_trip(trips: DataFrame) -> DataFrame:
    """Add one raw trip with seven passengers that passes the staging filter."""
    return inject_altered_row(
        trips, "passenger_count", 7, TRIP_KEY, eligible=STAGING.keeps
    )


@dataclass(frozen=True)
class FaultDrill:
    """A fault to inject and the expectation that should detect it, on raw or staged trips."""

    damage: Callable[[DataFrame], DataFrame]
    expectation: tuple[str, Mapping[str, Any]]
    after_staging: bool = True


# Staging filters out null fares, so only a check on the raw rows can detect them.
DRILLS = {
    "nulls": FaultDrill(
        blank_fares,
        (NOT_NULL, {"column": "fare_amount", "mostly": 0.99}),
        after_staging=False,
    ),
    "outliers": FaultDrill(
        inflate_fares,
        (
            BETWEEN,
            {
                "column": "fare_amount",
                "min_value": 0,
                "max_value": 1000,
                "mostly": 0.999,
            },
        ),
    ),
    "rows": FaultDrill(
        add_crowded_trip,
        (BETWEEN, {"column": "passenger_count", "min_value": 1, "max_value": 6}),
    ),
}


def run_drills(
    trips: DataFrame, run: Run, drills: Mapping[str, FaultDrill] = DRILLS
) -> DataFrame:
    """Return each drill's total and bad row counts before and after injection, and if it ``fired``.

    Faults are injected lazily during the scan. Nothing is written.
    """

    def run_checks(
        df: DataFrame, names: list[str], after_staging: bool, has_fault: bool
    ) -> DataFrame:
        target_df = (
            stage(with_load_metadata(df, run), STAGING, run.clock)
            if after_staging
            else df
        )
        suites = (Suite.of(name, drills[name].expectation) for name in names)
        results = evaluate_suites(target_df, *suites)
        return with_columns(results, drill="suite_name", damaged=literal(has_fault))

    names_by_layer: dict[bool, list[str]] = {}
    for name, drill in drills.items():
        names_by_layer.setdefault(drill.after_staging, []).append(name)
    baseline_results = [
        run_checks(trips, names, is_staged, has_fault=False)
        for is_staged, names in names_by_layer.items()
    ]
    fault_results = [
        run_checks(drill.damage(trips), [name], drill.after_staging, has_fault=True)
        for name, drill in drills.items()
    ]
    agg_exprs = named_columns(
        rows_before="min_by(total_rows, damaged)",
        bad_before="min_by(bad_rows, damaged)",
        rows_after="max_by(total_rows, damaged)",
        bad_after="max_by(bad_rows, damaged)",
        fired="NOT max_by(success, damaged)",
    )
    return (
        union_all([*baseline_results, *fault_results]).groupBy("drill").agg(*agg_exprs)
    )
