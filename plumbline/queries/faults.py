"""Fault injection queries and a drill that verifies the checks detect each fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.plans.fault_drill import (
    add_crowded_trip,
    blank_fares,
    inflate_fares,
    run_drills,
)
from plumbline.queries.inputs import RUN, load_source_trips
from plumbline.session import new_shared_path
from plumbline.sources.tables import overwrite_table


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the trips with a random 15% of fares set to null."""
    return _store(blank_fares(load_source_trips(spark, data_dir)))


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the trips with a random 5% of fares replaced by outliers."""
    return _store(inflate_fares(load_source_trips(spark, data_dir)))


def inject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the trips with one seven-passenger trip appended."""
    return _store(add_crowded_trip(load_source_trips(spark, data_dir)))


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad rows before and after each of the three faults and report if it was detected."""
    return run_drills(load_source_trips(spark, data_dir), RUN)


def _store(corrupted_df: DataFrame) -> DataFrame:
    return overwrite_table(
        corrupted_df, new_shared_path(corrupted_df.sparkSession, "damaged-trips")
    )
