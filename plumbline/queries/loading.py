"""Ingestion and staging queries, from the source trip file to the staged view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import literal
from plumbline.operators.frames import union_all
from plumbline.operators.staging import (
    LOAD_COLUMNS,
    STAGED_AT,
    cast_and_rename,
    rejected_rows,
    stage,
    stamp,
)
from plumbline.plans.layers import publish_layers
from plumbline.queries.inputs import (
    RUN,
    load_source_trips,
    raw_trips,
    staged_trips,
    get_table_path,
)
from plumbline.session import new_shared_path
from plumbline.sources.deliveries import SourceMode, ingest_source, probe_sources
from plumbline.sources.tables import publish_view, overwrite_table
from plumbline.trips import TRIPS
from plumbline.trips.schema import STAGING, TRIP_KEY


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source trip file using its Parquet schema, without transformations."""
    return load_source_trips(spark, data_dir)


def source_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readability and size for the trip file and a nonexistent path."""
    paths = {
        "taxi_trips": get_table_path(data_dir, "taxi_trips"),
        "missing": new_shared_path(spark, "missing"),
    }
    return probe_sources(spark, paths)


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip file into the raw table and return all rows with load metadata."""
    source_path = get_table_path(data_dir, "taxi_trips")
    return ingest_source(spark, source_path, new_shared_path(spark, "raw"), RUN).rows


def source_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staging input and output for each source mode: raw table and direct file read."""

    def summarize_mode(mode: SourceMode) -> DataFrame:
        source_path = get_table_path(data_dir, "taxi_trips")
        load = ingest_source(
            spark, source_path, new_shared_path(spark, "raw"), RUN, mode
        )
        return stage(load.rows, STAGING, RUN.clock).selectExpr(
            f"{literal(mode)} AS source_mode",
            f"{literal(load.stamp.run_id)} AS _run_id",
            f"{literal(load.stamp.clock)} AS _loaded_at",
            f"{len(load.rows.columns)} AS column_count",
            f"bigint({load.row_count}) AS source_rows",
            "count(*) AS staged_rows",
        )

    return union_all(map(summarize_mode, SourceMode))


def cast_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename the source columns to the staging schema without filtering rows."""
    return cast_and_rename(load_source_trips(spark, data_dir), STAGING.fields)


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run ID, load timestamp and staging timestamp for each source trip."""
    audit_df = stamp(raw_trips(spark, data_dir), STAGED_AT, RUN.clock)
    return audit_df.select(TRIP_KEY, *LOAD_COLUMNS, STAGED_AT)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source trips with non-null timestamps, passenger count, distance and fare."""
    return load_source_trips(spark, data_dir).filter(STAGING.is_complete)


def filter_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source trips with a positive fare and a dropoff later than the pickup."""
    return load_source_trips(spark, data_dir).filter(STAGING.is_plausible)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid trips, cast and renamed, as the staged view that the checks read."""
    return publish_view(staged_trips(spark, data_dir), TRIPS.staged_view)


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips rejected by staging to the quarantine table with all their rejection reasons."""
    rejected_df = rejected_rows(load_source_trips(spark, data_dir), STAGING)
    return overwrite_table(rejected_df, new_shared_path(spark, "quarantine"))


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged view and mart table, then query each by name for its row count."""
    publish_layers(
        raw_trips(spark, data_dir), TRIPS, RUN, new_shared_path(spark, "mart")
    )
    relation_kinds = {TRIPS.staged_view: "view", TRIPS.mart_table: "table"}
    return union_all(
        spark.table(name).selectExpr(
            f"'{name}' AS relation_name",
            f"'{kind}' AS relation_kind",
            "count(*) AS row_count",
        )
        for name, kind in relation_kinds.items()
    )
