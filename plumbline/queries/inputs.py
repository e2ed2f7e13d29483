"""Table loaders and run metadata shared by the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.attribution import ModelCatalogue
from plumbline.operators.failures import deduplicate_failures
from plumbline.operators.frames import ensure_parallelism, with_columns
from plumbline.operators.log_lines import read_entries
from plumbline.operators.staging import stage, with_load_metadata
from plumbline.records import LOG_LINE, Run
from plumbline.sources.tables import read_or_empty
from plumbline.trips import TRIPS
from plumbline.trips.schema import STAGED_PICKUP_DATE, STAGING

RUN = Run("manual", datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its Parquet schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_source_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source trip file without transformations."""
    return table(spark, data_dir, "taxi_trips")


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source trips with the run's load metadata."""
    return with_load_metadata(load_source_trips(spark, data_dir), RUN)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips with columns cast and renamed."""
    return stage(raw_trips(spark, data_dir), STAGING, RUN.clock)


def load_dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips with their pickup date as ``trip_date``."""
    return with_columns(staged_trips(spark, data_dir), trip_date=STAGED_PICKUP_DATE)


def load_reported_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of check failures, deduplicated and with defaults filled in."""
    return deduplicate_failures(table(spark, data_dir, "check_failures"))


def load_model_catalogue(spark: SparkSession, data_dir: str) -> ModelCatalogue:
    """Load the SQL model catalogue, attributing unreferenced columns to the staging model."""
    return ModelCatalogue.of(table(spark, data_dir, "sql_models"), TRIPS.staged_view)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered incident log lines for parsing; return no rows if the log is missing."""
    return ensure_parallelism(
        read_or_empty(spark, get_table_path(data_dir, "incident_lines"), LOG_LINE)
    )


def load_logged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incident log and return its valid entries."""
    return read_entries(log_lines(spark, data_dir))
