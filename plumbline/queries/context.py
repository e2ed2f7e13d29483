"""Context queries for the failure backlog: history, sample rows and SQL model attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.numbers import RATE_PLACES
from plumbline.operators.context import trend_text, with_context, with_prompt
from plumbline.operators.lineage import compute_downstream_impact
from plumbline.operators.samples import explode_sample_fields
from plumbline.operators.trends import (
    compute_recent_trend,
    find_streaks,
    explode_trend,
    classify_failures,
    with_point_in_time_trend,
)
from plumbline.queries.inputs import (
    RUN,
    load_model_catalogue,
    load_reported_failures,
    table,
)

_KEY = "failure_id"


def failure_trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean failure rate per check and column for today and the past week."""
    return compute_recent_trend(table(spark, data_dir, "incidents"), RUN.today)


def failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure's weekly trend as of the time it was reported."""
    failures = load_reported_failures(spark, data_dir)
    incidents = table(spark, data_dir, "incidents")
    return explode_trend(with_point_in_time_trend(failures, incidents, _KEY), _KEY)


def spike_or_chronic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failure as new, spike or chronic, using the preceding week as the baseline."""
    classified = classify_failures(
        load_reported_failures(spark, data_dir),
        table(spark, data_dir, "incidents"),
        _KEY,
    )
    return classified.select(
        _KEY, "failure_rate", "history_days", "baseline_rate", "verdict"
    )


def incident_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive incident days per check and column, and flag ongoing ones."""
    return find_streaks(table(spark, data_dir, "incidents"), RUN.today)


def model_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each failure to the SQL model that mentions its column most often."""
    failures = load_reported_failures(spark, data_dir)
    catalogue = load_model_catalogue(spark, data_dir)
    attributed = catalogue.with_text(
        catalogue.owners(failures).attach(failures, _KEY), _KEY
    )
    return attributed.select(_KEY, "column_name", "model_name", "mentions", "model_sql")


def failure_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affected models by tracing lineage downstream from each failure's attributed model."""
    return compute_downstream_impact(
        load_reported_failures(spark, data_dir), load_model_catalogue(spark, data_dir)
    )


def sanitize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each failure's sample rows into prompt-ready fields, truncating long strings."""
    return explode_sample_fields(load_reported_failures(spark, data_dir), _KEY)


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each failure's context, including its formatted trend and sample row count."""
    return _build_failure_contexts(spark, data_dir).selectExpr(
        _KEY,
        "run_id",
        "run_timestamp",
        "check_name",
        "check_type",
        "column_name",
        "failure_rate",
        "failure_rate_pct",
        "sample_bad_rows_count",
        "model_sql",
        f"{trend_text('{date}={rate}', RATE_PLACES, ',')} AS recent_trend_7d",
        "trend_available",
    )


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the LLM diagnosis prompt for each failure."""
    return with_prompt(_build_failure_contexts(spark, data_dir)).selectExpr(
        _KEY,
        "header_text",
        "trend_text",
        "sample_bad_rows_count AS sample_count",
        "prompt",
    )


def _build_failure_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    failures = table(spark, data_dir, "check_failures")
    incidents = table(spark, data_dir, "incidents")
    return with_context(
        failures, incidents, load_model_catalogue(spark, data_dir), RUN.clock, _KEY
    )
