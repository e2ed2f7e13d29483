"""Queries for the full incident report and its individual panels."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.frames import union_all
from plumbline.operators.ranking import number_rows
from plumbline.operators.reports import (
    IncidentFilter,
    apply_filters,
    get_check_type_options,
    daily_counts,
    build_daily_severity_grid,
    build_display_table,
    headline_figures,
    get_labelled_details,
    build_sort_order,
)
from plumbline.plans.report import (
    SUMMARY_COLUMNS,
    write_report_from_store,
    materialize_report_entries,
    write_report,
)
from plumbline.queries.inputs import RUN, load_logged_incidents, table, get_table_path
from plumbline.records import SEVERITIES
from plumbline.session import run_in_parallel, new_shared_path
from plumbline.sources.stores import IncidentTable

SAVED_FILTERS = {
    "recent": IncidentFilter.recent(RUN.today),
    "review_queue": IncidentFilter(
        date(2024, 1, 10),
        date(2024, 1, 22),
        severities=("critical", "warning"),
        check_types=("assertion", "expectation"),
        review_only=True,
    ),
    "broken_steps": IncidentFilter(first_date=date(2024, 1, 20), check_types=("step",)),
}

SORTS_DESCENDING = {
    "time": True,
    "severity": False,
    "failure_rate": True,
    "confidence": True,
}


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every panel of the default report from the incident log and return its KPIs."""
    entries = materialize_report_entries(
        load_logged_incidents(spark, data_dir), RUN.today
    )
    return write_report(entries, new_shared_path(spark, "report"), RUN.today).headline


def incident_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report critical and warning incidents by descending failure rate, with KPIs on each row."""
    store = IncidentTable(spark, get_table_path(data_dir, "incidents"))
    report_filter = IncidentFilter(severities=SEVERITIES[:2])
    output_dir = new_shared_path(spark, "report")
    report = write_report_from_store(
        store, output_dir, RUN.today, report_filter, sort_by="failure_rate"
    )
    kpis = report.headline.selectExpr("struct(*)").scalar()
    return (
        report.table.withColumn("figures", kpis)
        .select("*", "figures.*")
        .drop("figures")
    )


def incident_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the entire incident table."""
    return headline_figures(table(spark, data_dir, "incidents")).select(
        *SUMMARY_COLUMNS
    )


def incident_kpis_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per run to identify the most affected runs."""
    kpis = headline_figures(table(spark, data_dir, "incidents"), ["run_id"])
    count_columns = ("total_incidents", "critical_incidents", "review_incidents")
    return kpis.select("run_id", *count_columns, "last_run")


def incident_avg_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average diagnosis confidence per check and column."""
    group_keys = ["check_name", "column_name"]
    kpis = headline_figures(table(spark, data_dir, "incidents"), group_keys)
    count_columns = ("total_incidents", "scored_incidents")
    return kpis.select(*group_keys, *count_columns, "mean_score", "avg_confidence")


def incident_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by date and severity, omitting combinations with no incidents."""
    return daily_counts(table(spark, data_dir, "incidents"))


def incident_dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by date and severity for the last 30 days, filling gaps with zero."""
    return build_daily_severity_grid(table(spark, data_dir, "incidents"), RUN.today)


def incident_check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct check types as options for the report filter."""
    return get_check_type_options(table(spark, data_dir, "incidents"))


def incident_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents matching each of the three saved filters."""
    return apply_filters(table(spark, data_dir, "incidents"), SAVED_FILTERS).select(
        "filter_name",
        "incident_id",
        "created_at",
        "severity",
        "check_type",
        "check_name",
        "column_name",
        "needs_human_review",
    )


def incident_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents formatted for display."""
    return build_display_table(table(spark, data_dir, "incidents"))


def incident_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full details of each incident with a dropdown label."""
    return get_labelled_details(table(spark, data_dir, "incidents"))


def incident_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incidents separately by time, severity, failure rate and confidence."""
    incidents = table(spark, data_dir, "incidents")

    def rank_incidents(sort_by: str, descending: bool) -> DataFrame:
        order = build_sort_order(sort_by, descending)
        ranked_df = number_rows(incidents, order, "sort_position", keep=["incident_id"])
        return ranked_df.selectExpr(f"'{sort_by}' AS sort_by", "*")

    tasks = (
        partial(rank_incidents, *sort_spec) for sort_spec in SORTS_DESCENDING.items()
    )
    return union_all(run_in_parallel(spark, *tasks))


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the incidents in chronological order, oldest first."""
    incidents = table(spark, data_dir, "incidents")
    order = build_sort_order("time", descending=False)
    return number_rows(
        incidents, order, "sort_position", keep=["incident_id", "created_at"]
    )
