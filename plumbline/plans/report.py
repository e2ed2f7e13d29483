"""Build the incident report's panels from a consistent snapshot of the incident table or log."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from plumbline.operators.frames import with_columns
from plumbline.operators.ranking import number_rows
from plumbline.operators.reports import (
    IncidentFilter,
    get_check_type_options,
    build_daily_severity_grid,
    build_display_table,
    headline_figures,
    get_labelled_details,
    build_sort_order,
)
from plumbline.records import INCIDENT
from plumbline.session import run_in_parallel
from plumbline.sources.stores import IncidentLog, IncidentTable
from plumbline.sources.tables import overwrite_table, snapshot

SUMMARY_COLUMNS = (
    "total_incidents",
    "critical_incidents",
    "avg_confidence",
    "last_run",
)


@dataclass(frozen=True)
class Report:
    """The persisted report panels. ``check_types`` lists the options from the unfiltered store."""

    headline: DataFrame
    check_types: DataFrame
    grid: DataFrame
    table: DataFrame
    details: DataFrame


def write_report_from_store(
    store: IncidentTable | IncidentLog,
    folder: str,
    today: date,
    filters: IncidentFilter = IncidentFilter(),
    sort_by: str = "time",
    descending: bool = True,
) -> Report:
    """Write the report from the incident table or log. A missing store yields an empty report.

    The table is scanned directly, with predicate pushdown.
    """
    if isinstance(store, IncidentLog):
        incidents = materialize_report_entries(store.entries(), today, filters)
    else:
        incidents = store.read()
    return write_report(incidents, folder, today, filters, sort_by, descending)


def materialize_report_entries(
    entries: DataFrame, today: date, filters: IncidentFilter = IncidentFilter()
) -> DataFrame:
    """Parse the log once for all panels, keeping only ``check_type`` for filtered-out entries."""
    masked_entry_expr = (
        f"if({filters.or_recent(today).condition}, struct({', '.join(INCIDENT)}), NULL)"
    )
    projected_df = entries.selectExpr(
        "check_type AS own_type", f"{masked_entry_expr} AS wanted"
    )
    masked_df = with_columns(
        projected_df.select("own_type", "wanted.*"), check_type="own_type"
    )
    return snapshot(masked_df.drop("own_type"))


def write_report(
    incidents: DataFrame,
    folder: str,
    today: date,
    filters: IncidentFilter = IncidentFilter(),
    sort_by: str = "time",
    descending: bool = True,
) -> Report:
    """Write each panel as a table in ``folder``, numbering the display table's rows in sort order.

    Unset options in ``filters`` default to the last thirty days, the known severities, and every
    check type present. A DataFrame's file listing is fixed when it is created, so the panels stay
    consistent during concurrent appends.
    """
    has_check_types = not incidents.filter("check_type IS NOT NULL").isEmpty()
    filtered_df = incidents.filter(
        replace(filters.or_recent(today), typed_only=has_check_types).condition
    )

    def build_table_panel() -> DataFrame:
        projected_df = filtered_df.drop("root_cause", "suggested_fix")
        numbered_df = number_rows(
            projected_df, build_sort_order(sort_by, descending), "sort_position"
        )
        return build_display_table(numbered_df, keep=["sort_position"])

    builders = {
        "headline": lambda: headline_figures(filtered_df).select(*SUMMARY_COLUMNS),
        "check_types": lambda: get_check_type_options(incidents),
        "grid": lambda: build_daily_severity_grid(filtered_df, today),
        "table": build_table_panel,
        "details": lambda: get_labelled_details(filtered_df),
    }

    def write_panel(name: str) -> DataFrame:
        return overwrite_table(builders[name](), f"{folder}/{name}")

    panels = run_in_parallel(
        incidents.sparkSession, *(partial(write_panel, name) for name in builders)
    )
    return Report(**dict(zip(builders, panels)))
