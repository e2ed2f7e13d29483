"""Queries that read, write and maintain the incident table and the JSON-lines log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.frames import with_columns
from plumbline.operators.incidents import (
    deduplicate_incidents,
    first_entries,
    reconcile,
)
from plumbline.operators.log_lines import (
    parse_lines,
    read_entries,
    filter_rejected_lines,
    with_rate_percent,
)
from plumbline.operators.reports import rank_by_recency
from plumbline.queries.inputs import (
    log_lines,
    load_logged_incidents,
    table,
    get_table_path,
)
from plumbline.records import INCIDENT, LOG_ENTRY
from plumbline.session import cut_lineage, new_shared_path
from plumbline.sources.stores import IncidentLog, IncidentTable
from plumbline.sources.tables import overwrite_table


def incident_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incident table, ranked newest first, with percentage rates; empty if missing."""
    incidents = IncidentTable(spark, get_table_path(data_dir, "incidents")).read()
    return rank_by_recency(with_rate_percent(incidents))


def incident_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident table with missing log incidents appended and flagged as ``added``."""
    existing_df = table(spark, data_dir, "incidents")
    store = IncidentTable(spark, new_shared_path(spark, "incidents"))
    store.append(existing_df)
    store.add_missing(
        cut_lineage(first_entries(load_logged_incidents(spark, data_dir)))
    )
    existing_ids = existing_df.selectExpr("incident_id", "TRUE AS known")
    joined_df = store.read().join(existing_ids, "incident_id", "left")
    return joined_df.selectExpr(*INCIDENT, "known IS NULL AS added")


def incident_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the incident table without the duplicates that retries created under new IDs."""
    deduplicated_df = deduplicate_incidents(table(spark, data_dir, "incidents"))
    return overwrite_table(
        deduplicated_df, new_shared_path(spark, "compacted-incidents")
    )


def incident_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table with the log for each incident, since either write may fail."""
    return reconcile(
        table(spark, data_dir, "incidents"), load_logged_incidents(spark, data_dir)
    )


def incident_jsonl_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all incidents to a new log and read them back with each line's field count."""
    log = IncidentLog(spark, new_shared_path(spark, "incident-log"))
    log.append(table(spark, data_dir, "incidents"))
    lines = with_columns(log.lines(), field_count="size(json_object_keys(line_text))")
    return read_entries(lines).select(*LOG_ENTRY, "field_count")


def incident_jsonl_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid log lines as typed rows, ranked newest first; empty if the log is missing."""
    return rank_by_recency(load_logged_incidents(spark, data_dir), tie_break="line_no")


def incident_jsonl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log lines that cannot be loaded and return them with their rejection reasons."""
    rejected_df = filter_rejected_lines(parse_lines(log_lines(spark, data_dir)))
    quarantine_path = new_shared_path(spark, "line-quarantine")
    return overwrite_table(
        rejected_df.select("line_no", "reason", "line_text"), quarantine_path
    )
