"""Incident storage: tables, the diagnosis journal and the JSON-lines log.

All stores are append-only, and ``add_missing`` skips incidents that are already stored, so job
reruns are idempotent. Each store expects one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import to_ddl, literal, named_columns
from plumbline.functions.times import in_utc_date_range, utc_date
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import filter_new_rows
from plumbline.operators.log_lines import format_lines, number_lines, read_entries
from plumbline.records import INCIDENT, Schema
from plumbline.sources.files import exists, make_folder
from plumbline.sources.tables import (
    BATCH_BYTES,
    create_append_writer,
    create_file_stream_reader,
    read_or_empty,
)

_LINES: Schema = {"line_text": "string"}
_MONTH = "created_month"
_DAY = "created_on"
_FILE_METADATA = """struct(
    _metadata.file_modification_time, _metadata.file_name, _metadata.file_block_start) AS origin"""


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table in which every row has an ``incident_id``."""

    spark: SparkSession
    path: str
    schema: Schema

    def exists(self) -> bool:
        """Return whether the store has been written to, even with zero rows."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows; empty if the store does not exist yet."""
        return read_or_empty(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows as is, creating the store if needed. Existing files are never modified."""
        create_append_writer(df.selectExpr(*self.schema)).parquet(self.path)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``incident_id`` is not yet stored."""
        return filter_new_rows(df, self.read(), "incident_id") if self.exists() else df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose ``incident_id`` appears in ``df``."""
        return self.read().join(df.select("incident_id"), "incident_id", "left_semi")

    def add_missing(self, df: DataFrame) -> None:
        """Append rows whose ``incident_id`` is not yet stored. Expects one row per incident."""
        self.append(self.lacking(df))


class BatchJournal(AppendOnlyTable):
    """A table with one partition per append, so the latest can be read without scanning the rest.

    Each task commits its own rows, so completed work survives a job failure.
    """

    def record_each(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Write the batches sequentially to one new partition and return its stored rows."""
        path = f"{self.path}/entry=e{uuid.uuid4().hex}"
        for batch_df in batches:
            create_append_writer(batch_df.selectExpr(*self.schema)).parquet(path)
        return read_or_empty(self.spark, path, self.schema)

    def append(self, df: DataFrame) -> None:
        self.record_each([df])


@dataclass(frozen=True)
class ProcessingStatusStore:
    """Tracks which incidents are started and which are ``done``, partitioned by creation date."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether processing has ever started for any incident."""
        return exists(self.spark, self.path)

    def issue(self, incidents: DataFrame, done: bool) -> None:
        """Mark the incidents as started, or as completed if ``done`` is true."""
        date_expr = f"{utc_date('created_at')} AS {_DAY}"
        status_df = incidents.selectExpr(
            "incident_id", f"{literal(done)} AS done", date_expr
        )
        create_append_writer(status_df).partitionBy(_DAY).parquet(self.path)

    def unfinished(self, df: DataFrame, prune_partitions: bool) -> DataFrame:
        """Return the rows whose incident is not done, with a ``begun`` flag for those started.

        With ``prune_partitions``, only the partitions for the creation dates in ``df`` are read.
        """
        paths = [self.path]
        if prune_partitions:
            days = df.selectExpr(
                f"collect_set(string({utc_date('created_at')}))"
            ).first()[0]
            paths = [f"{self.path}/{_DAY}={day}" for day in days]
        reader = self.spark.read.schema("incident_id string, done boolean")
        status_df = (
            reader.parquet(*(path for path in paths if exists(self.spark, path)))
            .join(df.select("incident_id"), "incident_id", "left_semi")
            .groupBy("incident_id")
            .agg(*named_columns(done="bool_or(done)"))
        )
        pending_df = df.join(status_df, "incident_id", "left").filter(
            "done IS NOT TRUE"
        )
        return with_columns(pending_df, begun="done IS NOT NULL").drop("done")


class IncidentTable(AppendOnlyTable):
    """The incident table, partitioned by month so reads of recent incidents prune older data."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, INCIDENT)

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the incidents created from ``start_date`` through ``end_date`` (UTC)."""
        incidents = read_or_empty(self.spark, self.path, {**INCIDENT, _MONTH: "date"})
        partition_filter = f"{_MONTH} BETWEEN {literal(start_date.replace(day=1))} AND {literal(end_date)}"
        return incidents.filter(
            f"{partition_filter} AND {in_utc_date_range('created_at', start_date, end_date)}"
        ).drop(_MONTH)

    def append(self, df: DataFrame) -> None:
        partition_exprs = {_MONTH: f"trunc({utc_date('created_at')}, 'month')"}
        output_df = with_columns(df.selectExpr(*INCIDENT), **partition_exprs)
        create_append_writer(output_df).partitionBy(_MONTH).parquet(self.path)


class IncidentLog(AppendOnlyTable):
    """The JSON-lines incident log. Reads a file or a directory, but only writes to a directory."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LINES)

    def lines(self) -> DataFrame:
        """Read every ``line_text``, including malformed lines, with ``origin`` as a sort key."""
        paths = [self.path] if self.exists() else []
        return (
            self.spark.read.schema(to_ddl(_LINES))
            .text(paths)
            .selectExpr("*", _FILE_METADATA)
        )

    def follow(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return ``lines`` as a streaming DataFrame that picks up appends from later runs."""
        make_folder(self.spark, self.path)
        return (
            create_file_stream_reader(self.spark, _LINES, batch_bytes)
            .text(self.path)
            .selectExpr("*", _FILE_METADATA)
        )

    def entries(self) -> DataFrame:
        """Read the valid entries without the cost of assigning line numbers."""
        return read_entries(self.lines().drop("origin"))

    def read(self) -> DataFrame:
        """Read the valid entries, with ``line_no`` counted across all lines, oldest file first."""
        return read_entries(number_lines(self.lines()))

    def lacking(self, df: DataFrame) -> DataFrame:
        return (
            filter_new_rows(df, self.entries(), "incident_id") if self.exists() else df
        )

    def append(self, df: DataFrame) -> None:
        create_append_writer(format_lines(df)).text(self.path)
