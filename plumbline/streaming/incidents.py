"""Streaming jobs for the incident log and incoming failure reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators.frames import empty_frame, with_columns
from plumbline.operators.incidents import first_entries
from plumbline.operators.log_lines import (
    filter_valid_entries,
    number_lines,
    parse_lines,
    read_entries,
    filter_rejected_lines,
)
from plumbline.operators.reports import daily_counts
from plumbline.plans.failure_handling import (
    Handling,
    handle_failures,
    assign_incident_ids,
)
from plumbline.plans.workspace import Workspace
from plumbline.records import INCIDENT, LOG_LINE, Schema
from plumbline.session import cut_lineage, run_in_parallel
from plumbline.sources.folded import CompactingTable
from plumbline.sources.tables import read_or_empty, overwrite_table
from plumbline.streaming.runner import StreamJob

# Size of the line number range reserved for each batch that has no ``line_no`` column.
MAX_LINES_PER_BATCH = 10**11

_ENTRY: Schema = {**INCIDENT, "line_no": "bigint"}
_REJECT: Schema = {"line_no": "bigint", "reason": "string", "line_text": "string"}


@dataclass(frozen=True)
class LivePanel(StreamJob):
    """Updates one aggregate report panel from a stream of ``line_text``."""

    panel: Callable[[DataFrame], DataFrame] = daily_counts

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        def write_panel(panel_df: DataFrame, _batch_id: int) -> None:
            overwrite_table(panel_df, f"{self.folder}/panel")

        return self._for_each_result(
            self.panel(read_entries(stream)), "complete", write_panel
        )

    def read(self) -> DataFrame:
        """Return the most recently written panel metrics."""
        empty_df = self.panel(empty_frame(self.spark, INCIDENT))
        return read_or_empty(self.spark, f"{self.folder}/panel", dict(empty_df.dtypes))


@dataclass(frozen=True)
class LogLoader(StreamJob):
    """Loads a stream of log lines into a table that holds each incident's first line.

    Each micro-batch is deduplicated and written separately, including late lines. Batches are
    compacted in blocks and the most recent ones are merged on read, so the cost per batch does not
    grow with the table. Lines without a ``line_no`` are numbered on arrival. Invalid lines are
    quarantined.
    """

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        return self._for_each_batch(stream, self.load_batch)

    def read(self) -> DataFrame:
        """Return one row per incident, with its source ``line_no``."""
        return first_entries(self._entries.read())

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return read_or_empty(self.spark, f"{self.folder}/quarantine", _REJECT)

    def load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of log lines idempotently."""
        if "line_no" not in lines_df.columns:
            lines_df = with_columns(
                number_lines(lines_df),
                line_no=f"line_no + {batch_id * MAX_LINES_PER_BATCH}",
            )
        parsed_df = cut_lineage(parse_lines(lines_df.select(*LOG_LINE)))
        quarantine_path = f"{self.folder}/quarantine/batch={batch_id}"
        run_in_parallel(
            self.spark,
            lambda: overwrite_table(filter_rejected_lines(parsed_df), quarantine_path),
            lambda: self._entries.put(
                first_entries(filter_valid_entries(parsed_df)), batch_id
            ),
        )

    @property
    def _entries(self) -> CompactingTable:
        return CompactingTable(
            self.spark, f"{self.folder}/incidents", _ENTRY, first_entries
        )


@dataclass(frozen=True)
class FailureAlerter(StreamJob):
    """Creates incidents and alerts from a stream of failure reports, once per ``failure_id``.

    Deduplication uses the stored receipts rather than streaming state, so duplicates may arrive
    arbitrarily late. Incidents take the date of their report, so a batch reads only the receipts
    for its own dates. Trend windows end at ``clock``, which defaults to the current time.
    """

    handling: Handling = Handling()
    clock: datetime | None = None

    @property
    def workspace(self) -> Workspace:
        """The workspace that this job writes to."""
        return Workspace(self.spark, self.folder)

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        def process_batch(reports_df: DataFrame, _batch_id: int) -> None:
            as_of = self.clock or datetime.now(UTC)
            failures_df = assign_incident_ids(reports_df)
            handle_failures(
                failures_df, self.workspace, as_of, self.handling, same_dates=True
            )

        return self._for_each_batch(stream, process_batch)
