"""Streaming jobs for incoming raw trips."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.functions.sql import named_columns
from plumbline.functions.times import truncate_to_hour
from plumbline.operators.expectations import evaluate_suites
from plumbline.operators.frames import empty_frame, with_columns
from plumbline.operators.staging import (
    AUDIT_TIMESTAMP_COLUMNS,
    rejected_rows,
    stage,
    with_load_metadata,
)
from plumbline.operators.suites import BETWEEN, Suite
from plumbline.plans.incremental_mart import IncrementalMart
from plumbline.records import Run, Schema
from plumbline.sources.tables import read_or_empty, overwrite_table
from plumbline.streaming.runner import StreamJob
from plumbline.trips.checks import STAGED_SUITE
from plumbline.trips.schema import RAW_TRIP, STAGING

_HOURLY_KEY: Schema = {
    "window_start": "timestamp_ntz",
    "check_no": "int",
    "column_name": "string",
}
_HOURLY_METRICS: Schema = {
    "total_rows": "bigint",
    "bad_rows": "bigint",
    "failure_rate": "double",
    "success": "boolean",
}


@dataclass(frozen=True)
class TripStager(StreamJob):
    """Appends each incoming trip to either the staged table or the quarantine table.

    Both are file sinks, whose commit logs hide files from incomplete batches. Audit timestamps
    come from ``run.clock``, or from the micro-batch timestamp if ``stamp_batches`` is set.
    """

    run: Run = field(default_factory=Run)
    stamp_batches: bool = False

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        return [
            self._launch(
                df.writeStream.format("parquet").option(
                    "path", f"{self.folder}/{name}"
                ),
                name,
            )
            for name, df in self._route(stream).items()
        ]

    def read(self, destination: str) -> DataFrame:
        """Read the ``staged`` or ``quarantine`` table."""
        empty_df = self._route(empty_frame(self.spark, RAW_TRIP))[destination]
        return read_or_empty(
            self.spark, f"{self.folder}/{destination}", dict(empty_df.dtypes)
        )

    def _route(self, trips_df: DataFrame) -> dict[str, DataFrame]:
        staged_df = stage(
            with_load_metadata(trips_df, self.run), STAGING, self.run.clock
        )
        if self.stamp_batches:
            staged_df = with_columns(
                staged_df,
                **dict.fromkeys(AUDIT_TIMESTAMP_COLUMNS, "current_timestamp()"),
            )
        return {"staged": staged_df, "quarantine": rejected_rows(trips_df, STAGING)}


@dataclass(frozen=True)
class MartUpdater(StreamJob):
    """Merges each micro-batch of trips into the daily mart as a separate incremental load."""

    @property
    def mart(self) -> IncrementalMart:
        """The mart that this job updates."""
        return IncrementalMart(self.spark, self.folder)

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        return self._for_each_batch(stream, self.mart.merge)


@dataclass(frozen=True)
class HourlyChecker(StreamJob):
    """Evaluates a suite per pickup hour and writes the hours updated by each micro-batch.

    The state is one row of counters per hour, so distinct-ratio expectations are not supported.
    """

    suite: Suite = STAGED_SUITE.only(BETWEEN)
    run: Run = field(default_factory=Run)

    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        def write_updates(updates_df: DataFrame, batch_id: int) -> None:
            overwrite_table(updates_df, f"{self.folder}/hours/batch={batch_id}")

        staged_df = stage(with_load_metadata(stream, self.run), STAGING, self.run.clock)
        hourly_df = with_columns(
            staged_df, window_start=truncate_to_hour("pickup_datetime")
        )
        results_df = evaluate_suites(hourly_df, self.suite, by=["window_start"])
        unrounded_df = with_columns(results_df, failure_rate="bad_rows / total_rows")
        metrics_df = unrounded_df.select(*_HOURLY_KEY, *_HOURLY_METRICS)
        return self._for_each_result(metrics_df, "update", write_updates)

    def read(self) -> DataFrame:
        """Return the latest result for each hour and check."""
        schema = {**_HOURLY_KEY, **_HOURLY_METRICS, "batch": "bigint"}
        latest_exprs = named_columns(
            **{name: f"max_by({name}, batch)" for name in _HOURLY_METRICS}
        )
        results_df = read_or_empty(self.spark, f"{self.folder}/hours", schema)
        return results_df.groupBy(*_HOURLY_KEY).agg(*latest_exprs)
