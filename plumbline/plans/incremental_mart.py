"""Incrementally update the daily trip mart from each delivery, including late-arriving rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import is_in, named_columns
from plumbline.operators.frames import union_all
from plumbline.session import cut_lineage
from plumbline.sources.folded import CompactingTable
from plumbline.sources.tables import (
    read_or_empty,
    overwrite_date_partitions,
    overwrite_table,
)
from plumbline.trips.mart import (
    MART,
    SUMMARY,
    add_up,
    build_mart_from_summary,
    summarize,
)
from plumbline.trips.schema import TRIP_DATE


@dataclass(frozen=True)
class IncrementalMart:
    """A date-partitioned mart, derived from one stored summary per delivery.

    Merges are idempotent: merging a delivery again replaces its summary, so rows are never double
    counted and an interrupted merge is repaired by rerunning it. Older summaries are compacted into
    blocks, so a merge reads only a few regardless of how many deliveries there are.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the mart, excluding dates with no trips."""
        return read_or_empty(self.spark, f"{self.folder}/mart", MART).filter(
            "total_trips > 0"
        )

    def land(self, raw_df: DataFrame, delivery_id: int) -> DataFrame:
        """Write a delivery's raw trips alongside the mart and return the persisted rows."""
        return overwrite_table(raw_df, f"{self.folder}/trips/delivery={delivery_id}")

    def merge(self, raw_df: DataFrame, delivery_id: int) -> None:
        """Refresh the date partitions affected by a delivery without rereading earlier trips."""
        self.merge_summary(summarize(raw_df), delivery_id)

    def merge_summary(self, summary: DataFrame, delivery_id: int) -> None:
        """Merge a pre-aggregated delivery into the mart.

        A corrected delivery retains an empty row for each date it previously covered, so those
        partitions are refreshed as well.
        """
        if (previous_summary := self._summaries.part(delivery_id)).inputFiles():
            summary = union_all(
                [summary, cut_lineage(previous_summary.select(TRIP_DATE).distinct())]
            )
        stored_summary = self._summaries.put(summary, delivery_id)
        if affected_dates := stored_summary.selectExpr(
            f"collect_set({TRIP_DATE})"
        ).first()[0]:
            summaries = self._summaries.read().filter(is_in(TRIP_DATE, affected_dates))
            refreshed_df = build_mart_from_summary(summaries, keep_empty_days=True)
            overwrite_date_partitions(refreshed_df, f"{self.folder}/mart", TRIP_DATE)

    def merge_actions(self, delivery_id: int) -> DataFrame:
        """Return the delivery's merge action for each date: inserted, updated or kept."""
        action_expr = f"""
            CASE WHEN NOT bool_or(part = {delivery_id}) THEN 'kept'
                 WHEN bool_or(part < {delivery_id} AND trips > 0) THEN 'updated'
                 ELSE 'inserted'
            END
        """
        return (
            self._summaries.parts()
            .groupBy(TRIP_DATE)
            .agg(*named_columns(merge_action=action_expr))
        )

    @property
    def _summaries(self) -> CompactingTable:
        return CompactingTable(self.spark, f"{self.folder}/summaries", SUMMARY, add_up)
