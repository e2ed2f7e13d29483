"""Store staged trips, quarantined trips and the mart, and reprocess quarantined trips with a fix."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import named_columns, quote
from plumbline.operators.frames import with_columns
from plumbline.operators.staging import rejected_rows, stage, with_load_metadata
from plumbline.plans.incremental_mart import IncrementalMart
from plumbline.records import Run
from plumbline.session import run_in_parallel
from plumbline.sources.files import exists, make_folder
from plumbline.sources.tables import overwrite_table
from plumbline.trips.mart import RAW_COUNTS, summarize
from plumbline.trips.schema import (
    RAW_PICKUP_DATE,
    RAW_TRIP,
    STAGED_PICKUP_DATE,
    STAGING,
    TRIP_DATE,
)


@dataclass(frozen=True)
class TripStore:
    """A versioned store of a delivery's staged and quarantined trips, and the staged trips' mart.

    The initial load is version 0, and each fix that releases trips creates a new version. A version
    is committed only after all its tables are written, so readers see each trip as either staged or
    quarantined, never both or neither. An interrupted fix is completed by rerunning it.
    """

    spark: SparkSession
    folder: str

    @property
    def mart(self) -> IncrementalMart:
        """The trip mart. Its null rates reflect the original raw data, regardless of later fixes."""
        return IncrementalMart(self.spark, self.folder)

    def staged(self) -> DataFrame:
        """Return the initially valid and released trips, with the ``version`` that added each."""
        all_versions_df = self.spark.read.parquet(f"{self.folder}/staged")
        return all_versions_df.filter(f"version < {self._next_version()}")

    def quarantined(self) -> DataFrame:
        """Return the quarantined trips with their original values and rejection ``reasons``."""
        return self.spark.read.parquet(
            self._path("quarantine", self._next_version() - 1)
        )

    def daily_movements(self) -> DataFrame:
        """Count released and quarantined trips per pickup date."""
        staged_df = self.staged().selectExpr(
            f"{STAGED_PICKUP_DATE} AS {TRIP_DATE}", "version"
        )
        quarantined_df = self.quarantined().selectExpr(RAW_PICKUP_DATE, "NULL")
        agg_exprs = named_columns(
            released_trips="count_if(version > 0)",
            quarantined_trips="count_if(version IS NULL)",
        )
        return staged_df.union(quarantined_df).groupBy(TRIP_DATE).agg(*agg_exprs)

    def load(self, source_df: DataFrame, run: Run) -> None:
        """Perform the initial load. This is a no-op if the store is already loaded."""
        if self._next_version() == 0:
            raw_df = with_load_metadata(source_df, run)
            self._commit(
                0, raw_df, summarize(raw_df), rejected_rows(raw_df, STAGING), run
            )

    def replay(self, column: str, expression: str, run: Run) -> int:
        """Set a raw column of the quarantined trips to a SQL expression and release those now valid.

        Returns the number of released trips. Only mart partitions that gain trips are refreshed.
        Trips that are still invalid stay in quarantine with their original values.
        """
        patched_df = with_columns(
            with_columns(self.quarantined(), _delivered=quote(column)),
            **{column: f"cast(({expression}) AS {RAW_TRIP[column]})"},
        )
        released_df = patched_df.filter(STAGING.keeps)
        if released_count := released_df.count():
            invalid_df = patched_df.filter(f"{STAGING.keeps} IS NOT TRUE")
            quarantined_df = with_columns(invalid_df, **{column: "_delivered"}).drop(
                "_delivered"
            )
            summary = with_columns(
                summarize(released_df), **dict.fromkeys(RAW_COUNTS, "0L")
            )
            self._commit(
                self._next_version(), released_df, summary, quarantined_df, run
            )
        return released_count

    def _commit(
        self,
        version: int,
        raw_df: DataFrame,
        summary: DataFrame,
        quarantined_df: DataFrame,
        run: Run,
    ) -> None:
        run_in_parallel(
            self.spark,
            lambda: overwrite_table(
                stage(raw_df, STAGING, run.clock), self._path("staged", version)
            ),
            lambda: overwrite_table(quarantined_df, self._path("quarantine", version)),
            lambda: self.mart.merge_summary(summary, version),
        )
        make_folder(self.spark, self._path("committed", version))

    def _next_version(self) -> int:
        return next(
            n for n in count() if not exists(self.spark, self._path("committed", n))
        )

    def _path(self, table_name: str, version: int) -> str:
        return f"{self.folder}/{table_name}/version={version}"
