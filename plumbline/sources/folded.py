"""A table of numbered partitions that uses tiered compaction to keep reads and writes fast."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.sql import to_ddl
from plumbline.operators.frames import empty_frame
from plumbline.records import Schema
from plumbline.sources.files import exists, list_names, make_folder
from plumbline.sources.tables import read_or_empty, overwrite_table

PARTS_PER_FOLD = 4

_PART = "part="
_COMPLETE = "_complete"


@dataclass(frozen=True)
class CompactingTable:
    """A partitioned table compacted by ``fold``, an associative aggregation such as sum or min.

    Once a later partition exists, each aligned block of 4, 16, 64... partitions is compacted into
    one table. A reader opens at most three tables per tier, and a row is rewritten once per tier.
    """

    spark: SparkSession
    path: str
    schema: Schema
    fold: Callable[[DataFrame], DataFrame]

    def put(self, rows: DataFrame, part_id: int) -> DataFrame:
        """Add or overwrite a partition and return it as stored. Retry the call if interrupted."""
        stored_df = overwrite_table(rows.select(*self.schema), self._part_path(part_id))
        self._tables(changed=part_id)
        return stored_df

    def read(self) -> DataFrame:
        """Read partial aggregates; applying ``fold`` once more gives the full-table result."""
        if not (tables := self._tables()):
            return empty_frame(self.spark, self.schema)
        return self._read(tables)

    def part(self, part_id: int) -> DataFrame:
        """Read one partition; empty if it does not exist."""
        return read_or_empty(self.spark, self._part_path(part_id), self.schema)

    def parts(self) -> DataFrame:
        """Read all partitions, with each row's partition ID in the ``part`` column."""
        return read_or_empty(
            self.spark, f"{self.path}/parts", {**self.schema, "part": "bigint"}
        )

    def _tables(self, changed: int | None = None) -> list[str]:
        """Return the fewest table paths that cover every partition exactly once."""
        names = list_names(self.spark, f"{self.path}/parts")
        part_ids = sorted(
            int(name.removeprefix(_PART)) for name in names if name.startswith(_PART)
        )

        def get_largest_closed_block(part_id: int) -> tuple[int, int]:
            size = 1
            while part_id // (size * PARTS_PER_FOLD) != part_ids[-1] // (
                size * PARTS_PER_FOLD
            ):
                size *= PARTS_PER_FOLD
            return size, part_id // size

        blocks = groupby(part_ids, get_largest_closed_block)
        return [
            path
            for (size, _), group in blocks
            for path in self._block(size, [*group], changed)
        ]

    def _block(self, size: int, part_ids: list[int], changed: int | None) -> list[str]:
        """Return a block's paths. Writers recompact as needed; readers fall back to sub-blocks."""
        if len(part_ids) == 1:
            return [self._part_path(part_ids[0])]
        path = f"{self.path}/folds/{size}-from-{part_ids[0] // size * size}"
        if changed not in part_ids and exists(self.spark, f"{path}/{_COMPLETE}"):
            return [path]
        size //= PARTS_PER_FOLD
        blocks = groupby(part_ids, lambda part_id: part_id // size)
        tables = [
            table
            for _, group in blocks
            for table in self._block(size, [*group], changed)
        ]
        if changed is None or len(tables) == 1:
            return tables
        overwrite_table(self.fold(self._read(tables)).select(*self.schema), path)
        make_folder(self.spark, f"{path}/{_COMPLETE}")
        return [path]

    def _part_path(self, part_id: int) -> str:
        return f"{self.path}/parts/{_PART}{part_id}"

    def _read(self, tables: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*tables)
