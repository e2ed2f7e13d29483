"""Batch calls to an external service to limit concurrency and the work lost in a crash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from plumbline.operators.frames import with_columns
from plumbline.session import create_scratch_folder
from plumbline.sources.tables import read_or_empty

CALLS_PER_TASK = 5000
THREADS_PER_TASK = 8


@dataclass(frozen=True)
class Pace:
    """Limits in-flight calls to ``concurrent_calls``, or to the cluster's capacity if unset.

    Each task makes about ``calls_per_task`` calls and then commits their results.
    """

    concurrent_calls: int | None = None
    calls_per_task: int = CALLS_PER_TASK

    @property
    def threads(self) -> int:
        """The number of concurrent calls per task."""
        return (
            self.concurrent_calls // self._tasks
            if self.concurrent_calls
            else THREADS_PER_TASK
        )

    def waves(self, df: DataFrame, row_count: int) -> Iterator[DataFrame]:
        """Hash-partition ``df`` by ``incident_id`` into batches to be processed sequentially."""
        num_tasks = ceil(row_count / self.calls_per_task)
        if not self.concurrent_calls:
            num_cores = df.sparkSession.sparkContext.defaultParallelism
            min_partitions = min(num_cores, row_count // THREADS_PER_TASK + 1)
            yield df.repartition(max(num_tasks, min_partitions), "incident_id")
        elif num_tasks <= self._tasks:
            yield df.repartition(self._tasks, "incident_id")
        else:
            spark = df.sparkSession
            num_batches = ceil(num_tasks / self._tasks)
            scratch_folder = create_scratch_folder(spark, "waves")
            batched_df = with_columns(
                df, wave=f"pmod(xxhash64(incident_id), {num_batches})"
            )
            batched_df.repartition("wave").write.partitionBy("wave").parquet(
                f"{scratch_folder}/rows"
            )
            for batch_id in range(num_batches):
                batch_df = read_or_empty(
                    spark, f"{scratch_folder}/rows/wave={batch_id}", dict(df.dtypes)
                )
                yield batch_df.repartition(self._tasks, "incident_id")

    @property
    def _tasks(self) -> int:
        return ceil(self.concurrent_calls / THREADS_PER_TASK)
