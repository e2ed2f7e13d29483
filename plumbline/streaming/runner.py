"""Run streaming jobs and replay stored tables through them as streams."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.functions.sql import to_ddl, literal, quote
from plumbline.operators.staging import MissingColumnsError
from plumbline.records import Schema
from plumbline.sources.files import exists
from plumbline.sources.tables import (
    BATCH_BYTES,
    create_file_stream_reader,
    overwrite_table,
)

DEFAULT_INTERVAL = "60 seconds"
FIRST_DELIVERY_FILES = 100
SPLIT_FILES = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoints in ``folder``.

    It triggers every ``interval``. If that is None, it processes all available data and stops.
    An aggregating job has one state store per shuffle partition, or ``state_partitions`` if set.
    """

    spark: SparkSession
    folder: str
    interval: str | None = DEFAULT_INTERVAL
    state_partitions: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def start(self, stream: DataFrame) -> Sequence[StreamingQuery]:
        """Start the job on a stream, or resume it from its checkpoint."""

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.folder}/checkpoints/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )

    def _for_each_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> list[StreamingQuery]:
        return [self._launch(stream.writeStream.foreachBatch(handler), "batches")]

    def _for_each_result(
        self, agg_df: DataFrame, output_mode: str, handler: BatchHandler
    ) -> list[StreamingQuery]:
        """Start an aggregation. Spark reads the number of state stores only when a query starts."""
        conf = agg_df.sparkSession.conf
        writer = agg_df.writeStream.outputMode(output_mode)
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self.state_partitions or original_partitions)
        try:
            return [self._launch(writer.foreachBatch(handler), "batches")]
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    glob_pattern: str = "*",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream.

    A column missing from a file is parsed from a ``name=value`` partition directory in its path,
    so flat, nested and partitioned layouts all work, even if the directory is still empty. Raises
    ``MissingColumnsError`` if files exist at startup and a column is in neither place.
    """
    _require_columns(spark, path, schema)
    reader = create_file_stream_reader(spark, schema, batch_bytes)
    stream = reader.options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    ).parquet(path)
    return stream.selectExpr(
        *(_column_or_partition_expr(name, dtype) for name, dtype in schema.items())
    )


def run_to_completion(job: StreamJob, stream: DataFrame) -> None:
    """Start a job and await termination. If one of its queries fails, stop the others."""
    queries = job.start(stream)
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(job: StreamJob, path: str, schema: Schema) -> None:
    """Replay a stored table through a job, stopping and restarting it once.

    The first run processes a subset of the files so that errors surface early. The second resumes
    from the checkpoint and processes the rest. The table is copied only if it is a single file
    and needs to be split.
    """
    spark = job.spark
    job = replace(job, interval=None)
    reader = spark.read.schema(to_ddl(schema))
    if len((df := reader.parquet(path)).inputFiles()) == 1:
        _require_columns(spark, path, schema)
        path = f"{job.folder}/split-table"
        if not exists(spark, f"{job.folder}/checkpoints"):
            overwrite_table(df, path, maxRecordsPerFile=df.count() // SPLIT_FILES + 1)
        df = reader.parquet(path)
    file_names = sorted(file.rpartition("/")[2] for file in df.inputFiles())
    initial_files = file_names[: min(len(file_names) // 2, FIRST_DELIVERY_FILES)]
    for pattern in ("{" + ",".join(map(re.escape, initial_files)) + "}", "*"):
        run_to_completion(job, read_parquet_stream(spark, path, schema, pattern))


def _partition_pattern(name: str) -> str:
    return f"(?i).*/{re.escape(name)}=([^/]*)/"


def _column_or_partition_expr(name: str, dtype: str) -> str:
    """Build an expression for a column that falls back to the partition value in the file path.

    The value is decoded twice because it is escaped by the writer and again as part of the URI.
    """
    column, path = quote(name), "_metadata.file_path"
    if dtype.startswith(("array", "map", "struct")):
        return column
    escaped = f"regexp_extract({path}, {literal(_partition_pattern(name))})"
    decoded = f"url_decode(url_decode(replace({escaped}, '+', '%252B')))"
    value = f"cast(nullif(nullif({decoded}, ''), '{_NULL_PARTITION}') AS {dtype})"
    return (
        f"if({column} IS NULL AND contains({path}, '='), {value}, {column}) AS {column}"
    )


def _require_columns(spark: SparkSession, path: str, schema: Schema) -> None:
    reader = spark.read.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if not (files := reader.parquet(path).inputFiles()):
        return
    file_columns = spark.read.option("recursiveFileLookup", True).parquet(path).columns
    not_in_files = [
        name for name in schema if name.lower() not in map(str.lower, file_columns)
    ]
    if missing := [
        name
        for name in not_in_files
        if not re.match(_partition_pattern(name), files[0])
    ]:
        raise MissingColumnsError(f"{path} lacks these columns: {', '.join(missing)}.")
