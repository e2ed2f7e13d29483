"""Directories of binary files written by Spark tasks, with a manifest that makes retries safe.

Each task attempt writes to a unique file name and returns that name. Spark commits the output of
one attempt per task as the manifest, and readers open only the files it lists. Orphaned files
from a lost executor are therefore never read, and nothing has to be renamed or deleted.

The directory must be on a file system that both Spark and PyArrow can access from every executor.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.files import make_folder

TASK_BYTES = 128 << 20
BUFFER_BYTES = 1 << 20


def new_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition ID and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def commit_manifest(files_df: DataFrame, directory: str) -> DataFrame:
    """Run the job that writes the files and save their metadata, including ``name`` and ``size``.

    Fails before writing anything if the directory already has a manifest.
    """
    make_folder(files_df.sparkSession, directory)
    files_df.write.parquet(f"{directory}/manifest")
    return read_manifest(files_df.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per committed file in the directory."""
    return spark.read.parquet(f"{directory}/manifest")


def count_read_tasks(manifest: DataFrame) -> int:
    """Return the number of tasks to use for reading the files in the manifest."""
    num_files, total_bytes = manifest.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    return max(1, min(num_files, max(parallelism, total_bytes // TASK_BYTES)))
