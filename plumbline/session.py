"""Spark session setup, shared working directories, and concurrent execution of actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources.files import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SPARK_ERRORS = (PySparkException, Py4JJavaError)
"""Exception types raised by a failed Spark action."""

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the JVM's Unicode case mapping; building the ICU tables takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One run overflows the default codegen cache; enlarge it for the next batch or rerun.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("plumbline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, accessible to every executor."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or _get_checkpoint_folder(spark)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory at a ``new_shared_path`` that is deleted when the application exits."""
    path = new_shared_path(spark, prefix)
    make_temporary_folder(spark, path)
    return path


def get_error_message(error: Exception) -> str:
    """Return the error's first line, without the query plan and stack trace that Spark appends."""
    message = str(getattr(error, "java_exception", error)).strip()
    return message.partition("\n")[0] or type(error).__name__


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that executor loss cannot change its contents."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plumbline-"))
        return sc.getCheckpointDir()
