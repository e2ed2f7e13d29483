"""Probe source files and ingest them into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.frames import create_constant_df, with_columns
from plumbline.operators.staging import with_load_metadata
from plumbline.records import Run, Schema
from plumbline.session import SPARK_ERRORS
from plumbline.sources.tables import overwrite_table

log = logging.getLogger(__name__)

DIRECT_RUN_ID = "dev-direct"

_PROBE_RESULT: Schema = {
    "source_name": "string",
    "reachable": "boolean",
    "row_count": "bigint",
    "error_text": "string",
}


class SourceMode(StrEnum):
    """Where staging reads from: a persisted raw table, or the source file directly."""

    TABLE = "table"
    DIRECT = "direct"


@dataclass(frozen=True)
class LoadResult:
    """The raw layer of one run, with the run ID and timestamp used as its load metadata."""

    rows: DataFrame
    row_count: int
    stamp: Run


def probe_sources(spark: SparkSession, source_paths: Mapping[str, str]) -> DataFrame:
    """Report whether each named source is readable, along with its row count."""

    def probe(path: str) -> tuple[bool, int, str | None]:
        try:
            return True, spark.read.parquet(path).count(), None
        except SPARK_ERRORS as error:
            log.warning("Cannot read %s: %s", path, error)
            return False, 0, f"{type(error).__name__}: {error}"

    return create_constant_df(
        spark,
        [(name, *probe(path)) for name, path in source_paths.items()],
        _PROBE_RESULT,
    )


def read_source(
    spark: SparkSession, source_path: str, run: Run, row_key: str | None = None
) -> DataFrame:
    """Read a source with its own schema and add load metadata. Raises if it is unreadable.

    If the ``row_key`` column is missing, it is generated with IDs that increase in file order.
    """
    source_df = spark.read.parquet(source_path)
    if row_key and row_key.lower() not in map(str.lower, source_df.columns):
        source_df = with_columns(
            source_df, **{row_key: "monotonically_increasing_id()"}
        )
    return with_load_metadata(source_df, run)


def ingest_source(
    spark: SparkSession,
    source_path: str,
    raw_path: str,
    run: Run,
    mode: SourceMode = SourceMode.TABLE,
    row_key: str | None = None,
) -> LoadResult:
    """Overwrite the raw table at ``raw_path`` with the source data; direct mode skips the write."""
    load_run = run if mode == SourceMode.TABLE else replace(run, run_id=DIRECT_RUN_ID)
    raw_df = read_source(spark, source_path, load_run, row_key)
    if mode == SourceMode.TABLE:
        raw_df = overwrite_table(raw_df, raw_path)
    row_count = raw_df.count()
    log.info("Run %s loaded %d rows from %s", run.run_id, row_count, source_path)
    return LoadResult(raw_df, row_count, load_run)
