"""General-purpose helpers for creating and transforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.sql import any_of, array, to_ddl, literal, quote
from plumbline.records import Schema
from plumbline.sources.files import get_file_size

ROW_GROUP_BYTES = 128 * 1024 * 1024
MEASURED_FILES = 8


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def compute_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it into later filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {quote(name)}")


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition data from a few small files across all cores before expensive per-row work.

    Spark sizes tasks by bytes, so a few megabytes of JSON would run on a single core. If the files
    contain a row group for every core, the scan splits them and no shuffle is added, regardless of
    file count. Partitioning by ``keys`` avoids a second shuffle when grouping by them later.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return df
    sample = sorted(files)[:: len(files) // MEASURED_FILES + 1]
    avg_row_groups = fmean(
        get_file_size(spark, file) // ROW_GROUP_BYTES + 1 for file in sample
    )
    return df.repartition(cores, *keys) if len(files) * avg_row_groups < cores else df


def inline_rows(rows: Iterable[Sequence[Any]], schema: Schema) -> str:
    """Build a SQL expression that generates literal rows, e.g. a list of configured checks."""
    structs = array(f"struct({', '.join(map(literal, row))})" for row in rows)
    return f"inline(cast({structs} AS array<struct<{to_ddl(schema)}>>))"


def create_constant_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return spark.range(1, numPartitions=1).selectExpr(inline_rows(rows, schema))


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return create_constant_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tag_matches(df: DataFrame, conditions: Mapping[Any, str], name: str) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label, in a single scan."""
    labels = array(
        f"if({expr}, {literal(label)}, NULL)" for label, expr in conditions.items()
    )
    return (
        df.filter(any_of(conditions.values()))
        .selectExpr(f"explode({labels}) AS {quote(name)}", "*")
        .filter(f"{quote(name)} IS NOT NULL")
    )
