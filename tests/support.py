"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.sql import to_ddl
from plumbline.records import FAILURE_REPORT, INCIDENT, Run, Schema
from plumbline.trips.schema import RAW_TRIP

NAN = float("nan")
INF = float("inf")
RUN = Run("manual", datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC))


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: str | Schema, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def trips(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build one raw trip per override mapping, with valid defaults and IDs starting at 1."""
    defaults = dict.fromkeys(RAW_TRIP, 0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": datetime(2024, 1, 1, 8),
        "tpep_dropoff_datetime": datetime(2024, 2, 1, 8),
        "passenger_count": 1,
        "trip_distance": 2,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10,
        "total_amount": 10,
    }
    records = (
        {**defaults, "trip_id": n, **override}
        for n, override in enumerate(overrides, start=1)
    )
    return create_df(spark, RAW_TRIP, records)


def incidents(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build one incident per override mapping, with IDs i1, i2 and so on."""
    defaults = {
        "run_id": "run",
        "check_name": "not_null",
        "check_type": "assertion",
        "column_name": "fare",
        "failure_rate": 0.1,
        "root_cause": "cause",
        "confidence": "high",
        "suggested_fix": "fix",
        "severity": "warning",
        "needs_human_review": False,
        "created_at": at("2024-01-29T06:00"),
    }
    records = (
        {**defaults, "incident_id": f"i{n}", **override}
        for n, override in enumerate(overrides, start=1)
    )
    return create_df(spark, INCIDENT, records)


def failures(spark: SparkSession, *overrides: Mapping[str, Any]) -> DataFrame:
    """Build one failure report per override mapping, with IDs starting at 1."""
    defaults = {
        "run_id": "run",
        "check_name": "not_null",
        "check_type": "assertion",
        "column_name": "fare",
        "failure_rate": 0.1,
        "reported_at": at("2024-01-30T06:00"),
    }
    records = (
        {**defaults, "failure_id": n, **override}
        for n, override in enumerate(overrides, start=1)
    )
    return create_df(spark, FAILURE_REPORT, records)


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in collect_records(selected_df)),
        key=_sort_key,
    )


def collect_by_key(df: DataFrame, key_expr: str, value_expr: str) -> dict:
    """Collect a dictionary that maps the key expression to the value expression."""
    return dict(rows(df, f"{key_expr} AS key", f"{value_expr} AS value"))


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual, expected = (
        sorted(records, key=_sort_key_floats_last) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's columns and rows match DuckDB's result on the same tables."""
    result = connect(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(
        (tuple(record.values()) for record in collect_records(df)), result.fetchall()
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def _sort_key(row: Iterable) -> tuple:
    return tuple((0,) if v is None else (2,) if v != v else (1, v) for v in row)


def _sort_key_floats_last(row: tuple) -> tuple:
    return _sort_key(None if isinstance(v, float) else v for v in row), _sort_key(row)
