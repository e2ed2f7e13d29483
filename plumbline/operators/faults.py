"""Fault injection: corrupt a copy of a table to verify that the checks detect bad data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from plumbline.functions.numbers import is_sampled
from plumbline.functions.sql import literal, quote
from plumbline.operators.frames import with_columns


def inject_values(
    df: DataFrame, column: str, value: Any, probability: float, row_key: str
) -> DataFrame:
    """Set ``column`` to ``value`` (may be None) on randomly sampled rows, flagged as ``injected``.

    Sampling depends only on the row key and the fault, so a rerun corrupts the same rows.
    """
    sampled = is_sampled(quote(row_key), probability, seed=f"{column}={value}")
    corrupted = (
        f"if({sampled}, {_cast_to_column_type(df, column, value)}, {quote(column)})"
    )
    return with_columns(df, **{column: corrupted}, injected=sampled)


def inject_altered_row(
    df: DataFrame, column: str, value: Any, row_key: str, eligible: str = "TRUE"
) -> DataFrame:
    """Append a copy of the first ``eligible`` row with ``value`` in ``column`` and the next key."""
    key = quote(row_key)
    source_key, max_key = df.selectExpr(
        f"min(if({eligible}, {key}, NULL))", f"max({key})"
    ).first()
    original_df = with_columns(df, injected="FALSE")
    if source_key is None:
        return original_df
    updates = {
        column: _cast_to_column_type(df, column, value),
        row_key: _cast_to_column_type(df, row_key, max_key + 1),
    }
    new_row = with_columns(
        df.filter(f"{key} = {literal(source_key)}"), **updates, injected="TRUE"
    )
    return original_df.unionByName(new_row)


def _cast_to_column_type(df: DataFrame, column: str, value: Any) -> str:
    return f"cast({literal(value)} AS {df.schema[column].dataType.simpleString()})"
