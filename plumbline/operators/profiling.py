"""Profile a table's columns and break down its bad rows by segment and over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from plumbline.functions.numbers import is_missing
from plumbline.functions.sql import array, literal, named_columns, quote, struct
from plumbline.operators.frames import create_constant_df, union_all, with_columns
from plumbline.session import cut_lineage

SKETCH_SIZE_LOG2 = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, NaN and exact distinct counts, plus min and max if numeric.

    Distinct counts exclude null and NaN. All statistics are derived from value counts. Columns of
    the same type are counted together, so each is read once and the shuffled rows stay narrow.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(df.schema[name].dataType, []).append(name)
    counts = [
        _value_counts(df, names, dtype) for dtype, names in columns_by_type.items()
    ]
    placeholder_rows = create_constant_df(
        df.sparkSession, zip(columns), {"column_name": "string"}
    )
    value_counts = union_all([*counts, placeholder_rows])
    return value_counts.groupBy("column_name").agg(
        *named_columns(
            total_rows="coalesce(sum(frequency), 0)",
            null_rows="sum(if(is_null, frequency, 0))",
            nan_rows="sum(if(isnan(number), frequency, 0))",
            distinct_values="count_if(NOT is_null AND NOT isnan(number))",
            min_value="min(nanvl(number, NULL))",
            max_value="max(nanvl(number, NULL))",
        )
    )


def estimate_distinct_ratios(
    df: DataFrame, columns: Sequence[str], min_ratio: float
) -> DataFrame:
    """Check each column's estimated distinct ratio against ``min_ratio``, shuffling only sketches.

    A theta sketch retains the smallest hashes, so its estimate does not depend on row or task
    order. It is exact up to 16,384 distinct values and typically within 0.8% above that.
    """

    def build_estimate(name: str) -> str:
        column = quote(name)
        hashed = f"if({is_missing(column, df.schema[name].dataType)}, NULL, xxhash64({column}))"
        sketch = f"theta_sketch_agg({hashed}, {SKETCH_SIZE_LOG2})"
        return struct(
            column_name=literal(name), estimate=f"theta_sketch_estimate({sketch})"
        )

    return (
        df.selectExpr(
            "count(*) AS total_rows",
            f"{array(map(build_estimate, columns))} AS estimates",
        )
        .selectExpr("total_rows", "inline(estimates)")
        .selectExpr(
            "column_name",
            "total_rows",
            "least(estimate, total_rows) AS distinct_estimate",
            "distinct_estimate / greatest(total_rows, 1) AS observed_value",
            f"observed_value >= {literal(min_ratio)} AS success",
        )
    )


def count_bad_rows_by_segment(
    df: DataFrame, conditions: Mapping[str, str], dimensions: Sequence[str]
) -> DataFrame:
    """Count the rows matching each condition by ``dimension`` and dimension value (``segment``).

    ``bad_share`` is the segment's fraction of all bad rows for the check (``column_name``), and
    ``lift`` is its failure rate relative to the whole table's.
    """
    branches = " ".join(
        f"WHEN grouping({name}) = 0 THEN {literal(name)}" for name in dimensions
    )
    segment = f"coalesce({', '.join(f'string({name})' for name in dimensions)}, 'null')"
    aggregates = named_columns(
        dimension=f"CASE {branches} END",
        total_rows="count(*)",
        bad=array(
            struct(column_name=literal(name), bad_rows=f"count_if({condition})")
            for name, condition in conditions.items()
        ),
    )
    segment_counts = cut_lineage(
        df.groupingSets([[name] for name in dimensions], *dimensions)
        .agg(*aggregates)
        .selectExpr("dimension", f"{segment} AS segment", "total_rows", "inline(bad)")
    )
    check_totals = (
        segment_counts.filter(f"dimension = {literal(dimensions[0])}")
        .groupBy("column_name")
        .agg(*named_columns(all_rows="sum(total_rows)", all_bad="sum(bad_rows)"))
    )
    return (
        segment_counts.filter("bad_rows > 0")
        .join(F.broadcast(check_totals), "column_name")
        .selectExpr(
            "column_name",
            "dimension",
            "segment",
            "total_rows",
            "bad_rows",
            "bad_rows / total_rows AS failure_rate",
            "bad_rows / all_bad AS bad_share",
            "failure_rate / (all_bad / all_rows) AS lift",
        )
    )


def detect_null_rate_shifts(
    df: DataFrame, column: str, group: str, day: str
) -> DataFrame:
    """Find the ``day`` on which the null rate of ``column`` increased, if any, for each group.

    The change point is the split followed by the largest excess of nulls; ties go to the earliest.
    Scores are products of row counts, so they are computed as decimals to avoid overflow.
    """
    daily_counts = (
        df.filter(f"{group} IS NOT NULL AND {day} IS NOT NULL")
        .groupBy(group, *named_columns(shift_date=day))
        .agg(
            *named_columns(
                day_rows="count(*)", day_nulls=f"count_if({quote(column)} IS NULL)"
            )
        )
    )
    group_window = f"OVER (PARTITION BY {group})"
    running_window = f"OVER (PARTITION BY {group} ORDER BY shift_date)"
    splits = daily_counts.selectExpr(
        group,
        "shift_date",
        f"sum(day_rows) {running_window} - day_rows AS rows_before",
        f"sum(day_nulls) {running_window} - day_nulls AS nulls_before",
        f"sum(day_rows) {group_window} - sum(day_rows) {running_window} + day_rows AS rows_after",
        f"sum(day_nulls) {group_window} - sum(day_nulls) {running_window} + day_nulls AS nulls_after",
    )
    score = """
        cast(nulls_after AS decimal(19, 0)) * rows_before
        - cast(nulls_before AS decimal(19, 0)) * rows_after
    """
    rank = f"row_number() OVER (PARTITION BY {group} ORDER BY {score} DESC, shift_date)"
    best_splits = with_columns(splits.filter(f"{score} > 0"), standing=rank).filter(
        "standing = 1"
    )
    return best_splits.drop("standing").selectExpr(
        "*",
        "nulls_before / rows_before AS rate_before",
        "nulls_after / rows_after AS rate_after",
    )


def _value_counts(df: DataFrame, columns: Sequence[str], dtype: DataType) -> DataFrame:
    unpivoted_df = df.selectExpr(
        f"posexplode({array(map(quote, columns))}) AS (place, value)"
    )
    counts = unpivoted_df.groupBy("place", "value").agg(
        *named_columns(frequency="count(*)")
    )
    return counts.selectExpr(
        f"{literal(columns)}[place] AS column_name",
        "value IS NULL AS is_null",
        f"double({'value' if isinstance(dtype, NumericType) else 'NULL'}) AS number",
        "frequency",
    )
