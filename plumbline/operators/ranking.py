"""Global row numbering and top-N selection without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from plumbline.functions.sql import literal, named_columns, quote
from plumbline.operators.frames import with_columns
from plumbline.session import cut_lineage


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Number rows consecutively from 1. End ``order_by`` with a unique column to avoid skew.

    A ``row_number`` window would sort the whole table in one task. Instead, each range partition
    is numbered locally and offset by the row count of the preceding partitions. Range boundaries
    are sampled and differ between evaluations, hence the checkpoint.
    """
    id_columns = {
        "_piece": "spark_partition_id()",
        "_serial": "monotonically_increasing_id()",
    }
    sorted_df = cut_lineage(
        with_columns(df.orderBy(*order_by).select(*keep), **id_columns)
    )
    partitions = (
        sorted_df.groupBy("_piece")
        .agg(*named_columns(first="min(_serial)", size="count(*)"))
        .collect()
    )
    offsets = [0] * (
        1 + max((partition["_piece"] for partition in partitions), default=0)
    )
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partitions):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    numbered_df = with_columns(
        sorted_df, **{name: f"_serial + {literal(offsets)}[_piece]"}
    )
    return numbered_df.drop("_piece", "_serial")


def get_first_rows(df: DataFrame, row_key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values of a unique, non-null key.

    A plain ``orderBy().limit()`` sends ``limit`` full rows from every task to a single one, so a
    first pass over the keys finds a cutoff. Keys are hashed into ``2 * limit`` buckets, and the
    ``limit`` lowest bucket minima span enough rows while including few extra ones.
    """
    key = quote(row_key)
    cutoff = (
        df.groupBy(*named_columns(key_class=f"pmod(xxhash64({key}), {2 * limit})"))
        .agg(*named_columns(lowest=f"min({key})"))
        .orderBy("lowest")
        .limit(limit)
        .selectExpr(f"if(count(*) = {limit}, string(max(lowest)), NULL)")
        .first()[0]
    )
    if cutoff is not None:
        key_type = df.schema[row_key].dataType.simpleString()
        df = df.filter(f"{key} <= cast({literal(cutoff)} AS {key_type})")
    return df.orderBy(key).limit(limit)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row by ascending ``order_by``, with the group size as ``copies``.

    Uses an aggregate instead of a window, so large groups are reduced before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    first_row = f"min(struct({', '.join(map(quote, [*order_by, *other_columns]))}))"
    return (
        df.groupBy(*keys)
        .agg(*named_columns(_first=first_row, copies="count(*)"))
        .selectExpr(*keys, "_first.*", "copies")
        .selectExpr(*map(quote, df.columns), "copies")
    )
