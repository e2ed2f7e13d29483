"""Compute all the counts required by a list of checks in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from plumbline.functions.sql import array, named_columns
from plumbline.operators.frames import create_constant_df

_BITS_PER_WORD = 63

Counter = Callable[..., DataFrame]
"""``count_rows`` or any callable with a compatible interface."""


def count_rows(
    df: DataFrame,
    conditions: Sequence[str],
    distinct_exprs: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``total_rows`` and a ``counts`` array for each group.

    The array holds the number of rows matching each condition, followed by the exact number of
    distinct non-null values for each of ``distinct_exprs``. Without ``by``, the result always has
    one row. Without ``distinct_exprs``, this is a single aggregation and also supports streaming.
    """
    if distinct_exprs:
        return _count_with_distinct(df, conditions, distinct_exprs, by)
    counts = array(f"count_if({condition})" for condition in conditions)
    aggs = named_columns(
        total_rows="count(*)", counts=f"cast({counts} AS array<bigint>)"
    )
    return df.groupBy(*by).agg(*aggs)


class SharedScan:
    """A ``Counter`` that caches the counts for a single, ungrouped table.

    The first scan also counts ``prefetch_conditions``, so requesting them later needs no rescan.
    """

    def __init__(self, prefetch_conditions: Sequence[str]):
        self._expected = prefetch_conditions
        self._total: int | None = None
        self._known: dict[tuple[bool, str], int] = {}

    def __call__(
        self,
        df: DataFrame,
        conditions: Sequence[str],
        distinct_exprs: Sequence[str] = (),
    ) -> DataFrame:
        requested_keys = _count_cache_keys(conditions, distinct_exprs)
        if self._total is None or not self._known.keys() >= set(requested_keys):
            conditions, self._expected = (
                list(dict.fromkeys([*conditions, *self._expected])),
                (),
            )
            self._total, counts = count_rows(df, conditions, distinct_exprs).first()
            self._known.update(
                zip(_count_cache_keys(conditions, distinct_exprs), counts)
            )
        row = (self._total, [self._known[key] for key in requested_keys])
        schema = {"total_rows": "bigint", "counts": "array<bigint>"}
        return create_constant_df(df.sparkSession, [row], schema)


def _count_cache_keys(
    conditions: Sequence[str], distinct_exprs: Sequence[str]
) -> list[tuple[bool, str]]:
    return [
        *((False, condition) for condition in conditions),
        *((True, expr) for expr in distinct_exprs),
    ]


def _count_with_distinct(
    df: DataFrame,
    conditions: Sequence[str],
    distinct_exprs: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute conditional and distinct counts together using grouping sets.

    The conditions that a row matches are packed into bitmasks. These low-cardinality masks form
    one grouping set and each distinct expression forms another; a second aggregation unpacks them.
    Each distinct value is therefore shuffled with one counter instead of one per condition.
    """
    bitmasks = {
        f"_met{word}": " | ".join(
            f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(batch)
        )
        for word, batch in enumerate(batched(conditions or ["FALSE"], _BITS_PER_WORD))
    }
    value_columns = {f"_value{i}": expr for i, expr in enumerate(distinct_exprs)}
    grouping_sets = [[*by, *bitmasks], *([*by, name] for name in value_columns)]
    grouped_df = (
        df.select(*by, *named_columns(**bitmasks, **value_columns))
        .groupingSets(grouping_sets, *by, *bitmasks, *value_columns)
        .agg(*named_columns(_rows="count(*)"))
    )
    bit_positions = (divmod(i, _BITS_PER_WORD) for i in range(len(conditions)))
    match_counts = [
        f"coalesce(sum(_rows * getbit(_met{word}, {bit})), 0)"
        for word, bit in bit_positions
    ]
    aggs = named_columns(
        total_rows="coalesce(sum(if(_met0 IS NULL, 0, _rows)), 0)",
        counts=array([*match_counts, *(f"count({name})" for name in value_columns)]),
    )
    return grouped_df.groupBy(*by).agg(*aggs)
