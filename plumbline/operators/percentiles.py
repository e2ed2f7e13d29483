"""Exact and approximate percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from plumbline.functions.sql import literal, named_columns
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import Lookup
from plumbline.session import cut_lineage

VALUES_PER_TASK = 1_000_000
SKETCH_ACCURACY = 2_500


def find_oversized_groups(frequencies: DataFrame, by: str) -> DataFrame:
    """Return the groups with more rows than a single task should hold in memory."""
    return frequencies.groupBy(by).count().filter(f"count > {VALUES_PER_TASK}")


def aggregate_with_percentiles(
    frequencies: DataFrame,
    by: str,
    weight: str,
    fraction: float,
    percentiles: Mapping[str, str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute the named ``aggregates`` and exact ``percentiles`` for each group.

    Each row of the materialized table ``frequencies`` represents ``weight`` observations.
    Percentiles are linearly interpolated; nulls are ignored and NaN sorts last. Spark's built-in
    ``percentile`` holds all of a group's values in memory, so it is used only if every group fits.
    Otherwise the groups are range-partitioned by value.
    """
    groups = frequencies.groupBy(by)
    if find_oversized_groups(frequencies, by).isEmpty():
        percentile_exprs = {
            name: f"percentile({value}, {literal(fraction)}, {weight})"
            for name, value in percentiles.items()
        }
        return groups.agg(*named_columns(**aggregates, **percentile_exprs))
    values = (
        frequencies.select(by, *named_columns(frequency=weight, **percentiles))
        .unpivot([by, "frequency"], list(percentiles), "measure", "value")
        .filter("value IS NOT NULL AND frequency > 0")
        .selectExpr(f"struct({by}, measure) AS series", "value", "frequency")
    )
    columns = {
        name: f"max(if(measure = '{name}', percentile, NULL))" for name in percentiles
    }
    pivoted_df = (
        _percentile_by_ranges(values, fraction)
        .groupBy(by)
        .agg(*named_columns(**columns))
    )
    return Lookup.of(pivoted_df, by).attach(
        groups.agg(*named_columns(**aggregates)), by
    )


def approx_percentile_expr(
    value: str, fraction: float, accuracy: int = SKETCH_ACCURACY
) -> str:
    """Build a bounded-memory percentile aggregate with relative rank error up to ``1 / accuracy``.

    The sketch cannot order NaN, so NaN is mapped to infinity. An infinite result is then
    disambiguated by counting the non-NaN values.
    """
    sketch = f"percentile_approx(nanvl({value}, double('inf')), {literal(fraction)}, {accuracy})"
    non_nan = f"nanvl({value}, NULL)"
    result_is_nan = f"count({non_nan}) < {literal(fraction)} * count({value})"
    return f"if({result_is_nan}, double('nan'), least({sketch}, max({non_nan})))"


def _percentile_by_ranges(values: DataFrame, fraction: float) -> DataFrame:
    """Count the rows per range partition, then sort only the partitions holding the percentile.

    Range boundaries are sampled and differ between evaluations, hence the checkpoint.
    """
    partitioned_df = values.repartitionByRange("series", "value")
    df = cut_lineage(with_columns(partitioned_df, piece="spark_partition_id()"))
    partition_stats = with_columns(
        df.groupBy("series", "piece").agg(*named_columns(size="sum(frequency)")),
        start="sum(size) OVER (PARTITION BY series ORDER BY piece) - size",
        position=f"{literal(fraction)} * (sum(size) OVER (PARTITION BY series) - 1)",
    )
    candidates = partition_stats.filter(
        "start <= ceil(position) AND start + size > floor(position)"
    )
    ranked_df = with_columns(
        Lookup.of(candidates, "series", "piece")
        .attach(df, "value")
        .filter("start IS NOT NULL"),
        passed="start + sum(frequency) OVER (PARTITION BY piece, series ORDER BY value)",
    )
    bounds = ranked_df.groupBy("series").agg(
        *named_columns(
            below="min(value) FILTER (WHERE passed > floor(position))",
            above="min(value) FILTER (WHERE passed > ceil(position))",
            weight="max(position - floor(position))",
        )
    )
    interpolated = "if(below = above, below, (1 - weight) * below + weight * above)"
    return bounds.selectExpr("series.*", f"{interpolated} AS percentile")
