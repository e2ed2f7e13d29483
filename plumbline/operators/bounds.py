"""Propose bounds for range checks using iterative sigma clipping."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from plumbline.functions.numbers import is_finite
from plumbline.functions.sql import literal, named_columns, quote
from plumbline.operators.frames import union_all
from plumbline.operators.joins import Lookup
from plumbline.operators.percentiles import find_oversized_groups
from plumbline.session import cut_lineage

NUM_STDDEVS = 3
MARGIN = 0.000001

_TRIMMED_STATS_SCHEMA = (
    "total_rows bigint, kept_rows bigint, rounds int, mean double, deviation double"
)


def propose_bounds(df: DataFrame, group_column: str, column: str) -> DataFrame:
    """Return the mean +/- three standard deviations for each non-null group, excluding outliers.

    Only finite values are used. Values outside the bounds are permanently dropped and the bounds
    recomputed until they converge; ``rounds`` counts the iterations that dropped any values.
    Rows are first aggregated to counts per value. Groups that fit in one task are processed in
    pandas; larger groups stay distributed and need one aggregation per iteration.
    """
    values_df = df.selectExpr(
        f"{quote(group_column)} AS member", f"double({quote(column)}) AS value"
    )
    frequencies_df = cut_lineage(
        values_df.filter(f"member IS NOT NULL AND {is_finite('value')}")
        .groupBy("member", "value")
        .agg(*named_columns(frequency="count(*)"))
    )
    oversized_groups_df = find_oversized_groups(frequencies_df, "member")
    if oversized_groups_df.isEmpty():
        stats_df = _trim_outliers_in_pandas(frequencies_df)
    else:
        with_size_df = _join_group_stats(frequencies_df, oversized_groups_df)
        small_stats_df = _trim_outliers_in_pandas(
            with_size_df.filter("count IS NULL").drop("count")
        )
        large_stats_df = _trim_outliers_distributed(
            with_size_df.filter("count IS NOT NULL").drop("count")
        )
        stats_df = small_stats_df.unionByName(large_stats_df)
    return stats_df.selectExpr(
        f"member AS {quote(group_column)}",
        "total_rows",
        "kept_rows",
        "rounds",
        f"mean - {NUM_STDDEVS} * deviation AS min_value",
        f"mean + {NUM_STDDEVS} * deviation AS max_value",
    )


def _trim_outliers_in_pandas(frequencies: DataFrame) -> DataFrame:
    def trim_group(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = group_pdf.sort_values("value")
        values = sorted_pdf["value"].to_numpy()
        weights = sorted_pdf["frequency"].to_numpy()
        total_rows, iterations = weights.sum(), 0
        while True:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_outlier = np.abs(values - mean) > NUM_STDDEVS * stddev + MARGIN
            if not is_outlier.any():
                return pd.DataFrame(
                    [(*key, total_rows, weights.sum(), iterations, mean, stddev)]
                )
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            iterations = iterations + 1

    key_type = frequencies.schema["member"].dataType.simpleString()
    return frequencies.groupBy("member").applyInPandas(
        trim_group, f"member {key_type}, {_TRIMMED_STATS_SCHEMA}"
    )


def _trim_outliers_distributed(frequencies: DataFrame) -> DataFrame:
    mean_aggs = named_columns(mean="sum(value * frequency) / sum(frequency)")
    stats_aggs = named_columns(
        kept_rows="sum(frequency)",
        deviation="sqrt(sum(pow(value - mean, 2) * frequency) / sum(frequency))",
    )
    is_outlier = f"abs(value - mean) > {NUM_STDDEVS} * deviation + {literal(MARGIN)}"
    remaining_df, stats_history = frequencies, []
    while True:
        with_mean_df = _join_group_stats(
            remaining_df, remaining_df.groupBy("member").agg(*mean_aggs)
        )
        stats_lookup = Lookup.of(
            with_mean_df.groupBy("member", "mean").agg(*stats_aggs), "member"
        )
        stats_history.append(stats_lookup.facts)
        with_stats_df = stats_lookup.attach(remaining_df, "value")
        if with_stats_df.filter(is_outlier).isEmpty():
            break
        remaining_df = cut_lineage(
            with_stats_df.filter(f"NOT {is_outlier}").select(*frequencies.columns)
        )
    final_aggs = named_columns(
        total_rows="max(kept_rows)",
        kept_rows="min(kept_rows)",
        rounds="int(count(DISTINCT kept_rows) - 1)",
        mean="min_by(mean, kept_rows)",
        deviation="min_by(deviation, kept_rows)",
    )
    return union_all(stats_history).groupBy("member").agg(*final_aggs)


def _join_group_stats(frequencies: DataFrame, group_stats: DataFrame) -> DataFrame:
    return Lookup.of(group_stats, "member").attach(frequencies, "value")
