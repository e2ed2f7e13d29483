"""Daily monitoring for metric threshold breaches and distribution drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from plumbline.functions.numbers import is_finite
from plumbline.functions.sql import literal, named_columns

BASELINE_DAYS = 7
MIN_BASELINE_ROWS = 3
SPIKE_FACTOR = 2

BINS_PER_DOUBLING = 2
DRIFT_THRESHOLD = 0.1
FALSE_ALARM_RATE = 0.01


def compute_signal_alerts(
    daily_df: DataFrame,
    date_col: str,
    thresholds: Mapping[str, float],
    spike_signals: Sequence[str],
) -> DataFrame:
    """Return one row per day and signal, with its ``threshold`` and whether it is exceeded.

    Signals in ``thresholds`` use a fixed value. ``spike_signals`` use twice the rolling median of
    the previous seven calendar days, provided at least three of them have a row. ``daily_df`` has
    one row per day, so window partition size is bounded by the number of days.
    """
    baseline_window = f"""
        OVER (PARTITION BY signal_name ORDER BY unix_date({date_col})
              RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)
    """
    fixed_threshold = f"try_element_at(cast({literal(thresholds)} AS map<string, double>), signal_name)"
    rolling_threshold = f"""
        if(count(*) {baseline_window} >= {MIN_BASELINE_ROWS},
           {SPIKE_FACTOR} * percentile(signal_value, 0.5) {baseline_window},
           NULL)
    """
    return (
        daily_df.unpivot(
            date_col, [*thresholds, *spike_signals], "signal_name", "signal_value"
        )
        .selectExpr(
            "*", f"coalesce({fixed_threshold}, {rolling_threshold}) AS threshold"
        )
        .selectExpr("*", "coalesce(signal_value > threshold, FALSE) AS alert")
    )


def compute_daily_drift(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Measure daily drift in each column's finite values against the previous seven days.

    Values are binned on a log scale. ``moved_share`` is the total variation distance: the fraction
    of the day's rows that would have to change bins to match the baseline, or null if the baseline
    is empty. This detects unit or pricing changes that still pass every range check.

    ``chance_share`` is the distance that sampling noise alone exceeds with probability below 1%:
    a bound on the expected distance plus a margin from McDiarmid's inequality. It decreases
    smoothly as daily row counts grow. ``drifted`` is true if ``moved_share`` exceeds both
    ``chance_share`` and ``DRIFT_THRESHOLD``, and null if there is no baseline.
    """
    bin_expr = f"sign(value) * ceil({BINS_PER_DOUBLING} * log2(1 + abs(value)))"
    histogram_df = (
        df.unpivot(date_col, list(columns), "column_name", "value")
        .filter(f"{date_col} IS NOT NULL AND {is_finite('value')}")
        .groupBy(date_col, "column_name", *named_columns(band=bin_expr))
        .count()
        .selectExpr("*", f"explode(sequence(0, {BASELINE_DAYS})) AS age")
        .groupBy(
            *named_columns(**{date_col: f"{date_col} + age"}), "column_name", "band"
        )
        .agg(
            *named_columns(
                own="sum(if(age = 0, count, 0))", earlier="sum(if(age > 0, count, 0))"
            )
        )
    )
    histogram_window = f"OVER (PARTITION BY {date_col}, column_name)"
    current_share, baseline_share = (
        f"try_divide({count_col}, sum({count_col}) {histogram_window})"
        for count_col in ("own", "earlier")
    )
    pooled_share = f"(own + earlier) / sum(own + earlier) {histogram_window}"
    margin = f"sqrt(-ln({literal(FALSE_ALARM_RATE)}) / 2)"
    noise_threshold = (
        f"(spread + {margin}) * sqrt(1 / total_rows + try_divide(1, baseline_rows))"
    )
    aggregations = named_columns(
        total_rows="sum(own)",
        baseline_rows="sum(earlier)",
        moved_share="sum(gap)",
        spread="sum(sqrt(pooled * (1 - pooled))) / 2",
    )
    return (
        histogram_df.selectExpr(
            "*",
            f"abs({current_share} - {baseline_share}) / 2 AS gap",
            f"{pooled_share} AS pooled",
        )
        .groupBy(date_col, "column_name")
        .agg(*aggregations)
        .filter("total_rows > 0")
        .selectExpr("* EXCEPT (spread)", f"{noise_threshold} AS chance_share")
        .selectExpr(
            "*",
            f"moved_share > greatest(chance_share, {literal(DRIFT_THRESHOLD)}) AS drifted",
        )
    )
