"""Compute recent failure trends per check and column from stored incidents.

The data is skewed: a few checks account for most failures and incidents. Failures are therefore
never joined to individual incidents; history is first aggregated to one row per join key.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from plumbline.functions.numbers import RATE_PLACES, round_half_up
from plumbline.functions.sql import literal, named_columns, struct
from plumbline.functions.times import in_utc_date_range, utc_date
from plumbline.operators.frames import with_columns
from plumbline.operators.joins import Lookup
from plumbline.session import run_in_parallel

TREND_DAYS = 7
SPIKE_FACTOR = 2
SPIKE_MARGIN = 1e-9

TREND_TYPE = "array<struct<trend_date: date, avg_failure_rate: double>>"
EMPTY_TREND = f"cast(array() AS {TREND_TYPE})"

_SERIES_KEY = ("check_name", "column_name")
_POINT = struct(
    trend_date="trend_date", avg_failure_rate=round_half_up("mean_rate", RATE_PLACES)
)
_POINTS = f"sort_array(collect_list({_POINT}))"


def get_trend_start(today: date) -> date:
    """Return the start date of the trend window ending on ``today``."""
    return today - timedelta(days=TREND_DAYS)


def compute_recent_trend(incidents: DataFrame, today: date) -> DataFrame:
    """Compute the daily mean failure rate per check and column from a week ago through today."""
    return _compute_recent_means(incidents, today).selectExpr(
        "column_name",
        "check_name",
        "trend_date",
        "row_number() OVER (PARTITION BY check_name, column_name ORDER BY trend_date) AS day_no",
        f"{round_half_up('mean_rate', RATE_PLACES)} AS avg_failure_rate",
    )


def trend_lists(failures: DataFrame, incidents: DataFrame, today: date) -> Lookup:
    """Build a lookup of ``trend`` arrays (see ``compute_recent_trend``) per failed check and column."""
    means_df = _semi_join(
        _compute_recent_means(incidents, today), failures.select(*_SERIES_KEY)
    )
    return Lookup.of(
        means_df.groupBy(*_SERIES_KEY).agg(*named_columns(trend=_POINTS)), *_SERIES_KEY
    )


def with_point_in_time_trend(
    failures: DataFrame, incidents: DataFrame, row_key: str
) -> DataFrame:
    """Add the ``trend`` as of each failure's ``reported_at``, ignoring later incidents.

    The previous seven days use daily means, and the report date uses running sums.
    """
    incidents = _filter_to_lookback_window(incidents, failures)
    prior_week_df = (
        _compute_prior_week_means(failures, incidents)
        .groupBy(*_SERIES_KEY, "day")
        .agg(*named_columns(trend=_POINTS))
    )
    prior_week_lookup, intraday_lookup = run_in_parallel(
        failures.sparkSession,
        lambda: Lookup.of(prior_week_df, *_SERIES_KEY, "day"),
        lambda: Lookup.of(
            _compute_intraday_means(failures, incidents), *_SERIES_KEY, "reported_at"
        ),
    )
    dated_df = with_columns(
        intraday_lookup.attach(failures, row_key), day=utc_date("reported_at")
    )
    last_point = f"if(mean_rate IS NULL, {EMPTY_TREND}, array({_POINT}))"
    return with_columns(
        prior_week_lookup.attach(dated_df, row_key).withColumnRenamed(
            "day", "trend_date"
        ),
        trend=f"concat(coalesce(trend, {EMPTY_TREND}), {last_point})",
    ).drop("trend_date", "mean_rate")


def explode_trend(failures: DataFrame, row_key: str) -> DataFrame:
    """Explode each failure's ``trend`` to one row per date, or one row with ``day_no`` 0 if empty."""
    points_df = failures.selectExpr(
        row_key, "posexplode_outer(trend) AS (place, point)"
    )
    return points_df.selectExpr(
        row_key,
        "coalesce(place + 1, 0) AS day_no",
        "point.*",
        "place IS NOT NULL AS trend_available",
    )


def classify_failures(
    failures: DataFrame, incidents: DataFrame, row_key: str
) -> DataFrame:
    """Classify each failure as new, spike or chronic based on the seven days before its report."""
    baselines_df = (
        _compute_prior_week_means(
            failures, _filter_to_lookback_window(incidents, failures)
        )
        .groupBy(*_SERIES_KEY, "day")
        .agg(
            *named_columns(history_days="int(count(*))", baseline_rate="avg(mean_rate)")
        )
    )
    classification_expr = f"""
        CASE WHEN history_days IS NULL THEN 'new'
             WHEN failure_rate - {SPIKE_FACTOR} * baseline_rate > {literal(SPIKE_MARGIN)}
                 THEN 'spike'
             ELSE 'chronic'
        END
    """
    dated_df = with_columns(failures, day=utc_date("reported_at"))
    joined_df = (
        Lookup.of(baselines_df, *_SERIES_KEY, "day")
        .attach(dated_df, row_key)
        .drop("day")
    )
    return with_columns(
        joined_df, history_days="coalesce(history_days, 0)", verdict=classification_expr
    )


def find_streaks(incidents: DataFrame, today: date) -> DataFrame:
    """Find streaks of consecutive days with incidents per check and column, through ``today``."""
    daily_df = (
        with_columns(incidents, day=utc_date("created_at"))
        .filter(
            f"check_name IS NOT NULL AND column_name IS NOT NULL AND day <= {literal(today)}"
        )
        .groupBy(*_SERIES_KEY, "day")
        .agg(
            *named_columns(
                incidents="count(*)",
                critical="count_if(severity = 'critical')",
                peak="max(failure_rate)",
            )
        )
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY check_name, column_name ORDER BY day)"
    )
    aggregations = named_columns(
        first_date="min(day)",
        last_date="max(day)",
        streak_days="int(count(*))",
        incident_count="sum(incidents)",
        critical_incidents="sum(critical)",
        peak_rate="max(peak)",
        ongoing=f"max(day) = {literal(today)}",
    )
    streak_days_df = with_columns(daily_df, spell=f"date_sub(day, {row_number_expr})")
    return (
        streak_days_df.groupBy(*_SERIES_KEY, "spell").agg(*aggregations).drop("spell")
    )


def _filter_rated_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.filter(
        "check_name IS NOT NULL AND column_name IS NOT NULL AND failure_rate IS NOT NULL"
    )


def _compute_daily_means(incidents: DataFrame) -> DataFrame:
    daily_groups = _filter_rated_incidents(incidents).groupBy(
        *_SERIES_KEY, *named_columns(trend_date=utc_date("created_at"))
    )
    return daily_groups.agg(*named_columns(mean_rate="avg(failure_rate)"))


def _compute_recent_means(incidents: DataFrame, today: date) -> DataFrame:
    return _compute_daily_means(
        incidents.filter(in_utc_date_range("created_at", get_trend_start(today), today))
    )


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def _filter_to_lookback_window(incidents: DataFrame, failures: DataFrame) -> DataFrame:
    """Filter incidents to the failures' overall lookback window to enable file skipping."""
    reported_micros = "unix_micros(reported_at)"
    lookback_micros = timedelta(days=TREND_DAYS + 1) // timedelta(microseconds=1)
    bounds = failures.selectExpr(
        f"min({reported_micros}) - {lookback_micros}", f"max({reported_micros})"
    ).first()
    start_ts, end_ts = (
        f"timestamp_micros(bigint({literal(micros)}))" for micros in bounds
    )
    return incidents.filter(f"created_at >= {start_ts} AND created_at <= {end_ts}")


def _compute_prior_week_means(failures: DataFrame, incidents: DataFrame) -> DataFrame:
    """Repeat each daily mean for every report ``day`` whose lookback covers it, for an equi-join."""
    next_days_expr = (
        f"explode(sequence(trend_date + 1, trend_date + {TREND_DAYS})) AS day"
    )
    report_days_df = failures.selectExpr(
        *_SERIES_KEY, f"{utc_date('reported_at')} AS day"
    )
    return _semi_join(
        _compute_daily_means(incidents).selectExpr("*", next_days_expr), report_days_df
    )


def _compute_intraday_means(failures: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the day's cumulative ``mean_rate`` for each series as of each report time.

    A single running sum would put a hot key's entire day into one task. To limit skew, the sum
    is computed in two stages with bounded partitions: within each second (at most one million
    microseconds), and across the seconds of each day (at most 86,400).
    """
    observations_df = _filter_rated_incidents(incidents).selectExpr(
        *_SERIES_KEY, "created_at AS time", "failure_rate"
    )
    report_times_df = failures.selectExpr(
        *_SERIES_KEY, "reported_at AS time", "TRUE AS asked"
    )
    timestamp_totals_df = (
        observations_df.unionByName(report_times_df, allowMissingColumns=True)
        .groupBy(*_SERIES_KEY, "time")
        .agg(
            *named_columns(
                total="sum(failure_rate)",
                size="count(failure_rate)",
                asked="max(asked)",
            )
        )
        .selectExpr("*", "unix_seconds(time) AS second", f"{utc_date('time')} AS day")
    )
    within_second_window = (
        "OVER (PARTITION BY second, column_name, check_name ORDER BY time)"
    )
    within_second_df = timestamp_totals_df.selectExpr(
        *_SERIES_KEY,
        "second",
        "time",
        "asked",
        f"coalesce(sum(total) {within_second_window}, 0D) AS total",
        f"sum(size) {within_second_window} AS size",
    )
    prior_seconds_window = """
        OVER (PARTITION BY day, column_name, check_name ORDER BY second
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    prior_seconds_df = (
        timestamp_totals_df.groupBy(*_SERIES_KEY, "day", "second")
        .agg(*named_columns(total="sum(total)", size="sum(size)", asked="max(asked)"))
        .selectExpr(
            *_SERIES_KEY,
            "second",
            "asked",
            f"coalesce(sum(total) {prior_seconds_window}, 0D) AS total_before",
            f"coalesce(sum(size) {prior_seconds_window}, 0) AS size_before",
        )
    )
    return (
        within_second_df.filter("asked")
        .join(prior_seconds_df.filter("asked"), ["second", "column_name", "check_name"])
        .filter("size + size_before > 0")
        .selectExpr(
            *_SERIES_KEY,
            "time AS reported_at",
            "(total + total_before) / (size + size_before) AS mean_rate",
        )
    )
