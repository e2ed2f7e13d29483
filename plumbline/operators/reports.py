"""Queries for the incident report panels. Labels are matched exactly, and dates are in UTC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.numbers import format_percent
from plumbline.functions.sql import all_of, is_in, literal, named_columns, recode
from plumbline.functions.text import fill_template
from plumbline.functions.times import (
    explode_date_range,
    format_utc_minute,
    in_utc_date_range,
    format_utc_second,
    utc_date,
)
from plumbline.operators.frames import tag_matches, with_columns
from plumbline.operators.ranking import number_rows
from plumbline.records import CONFIDENCES, SEVERITIES

REPORT_DAYS = 30

_CONFIDENCE_SCORES = {"high": 3, "medium": 2, "low": 1}
_LABEL = "{time}  |  {severity}  |  {check}  |  col: {column}"

SORT_KEYS = {
    "time": "created_at",
    "severity": recode(
        "severity", {label: rank for rank, label in enumerate(SEVERITIES)}
    ),
    "failure_rate": "nanvl(failure_rate, NULL)",
    "confidence": recode(
        "confidence", {label: rank for rank, label in enumerate(CONFIDENCES)}
    ),
}


@dataclass(frozen=True)
class IncidentFilter:
    """Filter criteria for incidents. Empty lists and date ranges missing either bound are ignored.

    ``typed_only`` excludes incidents with a null check type.
    """

    first_date: date | None = None
    last_date: date | None = None
    severities: Sequence[str] = ()
    check_types: Sequence[str] = ()
    typed_only: bool = False
    review_only: bool = False

    @classmethod
    def recent(cls, today: date, typed_only: bool = False) -> IncidentFilter:
        """Create a filter for all known severities from thirty days ago through today."""
        return cls(
            today - timedelta(days=REPORT_DAYS),
            today,
            SEVERITIES,
            typed_only=typed_only,
        )

    def or_recent(self, today: date) -> IncidentFilter:
        """Return a copy with any unset dates or severities filled in from ``recent``."""
        defaults = IncidentFilter.recent(today)
        return replace(
            self,
            first_date=self.first_date or defaults.first_date,
            last_date=self.last_date or defaults.last_date,
            severities=self.severities or defaults.severities,
        )

    @property
    def condition(self) -> str:
        """The filter as a SQL condition, using simple comparisons to allow predicate pushdown."""
        predicates = []
        if self.first_date and self.last_date:
            predicates.append(
                in_utc_date_range("created_at", self.first_date, self.last_date)
            )
        if self.severities:
            predicates.append(is_in("severity", self.severities))
        if self.check_types:
            predicates.append(is_in("check_type", self.check_types))
        if self.typed_only:
            predicates.append("check_type IS NOT NULL")
        if self.review_only:
            predicates.append("needs_human_review")
        return all_of(predicates)


def apply_filters(
    incidents: DataFrame, filters: Mapping[str, IncidentFilter]
) -> DataFrame:
    """Emit each incident once per matching filter, tagged with ``filter_name``, in one scan."""
    conditions = {
        name: incident_filter.condition for name, incident_filter in filters.items()
    }
    return tag_matches(incidents, conditions, "filter_name")


def headline_figures(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, mean confidence and latest time, overall or per group. Supports streaming.

    High, medium and low confidence score 3, 2 and 1. Unknown values are excluded from the mean.
    """
    score = recode("confidence", _CONFIDENCE_SCORES)
    confidence = f"""
        CASE WHEN count(*) = 0 THEN 'N/A'
             WHEN avg({score}) >= 2.5 THEN 'High'
             WHEN avg({score}) >= 1.5 THEN 'Medium'
             ELSE 'Low'
        END
    """
    return incidents.groupBy(*by).agg(
        *named_columns(
            total_incidents="count(*)",
            critical_incidents="count_if(severity = 'critical')",
            review_incidents="count_if(needs_human_review)",
            scored_incidents=f"count({score})",
            mean_score=f"avg({score})",
            avg_confidence=confidence,
            last_run=f"coalesce({format_utc_minute('max(created_at)')} || ' UTC', 'No runs yet')",
        )
    )


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per date and non-null severity. Supports streaming."""
    return (
        incidents.filter("severity IS NOT NULL")
        .groupBy(*named_columns(incident_date=utc_date("created_at")), "severity")
        .agg(*named_columns(incident_count="count(*)"))
    )


def build_daily_severity_grid(
    incidents: DataFrame, today: date, days: int = REPORT_DAYS
) -> DataFrame:
    """Return zero-filled ``daily_counts`` for every known severity over the last ``days`` days."""
    report_filter = IncidentFilter(today - timedelta(days=days - 1), today, SEVERITIES)
    date_spine = (
        incidents.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            f"{explode_date_range(report_filter.first_date, today)} AS incident_date"
        )
        .selectExpr("*", f"explode({literal(SEVERITIES)}) AS severity", "0 AS weight")
    )
    incident_rows = incidents.filter(report_filter.condition).selectExpr(
        f"{utc_date('created_at')} AS incident_date", "severity", "1 AS weight"
    )
    groups = incident_rows.unionByName(date_spine).groupBy("incident_date", "severity")
    return groups.agg(*named_columns(incident_count="sum(weight)"))


def get_check_type_options(incidents: DataFrame) -> DataFrame:
    """Return the distinct non-null check types, numbered in code point order."""
    options = incidents.filter("check_type IS NOT NULL").select("check_type").distinct()
    numbered_df = number_rows(options, ["check_type"], "sort_position")
    return with_columns(numbered_df, sort_position="int(sort_position)")


def build_sort_order(
    sort_by: str, descending: bool, tie_break: str = "incident_id"
) -> list[Column]:
    """Build a sort order by time, severity, failure_rate or confidence, with unknown values last.

    In ascending order, severity runs from critical to info and confidence from high to low.
    """
    key = F.expr(SORT_KEYS[sort_by])
    return [
        key.desc_nulls_last() if descending else key.asc_nulls_last(),
        F.expr(tie_break),
    ]


def rank_by_recency(incidents: DataFrame, tie_break: str = "incident_id") -> DataFrame:
    """Add a ``recency`` rank that numbers incidents from newest to oldest."""
    return number_rows(incidents, build_sort_order("time", True, tie_break), "recency")


def build_display_table(incidents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the incident id, the ``keep`` columns and the eight display columns, in that order."""
    return incidents.selectExpr(
        "incident_id",
        *keep,
        f"{format_utc_minute('created_at')} AS time_text",
        "severity",
        "check_type",
        "check_name",
        "column_name",
        f"replace({format_percent('failure_rate')}, '0%', '%') AS failure_pct",
        "confidence",
        f"{recode('needs_human_review', {True: 'Yes', False: 'No'})} AS needs_review",
    )


def get_labelled_details(
    incidents: DataFrame, incident_id: str | None = None
) -> DataFrame:
    """Return full incident records with a dropdown label, optionally filtered to a single id."""
    if incident_id is not None:
        incidents = incidents.filter(f"incident_id = {literal(incident_id)}")
    label = fill_template(
        _LABEL,
        time=format_utc_minute("created_at"),
        severity="coalesce(upper(severity), '')",
        check="coalesce(check_name, '')",
        column="coalesce(column_name, '')",
    )
    time_text = f"{format_utc_second('created_at')} || ' UTC'"
    return with_columns(incidents, label_text=label, time_text=time_text)
