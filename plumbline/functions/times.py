"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from plumbline.functions.sql import literal

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"
_TIME_WITHOUT_OFFSET = r"T[\d:.]+\z"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def in_utc_date_range(timestamp: str, start_date: date, end_date: date) -> str:
    """Build an inclusive UTC date range filter that supports predicate pushdown."""
    start = datetime.combine(start_date, time.min, UTC)
    end = datetime.combine(end_date + timedelta(days=1), time.min, UTC)
    return f"({timestamp} >= {literal(start)} AND {timestamp} < {literal(end)})"


def format_utc_minute(timestamp: str) -> str:
    """Format a timestamp in UTC, truncated to the minute, e.g. ``2024-01-30 06:05``."""
    return f"left({_format_utc(timestamp)}, {len('yyyy-MM-dd HH:mm')})"


def format_utc_second(timestamp: str) -> str:
    """An instant in UTC, cut to the second, like ``2024-01-30 06:05:09``."""
    return f"left({_format_utc(timestamp)}, {len('yyyy-MM-dd HH:mm:ss')})"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    iso_text = f"regexp_extract({text}, {literal(_ISO_TIME)}, 0)"
    with_offset = (
        f"regexp_replace({iso_text}, {literal(_TIME_WITHOUT_OFFSET)}, {literal('$0Z')})"
    )
    return f"try_cast({with_offset} AS timestamp_ltz)"


def truncate_to_hour(timestamp_ntz: str) -> str:
    """Truncate a timestamp without time zone to the hour."""
    midnight = f"cast(to_date({timestamp_ntz}) AS timestamp_ntz)"
    return f"timestampadd(HOUR, hour({timestamp_ntz}), {midnight})"


def explode_date_range(start_date: date, end_date: date) -> str:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return f"explode(sequence({literal(start_date)}, {literal(end_date)}))"


def _format_utc(timestamp: str) -> str:
    epoch = literal(datetime(1970, 1, 1))
    return f"string(timestampadd(MICROSECOND, unix_micros({timestamp}), {epoch}))"
