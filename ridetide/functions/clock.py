"""Date, time and duration helpers that are independent of the session time zone.

``date_trunc``, ``hour`` and interval arithmetic all depend on ``spark.sql.session.timeZone``, so
these helpers use epoch arithmetic instead. Timestamp columns are passed by name. The ``_sql``
variants return the same expression as a SQL string for use in view definitions.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, timestamp_micros, unix_micros

LOCAL_ZONE = "America/New_York"

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return lit(as_utc(dt))


def is_within(column: str, start: datetime, end: datetime | None = None) -> Column:
    """Check whether the timestamp is at or after ``start`` and, if given, before ``end``."""
    start_filter = col(column) >= timestamp_literal(start)
    return (
        start_filter
        if end is None
        else start_filter & (col(column) < timestamp_literal(end))
    )


def _local_seconds_sql(column: str) -> str:
    return f"unix_seconds(from_utc_timestamp({column}, '{LOCAL_ZONE}'))"


def _date_sql(seconds_expr: str) -> str:
    return f"date_from_unix_date(CAST(floor({seconds_expr} / 86400) AS INT))"


def utc_hour_sql(column: str) -> str:
    """Return SQL that truncates the timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)"


def local_date_sql(column: str) -> str:
    """Return SQL for the date in the parks' time zone."""
    return _date_sql(_local_seconds_sql(column))


def local_hour_sql(column: str) -> str:
    """Return SQL for the hour of day (0-23) in the parks' time zone."""
    return f"CAST(pmod({_local_seconds_sql(column)}, 86400) DIV 3600 AS INT)"


def weekday_sql(date_expr: str) -> str:
    """Return SQL for a date's weekday name, avoiding the per-row formatting of ``dayname``."""
    return f"elt(weekday({date_expr}) + 1, {', '.join(map(repr, WEEKDAYS))})"


def utc_hour(column: str = "collected_at") -> Column:
    """Truncate the timestamp to the UTC hour."""
    return expr(utc_hour_sql(column))


def utc_date(column: str = "collected_at") -> Column:
    """Return the date in UTC."""
    return expr(_date_sql(f"unix_seconds({column})"))


def local_date(column: str = "collected_at") -> Column:
    """Return the date in the parks' time zone."""
    return expr(local_date_sql(column))


def local_hour(column: str = "collected_at") -> Column:
    """Return the hour of day (0-23) in the parks' time zone."""
    return expr(local_hour_sql(column))


def shifted(
    column: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift the timestamp by ``periods`` intervals of elapsed time, regardless of DST changes."""
    return timestamp_micros(
        unix_micros(column) + lit(to_micros(interval)).cast("long") * periods
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional minutes."""
    return micros_between(start, end) / to_micros(MINUTE)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in whole hours, rounded down."""
    return floor(micros_between(start, end) / to_micros(HOUR))
