"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` interpret these timestamps in the session
time zone, which shifts any that fall in a daylight saving time (DST) gap. The expressions here are
independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    format_string,
    hour,
    lit,
    minute,
    monthname,
    substring_index,
)


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def plus_hours(time: Column, hours: Column | int) -> Column:
    return time + expr("INTERVAL 1 HOUR") * hours


def plus_seconds(time: Column, seconds: Column | int) -> Column:
    return time + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds as a decimal with microsecond precision; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(19,6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def in_time_range(time: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is in an inclusive range; ``None`` leaves that side unbounded."""
    after_start = time >= timestamp_lit(start) if start else lit(True)
    return after_start & (time <= timestamp_lit(end)) if end else after_start


def to_date(time: Column) -> Column:
    return time.cast("date")


def truncate_to_day(time: Column) -> Column:
    return to_date(time).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    return plus_hours(truncate_to_day(time), hour(time))


def is_full_hour(time: Column) -> Column:
    return time == hour_start(time)


def year_month(time: Column) -> Column:
    """Format a timestamp or date as year and month, such as ``2025-01``."""
    return substring_index(to_date(time).cast("string"), "-", 2)


def time_label(time: Column) -> Column:
    """Format a timestamp as a chart label, such as ``Jan 14 07:00``."""
    return format_string(
        "%s %02d %02d:%02d", monthname(time), dayofmonth(time), hour(time), minute(time)
    )
