"""Parsing, validation and defaults for query and job arguments."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timezone

from gridcast.functions.horizons import HORIZON_HOURS

DEFAULT_LIMIT = 1000
MAX_LIMIT = 10_000
MAX_SUMMARY_DAYS = 365
HISTORY_START = date(2023, 1, 1)


def wall_clock(value: str | datetime) -> datetime:
    """Parse an ISO string as a naive datetime. A ``Z`` suffix is dropped; other offsets are converted to UTC."""
    try:
        parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    except ValueError:
        raise ValueError(f"not an ISO date or time: {value!r}") from None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return 23:59 on the given date, for use as the inclusive end of a range."""
    return datetime.combine(day, time(23, 59))


def history_range(now: datetime) -> tuple[datetime, datetime]:
    """Return the time range from ``HISTORY_START`` through the end of today."""
    return start_of_day(HISTORY_START), end_of_day(now.date())


def validate_count(name: str, value: int, maximum: int) -> int:
    if not 1 <= value <= maximum:
        raise ValueError(f"{name} must be from 1 to {maximum}, not {value}")
    return value


def validate_choice(name: str, value: str, choices: Iterable[str]) -> str:
    allowed = list(choices)
    if value not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, not {value!r}")
    return value


def checked_horizon(horizon: str) -> str:
    """Validate a horizon name case-insensitively and return it in uppercase."""
    return validate_choice("horizon", horizon.upper(), HORIZON_HOURS)


def source_bounds(text: str) -> tuple[str, tuple[float, float]]:
    """Parse a source and its valid load range from a string such as ``intertie=0:3000``."""
    source, bounds = text.rsplit("=", 1)
    low, high = map(float, bounds.split(":"))
    return source, (low, high)


def area_folder(text: str) -> tuple[int, str]:
    """Parse an area id and its directory from a string such as ``12=/downloads/north``."""
    area_id, folder = text.split("=", 1)
    return int(area_id), folder
