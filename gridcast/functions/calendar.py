"""Calendar fields and feature encodings derived from timezone-naive timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofweek, expr, get, hour, when

# Days of the week are numbered from Sunday = 0. Demand peaks in the morning and in the early evening.
WEEKEND_DAYS = (0, 6)
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

CYCLE_DECIMALS = 9


def day_of_week(time: Column) -> Column:
    return dayofweek(time) - 1


def is_weekend(time: Column) -> Column:
    return day_of_week(time).isin(*WEEKEND_DAYS)


def season(time: Column) -> Column:
    month = F.month(time)
    return coalesce(
        *(when(month.isin(*months), name) for name, months in SEASON_MONTHS.items())
    )


def calendar_fields(time: Column) -> dict[str, Column]:
    return {
        "hour": hour(time),
        "day_of_week": day_of_week(time),
        "month": F.month(time),
    }


def calendar_encodings(time: Column) -> dict[str, Column]:
    """Return cyclical encodings of hour, day of week and month, plus weekend and peak-hour flags.

    Cyclical encoding keeps values such as 23:00 and 00:00 adjacent.
    """
    return {
        **_cyclical_encoding("hour", hour(time), 24),
        **_cyclical_encoding("dow", day_of_week(time), 7),
        **_cyclical_encoding("month", F.month(time), 12),
        "is_weekend": is_weekend(time).cast("int"),
        "is_peak_hour": hour(time).isin(*PEAK_HOURS).cast("int"),
    }


def _cyclical_encoding(prefix: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a position in a cycle as sine and cosine, using lookup tables to avoid per-row decimal rounding."""
    encodings = {}
    for trig_func in (math.sin, math.cos):
        values = (
            round(trig_func(math.tau * i / period), CYCLE_DECIMALS) + 0.0
            for i in range(period + 1)
        )
        lookup_table = expr(f"array({', '.join(f'{value!r}D' for value in values)})")
        encodings[f"{prefix}_{trig_func.__name__}"] = get(lookup_table, position)
    return encodings
