"""Forecast horizons and their accuracy targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from gridcast.functions.clock import plus_hours

# Lead time in hours for each horizon: one day, two days, one week.
HORIZON_HOURS = {"H1": 24, "H2": 48, "H3": 168}
ALL_HORIZONS = tuple(HORIZON_HOURS)

# Accuracy targets. The model variant ranking uses looser targets than the service report.
RMSE_TARGET_MW = {"H1": 50, "H2": 75, "H3": 100}
SI_TARGET_PCT = {"H1": 5, "H2": 7, "H3": 10}
VARIANT_RMSE_TARGET_MW = {"H1": 50, "H2": 80, "H3": 150}


def is_known_horizon() -> Column:
    """Check whether the row's ``forecast_horizon`` exactly matches a known horizon name."""
    return col("forecast_horizon").isin(*ALL_HORIZONS)


def lookup_by_horizon(values: Mapping[str, int]) -> Column:
    """Look up the value for the row's ``forecast_horizon``, returning null for an unknown horizon."""
    horizon = col("forecast_horizon")
    return coalesce(*(when(horizon == name, value) for name, value in values.items()))


def target_time() -> Column:
    """Return a logged prediction's target timestamp: its ``datetime`` plus its horizon."""
    return plus_hours(col("datetime"), lookup_by_horizon(HORIZON_HOURS))
