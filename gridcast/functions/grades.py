"""Colour bands for the zone map and status labels for the model ranking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Exclusive upper bounds of the bands, in MW.
LOAD_BANDS = {"low": 100, "medium": 200, "high": 300}
RESIDUAL_BANDS = {"low": 10, "medium": 25}

NEAR_TARGET_FACTOR = 1.2


def load_band(load_mw: Column) -> Column:
    return _bucketize(load_mw, LOAD_BANDS, "peak")


def residual_band(residual_mw: Column) -> Column:
    return _bucketize(F.abs(residual_mw), RESIDUAL_BANDS, "high")


def target_status(error: Column, target: Column) -> Column:
    return (
        when(error <= target, "On Target")
        .when(error <= target * NEAR_TARGET_FACTOR, "Near Target")
        .when(error.isNotNull(), "Below Target")
    )


def _bucketize(value: Column, bounds: Mapping[str, int], overflow_label: str) -> Column:
    band = when(value.isNull() | (value == 0), "none")
    for label, upper_bound in bounds.items():
        band = band.when(value < upper_bound, label)
    return band.otherwise(overflow_label)
