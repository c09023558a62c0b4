"""Forecast error metrics. All support map-side partial aggregation and return null where undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def bias(actual: Column, predicted: Column) -> Column:
    return avg(actual - predicted)


def mae(actual: Column, predicted: Column) -> Column:
    return avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    error = actual - predicted
    return avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    return sqrt(mse(actual, predicted))


def scatter_index(actual: Column, predicted: Column) -> Column:
    """Return RMSE as a percentage of the mean actual value, or 0 if that mean is 0."""
    mean = avg(actual)
    return when(mean == 0, 0.0).otherwise(
        try_divide(100 * rmse(actual, predicted), mean)
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination: 1 - SSE / SST."""
    return when(
        is_non_constant(actual), 1 - try_divide(mse(actual, predicted), var_pop(actual))
    )


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    covariance = covar_pop(left, right)
    # Clamp the denominator: floating-point error could otherwise give a correlation outside [-1, 1].
    denominator = greatest(stddev_pop(left) * stddev_pop(right), F.abs(covariance))
    return when(
        is_non_constant(left) & is_non_constant(right),
        try_divide(covariance, denominator),
    )


def squared_correlation(actual: Column, predicted: Column) -> Column:
    """Return the squared Pearson correlation, which unlike ``r_squared`` ignores the forecast's offset and scale."""
    return F.pow(correlation(actual, predicted), 2)


def is_non_constant(value: Column) -> Column:
    """Check for at least two distinct values. This is exact, unlike comparing the variance with zero."""
    return coalesce(F.min(value) < F.max(value), lit(False))


def for_display(metric: Column) -> Column:
    """Round half up to two decimal places.

    Rounding to nine places first removes floating-point summation error, so row order can't change how ties round.
    """
    return F.round(F.round(metric, 9), 2)
