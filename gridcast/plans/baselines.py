"""Simple baseline forecasts used to benchmark trained models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    first,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    var_pop,
)

from gridcast.functions import metrics
from gridcast.functions.clock import timestamp_lit, hours_between, plus_hours
from gridcast.operators.balance import attach
from gridcast.operators.columns import alias_columns
from gridcast.plans.features import MIN_TRAINING_READINGS
from gridcast.schemas import MODEL_KEYS

# Maps each baseline to the column of the labelled dataset used as its forecast.
BASELINES = {
    "persistence": "load_mw",
    "weekly": "week_before_target",
    "train_mean": "train_mean",
}


def compute_baseline_metrics(labelled_df: DataFrame) -> DataFrame:
    """Compute test set error metrics for each baseline, per area and horizon."""
    train_means_df = (
        labelled_df.filter("is_train")
        .groupBy(*MODEL_KEYS)
        .agg(avg("target_load").alias("train_mean"))
    )

    def build_metrics_struct(baseline: str, forecast_col: str) -> Column:
        actual_and_predicted = col("target_load"), col(forecast_col)
        return struct(
            *alias_columns(
                baseline=lit(baseline),
                test_rows=count("*"),
                rmse=metrics.rmse(*actual_and_predicted),
                mae=metrics.mae(*actual_and_predicted),
                si_pct=metrics.scatter_index(*actual_and_predicted),
            )
        )

    return (
        attach(labelled_df.filter("NOT is_train"), train_means_df, MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(
            array(
                *(build_metrics_struct(*baseline) for baseline in BASELINES.items())
            ).alias("baselines")
        )
        .select(*MODEL_KEYS, inline("baselines"))
    )


def backtest_walk_forward(
    labelled_df: DataFrame,
    first_retrain: datetime,
    days: int,
    min_train_rows: int = MIN_TRAINING_READINGS,
) -> DataFrame:
    """Backtest a linear regression on ``lag_horizon``, retraining daily and evaluating on the following day.

    ``labelled_df`` must contain a single horizon. To avoid duplicating rows for every retrain, each row
    is aggregated once, on the day its target becomes known, and the daily moments are then accumulated.
    """

    def days_since_first_retrain(time_col: str) -> Column:
        return floor(hours_between(timestamp_lit(first_retrain), col(time_col)) / 24)

    samples_df = labelled_df.filter("lag_horizon IS NOT NULL").select(
        "area_id",
        *alias_columns(
            x=col("lag_horizon"),
            y=col("target_load"),
            known_on=greatest(days_since_first_retrain("target_datetime") + 1, lit(0)),
            day=days_since_first_retrain("datetime"),
        ),
    )
    models_df = _fit_daily_regressions(
        samples_df.filter(col("known_on") < days), days
    ).filter(col("train_rows") >= min_train_rows)
    actual_and_predicted = col("y"), expr("intercept + slope * x")
    metrics_df = (
        samples_df.filter(col("day").between(0, days - 1))
        .join(models_df, ["area_id", "day"])
        .groupBy("area_id", "day", "train_rows", "slope", "intercept")
        .agg(
            *alias_columns(
                test_rows=count("*"),
                rmse=metrics.rmse(*actual_and_predicted),
                mae=metrics.mae(*actual_and_predicted),
            )
        )
    )
    retrain_at = plus_hours(timestamp_lit(first_retrain), 24 * col("day")).alias(
        "retrain_at"
    )
    return metrics_df.select(
        "area_id",
        retrain_at,
        "train_rows",
        "test_rows",
        "slope",
        "intercept",
        "rmse",
        "mae",
    )


def _fit_daily_regressions(samples_df: DataFrame, days: int) -> DataFrame:
    """Fit an expanding-window least-squares regression per area and day, skipping fits where ``x`` is constant."""
    daily_moments_df = samples_df.groupBy("area_id", "known_on").agg(
        *alias_columns(
            n=count("*"),
            mean_x=avg("x"),
            mean_y=avg("y"),
            var_x=var_pop("x"),
            covar=covar_pop("x", "y"),
            min_x=F.min("x"),
            max_x=F.max("x"),
        )
    )
    expanding_window = Window.partitionBy("area_id").orderBy("known_on")
    # Centre on the first day's means to avoid catastrophic cancellation in the sums of squares.
    centred_df = daily_moments_df.withColumns(
        {
            f"origin_{axis}": first(f"mean_{axis}").over(expanding_window)
            for axis in "xy"
        }
    )
    dx = expr("mean_x - origin_x")
    dy = expr("mean_y - origin_y")

    def running_mean(term: Column) -> Column:
        return F.sum(col("n") * term).over(expanding_window) / F.sum("n").over(
            expanding_window
        )

    slope = try_divide(
        running_mean(col("covar") + dx * dy) - running_mean(dx) * running_mean(dy),
        running_mean(col("var_x") + dx * dx) - running_mean(dx) * running_mean(dx),
    )
    fitted_df = centred_df.select(
        "area_id",
        "known_on",
        *alias_columns(
            train_rows=F.sum("n").over(expanding_window),
            slope=slope,
            intercept=col("origin_y")
            + running_mean(dy)
            - slope * (col("origin_x") + running_mean(dx)),
            inputs_vary=F.min("min_x").over(expanding_window)
            < F.max("max_x").over(expanding_window),
            next_change=lead("known_on", 1, days).over(expanding_window),
        ),
    )
    return fitted_df.filter("inputs_vary").selectExpr(
        "area_id",
        "explode(sequence(known_on, next_change - 1)) AS day",
        "train_rows",
        "slope",
        "intercept",
    )
