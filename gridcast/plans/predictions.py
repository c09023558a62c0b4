"""Serving queries for the prediction log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gridcast.arguments import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    validate_count,
    checked_horizon,
    wall_clock,
)
from gridcast.functions.clock import time_label, in_time_range
from gridcast.functions.horizons import is_known_horizon, target_time
from gridcast.operators.picking import (
    first_per_key,
    last_per_key,
    descending_id,
    top_n_per_group,
)
from gridcast.plans.staging import deduplicate_readings
from gridcast.schemas import FORECAST_KEYS, LOAD_KEYS, MODEL_KEYS, RUN_KEYS

DEFAULT_RANGE_OFFSET = timedelta(days=7)
RECENT_ROWS = 10
CHART_DAYS = 7

_RANKING_COLUMNS = ("pred_id", "area_id", "position")
_SERVING_COLUMNS = (
    "predicted_load_mw",
    "run_rmse AS rmse",
    "run_si_pct AS si_pct",
    "model_version",
    "model_run_at",
)


def filter_by_horizon(log_df: DataFrame, horizon: str | None = None) -> DataFrame:
    """Filter to the given horizon (case-insensitive), or to all known horizons if none is given."""
    return log_df.filter(
        col("forecast_horizon") == checked_horizon(horizon)
        if horizon
        else is_known_horizon()
    )


def filter_run_rows(log_df: DataFrame, horizon: str | None = None) -> DataFrame:
    """Keep rows that belong to a model run: those with a known horizon and a non-null run time."""
    return filter_by_horizon(log_df, horizon).filter("model_run_at IS NOT NULL")


def get_latest_run_times(log_df: DataFrame) -> DataFrame:
    """Return the latest ``model_run_at`` per area and horizon."""
    return (
        filter_run_rows(log_df)
        .groupBy(*MODEL_KEYS)
        .agg(F.max("model_run_at").alias("model_run_at"))
    )


def get_latest_run(
    log_df: DataFrame, horizon: str | None = None, run_times: DataFrame | None = None
) -> DataFrame:
    """Return the rows of the latest run per area and horizon.

    Pass precomputed ``run_times`` from ``get_latest_run_times`` to avoid an extra scan of the log.
    """
    runs_df = filter_run_rows(log_df, horizon)
    latest_times_df = (
        get_latest_run_times(runs_df)
        if run_times is None
        else filter_by_horizon(run_times, horizon)
    )
    return runs_df.join(latest_times_df, list(RUN_KEYS), "left_semi")


def deduplicate_forecasts(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first logged prediction per run and timestamp, including that row's ``extra_columns``."""
    return first_per_key(
        df.select(*FORECAST_KEYS, "pred_id", "predicted_load_mw", *extra_columns),
        FORECAST_KEYS,
        "pred_id",
    )


def get_predictions_in_range(
    log_df: DataFrame,
    now: datetime,
    horizon: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    limit: int = DEFAULT_LIMIT,
    latest_run_only: bool = True,
    run_times: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``limit`` predictions per area and horizon in a time range (default: ``now`` +/- one week)."""
    filtered_df = (
        get_latest_run(log_df, horizon, run_times)
        if latest_run_only
        else filter_by_horizon(log_df, horizon)
    )
    limit = validate_count("limit", limit, MAX_LIMIT)
    latest_df = top_n_per_group(
        filtered_df.filter(_in_time_range(now, start, end)),
        MODEL_KEYS,
        [desc("datetime"), "pred_id"],
        limit,
    )
    return latest_df.selectExpr(
        "pred_id", *MODEL_KEYS, "position", "datetime", *_SERVING_COLUMNS
    )


def get_all_predictions(
    log_df: DataFrame,
    now: datetime,
    horizon: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Return the predictions from all runs in a time range (default: ``now`` +/- one week)."""
    filtered_df = filter_by_horizon(log_df, horizon).filter(
        _in_time_range(now, start, end)
    )
    return filtered_df.selectExpr("pred_id", *MODEL_KEYS, "datetime", *_SERVING_COLUMNS)


def get_predictions_by_config(
    log_df: DataFrame,
    algorithm: str | None = None,
    use_weather: bool | None = None,
    use_rolling: bool | None = None,
    horizon: str | None = None,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the earliest predictions per area for a model configuration. Omitted filters are not applied."""
    filtered_df = filter_by_horizon(log_df, horizon) if horizon else log_df
    for name, value in {
        "model_algorithm": algorithm,
        "use_weather": use_weather,
        "use_rolling": use_rolling,
    }.items():
        if value is not None:
            filtered_df = filtered_df.filter(col(name) == value)
    filtered_df = filtered_df.filter(
        in_time_range(
            col("datetime"), start and wall_clock(start), end and wall_clock(end)
        )
    )
    earliest_df = top_n_per_group(
        filtered_df,
        ["area_id"],
        ["datetime", "pred_id"],
        validate_count("limit", limit, MAX_LIMIT),
    )
    return earliest_df.select(
        *_RANKING_COLUMNS,
        "datetime",
        "forecast_horizon",
        "model_run_at",
        "predicted_load_mw",
        "run_rmse",
    )


def get_latest_prediction(log_df: DataFrame, horizon: str | None = None) -> DataFrame:
    """Return the latest prediction per area and horizon, breaking ties by latest run, then lowest ``pred_id``."""
    columns = (
        "pred_id",
        "datetime",
        "predicted_load_mw",
        "run_rmse",
        "run_si_pct",
        "model_version",
        "model_run_at",
    )
    filtered_df = filter_by_horizon(log_df, horizon).select(*MODEL_KEYS, *columns)
    latest_df = last_per_key(
        filtered_df, MODEL_KEYS, "datetime", "model_run_at", descending_id("pred_id")
    )
    return latest_df.selectExpr(*MODEL_KEYS, "pred_id", "datetime", *_SERVING_COLUMNS)


def get_recent_predictions(log_df: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the most recently generated predictions per area, across all horizons."""
    sort_order = [desc("model_run_at"), desc("datetime"), "pred_id"]
    recent_df = top_n_per_group(
        log_df.filter("model_run_at IS NOT NULL"), ["area_id"], sort_order, limit
    )
    return recent_df.select(
        *_RANKING_COLUMNS,
        "model_run_at",
        "datetime",
        "forecast_horizon",
        "predicted_load_mw",
        "run_rmse",
    )


def forecast_vs_actual(
    load: DataFrame,
    log_df: DataFrame,
    now: datetime,
    horizon: str = "H1",
    days: int = CHART_DAYS,
    run_times: DataFrame | None = None,
) -> DataFrame:
    """Build chart data from a full outer join of recent actuals and the latest run's predictions.

    Each side is limited to ``days * 24`` points per area: the latest actuals and the earliest
    predictions. Predictions are plotted at their forecast origin time.
    """
    in_range = _in_last_days(now, days)
    max_points = days * 24
    actual_df = top_n_per_group(
        deduplicate_readings(load.filter(in_range)),
        ["area_id"],
        [desc("datetime")],
        max_points,
    )
    latest_run_df = deduplicate_forecasts(
        get_latest_run(log_df, horizon, run_times).filter(in_range)
    )
    return _build_chart_data(
        actual_df, top_n_per_group(latest_run_df, ["area_id"], ["datetime"], max_points)
    )


def forecast_vs_actual_at_target(
    load: DataFrame,
    log_df: DataFrame,
    now: datetime,
    horizon: str = "H1",
    days: int = CHART_DAYS,
    run_times: DataFrame | None = None,
) -> DataFrame:
    """Build chart data from all recent actuals and latest-run predictions, plotting predictions at their target time."""
    in_range = _in_last_days(now, days)
    latest_run_df = get_latest_run(log_df, horizon, run_times).withColumn(
        "datetime", target_time()
    )
    return _build_chart_data(
        deduplicate_readings(load.filter(in_range)),
        deduplicate_forecasts(latest_run_df.filter(in_range)),
    )


def _in_time_range(
    now: datetime, start: str | datetime | None, end: str | datetime | None
) -> Column:
    return in_time_range(
        col("datetime"),
        wall_clock(start or now - DEFAULT_RANGE_OFFSET),
        wall_clock(end or now + DEFAULT_RANGE_OFFSET),
    )


def _in_last_days(now: datetime, days: int) -> Column:
    return in_time_range(
        col("datetime"),
        now - timedelta(days=validate_count("days", days, MAX_LIMIT // 24)),
        now,
    )


def _build_chart_data(actual_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    chart_df = actual_df.selectExpr(*LOAD_KEYS, "load_mw AS actual").join(
        predicted_df.selectExpr(*LOAD_KEYS, "predicted_load_mw AS predicted"),
        list(LOAD_KEYS),
        "full",
    )
    return chart_df.withColumn("time_label", time_label(col("datetime")))
