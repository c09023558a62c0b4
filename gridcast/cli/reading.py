"""Read-only query commands."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.arguments import DEFAULT_LIMIT, HISTORY_START, history_range, start_of_day
from gridcast.cli.command import Commands, Context, horizon_option, option, flag_option
from gridcast.jobs.forecasting import MODEL_NAMES, inventory, saved_models
from gridcast.jobs.prediction_log import get_latest_runs
from gridcast.jobs.training import recent_readings
from gridcast.plans import (
    accuracy,
    actuals,
    coverage,
    features,
    predictions,
    quality,
    runs,
)

COMMANDS = Commands()

RANGE_OPTIONS = (
    option("--start", "ISO date or time"),
    option("--end", "ISO date or time"),
    option("--limit", "rows per area at most", type=int, default=DEFAULT_LIMIT),
)


@COMMANDS.add(*RANGE_OPTIONS)
def show_actuals(context: Context) -> DataFrame:
    """Show each area's latest load readings in a time range (default: the last seven days)."""
    options = context.options
    return actuals.get_actuals_in_range(
        context.read("stg_load"), context.now, options.start, options.end, options.limit
    )


@COMMANDS.add(option("--days", "how far back", type=int, default=actuals.SUMMARY_DAYS))
def show_summary(context: Context) -> DataFrame:
    """Show the count, min, max and mean of each area's recent load."""
    return actuals.summarize_load(
        context.read("stg_load"), context.now, context.options.days
    )


@COMMANDS.add(
    horizon_option(),
    *RANGE_OPTIONS,
    flag_option("--all-runs", "not only the latest run"),
)
def show_predictions(context: Context) -> DataFrame:
    """Show the latest predictions in a time range (default: one week before and after now)."""
    predictions_df = context.read("model_predictions")
    options = context.options
    latest_runs = get_latest_runs(context.warehouse)
    return predictions.get_predictions_in_range(
        predictions_df,
        context.now,
        options.horizon,
        options.start,
        options.end,
        options.limit,
        not options.all_runs,
        latest_runs,
    )


@COMMANDS.add(
    horizon_option("H1"),
    option("--days", "how far back", type=int, default=predictions.CHART_DAYS),
    flag_option("--at-target-time", "draw each prediction at the hour it is meant for"),
)
def show_chart(context: Context) -> DataFrame:
    """Compare actual load with the latest run's predictions."""
    load_df = context.read("stg_load")
    predictions_df = context.read("model_predictions")
    options = context.options
    build_chart = (
        predictions.forecast_vs_actual_at_target
        if options.at_target_time
        else predictions.forecast_vs_actual
    )
    return build_chart(
        load_df,
        predictions_df,
        context.now,
        options.horizon,
        options.days,
        get_latest_runs(context.warehouse),
    )


@COMMANDS.add(horizon_option())
def show_performance(context: Context) -> DataFrame:
    """Compare the latest runs' reported error metrics with their targets."""
    return runs.compute_horizon_performance(
        context.read("model_predictions"), context.options.horizon
    )


@COMMANDS.add(flag_option("--by-algorithm", "rank algorithms side by side"))
def show_ranking(context: Context) -> DataFrame:
    """Rank the model configurations for each area and horizon, best first."""
    return runs.rank_variants(
        context.read("model_predictions"), context.options.by_algorithm
    )


@COMMANDS.add()
def show_accuracy(context: Context) -> DataFrame:
    """Show each run's error metrics against the actual loads observed since."""
    return accuracy.compute_run_accuracy(
        context.read("model_predictions"), context.read("stg_load")
    )


@COMMANDS.add()
def show_models(context: Context) -> DataFrame:
    """List the saved models with their sizes and timestamps."""
    return saved_models(context.warehouse)


@COMMANDS.add(
    option(
        "--model", "which saved models", choices=MODEL_NAMES, default="boosted_trees"
    )
)
def show_inventory(context: Context) -> DataFrame:
    """Show whether each area and horizon has a saved model."""
    return inventory(context.warehouse, context.now, context.options.model)


@COMMANDS.add()
def show_readiness(context: Context) -> DataFrame:
    """Show which areas have enough history for training."""
    return features.check_training_readiness(
        recent_readings(context.warehouse, context.now), context.read("grid_areas")
    )


@COMMANDS.add()
def show_gaps(context: Context) -> DataFrame:
    """List gaps of more than two hours in the load data."""
    return coverage.gaps(context.read("stg_load"), *history_range(context.now))


@COMMANDS.add()
def show_missing_hours(context: Context) -> DataFrame:
    """List the hourly timestamps that have no reading."""
    return coverage.missing_hours(
        context.read("stg_load"), start_of_day(HISTORY_START), context.now
    )


@COMMANDS.add()
def show_counts(context: Context) -> DataFrame:
    """Show row counts and time ranges for the staging tables and the prediction log."""
    return quality.compute_table_counts(context.read)
