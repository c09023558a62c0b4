"""Commands that manage model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridcast.cli.batch import MIN_READINGS_OPTION
from gridcast.cli.command import Commands, Context, horizon_option, option, flag_option
from gridcast.jobs import registry
from gridcast.jobs.forecasting import MODEL_NAMES
from gridcast.plans.predictions import filter_by_horizon

COMMANDS = Commands()


@COMMANDS.add(
    option("version", "name of the version"),
    option(
        "--model",
        "which saved models to release",
        choices=MODEL_NAMES,
        default="boosted_trees",
    ),
)
def release(context: Context) -> DataFrame:
    """Register saved models as a version and activate it."""
    return registry.release(
        context.warehouse, context.now, context.options.model, context.options.version
    )


@COMMANDS.add(
    option("--area", "only this area; may be repeated", type=int, action="append"),
    horizon_option(),
    flag_option(
        "--if-worse", "only where the active version has the greater test error"
    ),
)
def roll_back(context: Context) -> DataFrame:
    """Roll back to the version active before the last release, without retraining."""
    options = context.options
    models_df = (
        registry.find_regressed_models(context.warehouse)
        if options.if_worse
        else context.read(registry.REGISTRY)
    )
    if options.area:
        models_df = models_df.filter(col("area_id").isin(options.area))
    return registry.roll_back(
        context.warehouse, context.now, filter_by_horizon(models_df, options.horizon)
    )


@COMMANDS.add(MIN_READINGS_OPTION)
def forecast_active(context: Context) -> DataFrame:
    """Generate forecasts from the latest readings using the active model versions."""
    return registry.forecast_active(
        context.warehouse, context.now, context.options.min_readings
    )
