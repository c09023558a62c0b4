"""Commands that run a streaming job. Each resumes from its last checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.arguments import wall_clock
from gridcast.cli.command import Commands, Context, option, flag_option
from gridcast.storage.warehouse import Warehouse
from gridcast.streaming import derived, ingest, publish
from gridcast.streaming.live_tail import LiveTail

COMMANDS = Commands()

TRIGGER_OPTIONS = (
    option(
        "--every",
        "keep running at an interval such as '30 seconds' (default: catch up and stop)",
    ),
    option("--files-per-batch", "read at most this many files in one batch", type=int),
)


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_load(context: Context) -> None:
    """Ingest the load feed into staging."""
    ingest.ingest_load(
        _read_stream(context, "load_feed"), context.warehouse, context.options.every
    ).awaitTermination()


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_weather(context: Context) -> None:
    """Ingest weather station files into staging as they arrive."""
    landing = context.landing()
    files_df = landing.new_weather_files(context.options.files_per_batch)
    ingest.ingest_weather(
        files_df, context.warehouse, context.options.every, landing
    ).awaitTermination()


@COMMANDS.add(
    option("target", "warehouse folder that receives the live fact"), *TRIGGER_OPTIONS
)
def stream_fact(context: Context) -> None:
    """Incrementally refresh a gold fact table in another warehouse."""
    load_df = _read_stream(context, "stg_load")
    weather_df = _read_stream(context, "stg_weather")
    areas_df = context.read("grid_areas")
    target = Warehouse(context.warehouse.spark, context.options.target)
    derived.start_fact_refresh_stream(
        load_df, weather_df, areas_df, target, context.options.every
    ).awaitTermination()


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_hourly(context: Context) -> None:
    """Maintain a running load aggregate per area and hour."""
    derived.start_hourly_load_stream(
        _read_stream(context, "load_feed"), context.warehouse, context.options.every
    ).awaitTermination()


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_errors(context: Context) -> None:
    """Update daily forecast error metrics as predictions and actual loads arrive."""
    predictions_df = _read_stream(context, "model_predictions")
    load_df = _read_stream(context, "stg_load")
    derived.start_forecast_errors_stream(
        predictions_df, load_df, context.warehouse, context.options.every
    ).awaitTermination()


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_new_rows(context: Context) -> None:
    """Publish every row of the load staging table exactly once."""
    publish.publish_new_rows(
        _read_stream(context, "stg_load"), context.warehouse, context.options.every
    ).awaitTermination()


@COMMANDS.add(*TRIGGER_OPTIONS)
def stream_latest(context: Context) -> None:
    """Maintain the latest actual load for each area."""
    load_df = _read_stream(context, "stg_load")
    publish.publish_latest_actuals(
        load_df, context.warehouse, context.options.every
    ).awaitTermination()


@COMMANDS.add(
    option(
        "--connected-at",
        "ISO time at which the client connected",
        type=wall_clock,
        required=True,
    ),
    option("--client", "names the client's tables", default="live_tail"),
    flag_option("--flush", "after catching up, answer the last poll too"),
    *TRIGGER_OPTIONS,
)
def stream_tail(context: Context) -> None:
    """Stream one day of history to a live client, followed by new readings."""
    tail = LiveTail(
        context.warehouse, context.options.connected_at, context.options.client
    )
    tail.start(
        _read_stream(context, "stg_load"), context.options.every
    ).awaitTermination()
    if context.options.flush:
        tail.flush()


def _read_stream(context: Context, table: str) -> DataFrame:
    return context.warehouse.table(table).stream(context.options.files_per_batch)
