"""Streaming jobs that read the snapshot's tables as file streams and run until all input is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.fact import FACT_TABLE
from gridcast.plans import staging
from gridcast.plans.fact import BUILT_COLUMNS
from gridcast.sources.landing import open_landing
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import VERSION_COLUMNS
from gridcast.streaming import derived, ingest, publish
from gridcast.streaming.live_tail import LiveTail

CLIENT_CONNECTS_AT = datetime(2025, 1, 14, 6)


def stream_live_tail(
    spark: SparkSession, data_dir: str, connected_at: datetime = CLIENT_CONNECTS_AT
) -> DataFrame:
    """Return all messages sent to a live client: a day of history on connect, then new readings every 30 seconds."""
    warehouse = Warehouse.over(spark, data_dir)
    live_tail = LiveTail(warehouse, connected_at)
    live_tail.start(warehouse.table("stg_load").stream()).awaitTermination()
    live_tail.flush()
    return live_tail.messages()


def stream_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each load staging row exactly once and return the published rows with their ingestion delay."""
    warehouse = Warehouse.over(spark, data_dir)
    publish.publish_new_rows(
        warehouse.table("stg_load").stream(), warehouse
    ).awaitTermination()
    return publish.read_published_rows(warehouse)


def stream_latest_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all load rows and return the latest actual for each area."""
    warehouse = Warehouse.over(spark, data_dir)
    publish.publish_latest_actuals(
        warehouse.table("stg_load").stream(), warehouse
    ).awaitTermination()
    return warehouse.read("latest_actuals").drop(*VERSION_COLUMNS)


def stream_ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into load staging and return the table's deduplicated readings."""
    warehouse = Warehouse.over(spark, data_dir)
    ingest.ingest_load(
        warehouse.table("load_feed").stream(), warehouse
    ).awaitTermination()
    readings_df = staging.deduplicate_readings(
        warehouse.read("stg_load"), "source", "inserted_at", "origin_id"
    )
    return readings_df.withColumnRenamed("origin_id", "feed_id")


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the station files into weather staging and return the per-file ingestion ledger."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    ingest.ingest_weather(
        landing.new_weather_files(), warehouse, landing=landing
    ).awaitTermination()
    return warehouse.read("weather_ingest_ledger")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a fact table from the load and weather streams and return it."""
    warehouse = Warehouse.over(spark, data_dir)
    live_warehouse = Warehouse(spark, warehouse.path("live"))
    load_stream = warehouse.table("stg_load").stream()
    weather_stream = warehouse.table("stg_weather").stream()
    derived.start_fact_refresh_stream(
        load_stream, weather_stream, warehouse.read("grid_areas"), live_warehouse
    ).awaitTermination()
    return live_warehouse.read(FACT_TABLE).select(*BUILT_COLUMNS)


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed stream into one row of running load statistics per area and hour."""
    warehouse = Warehouse.over(spark, data_dir)
    derived.start_hourly_load_stream(
        warehouse.table("load_feed").stream(), warehouse
    ).awaitTermination()
    return warehouse.read("hourly_load")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily forecast errors per area and horizon from the prediction and actual load streams."""
    warehouse = Warehouse.over(spark, data_dir)
    prediction_stream = warehouse.table("model_predictions").stream()
    load_stream = warehouse.table("stg_load").stream()
    derived.start_forecast_errors_stream(
        prediction_stream, load_stream, warehouse
    ).awaitTermination()
    return warehouse.read("daily_forecast_errors")
