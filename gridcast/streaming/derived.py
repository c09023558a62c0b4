"""Incrementally maintain derived tables from streams with arbitrarily late data.

With unbounded lateness, no watermark could safely evict state. Instead, each micro-batch is appended
to a partitioned table, and only the affected groups are recomputed from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.clock import to_date, hour_start
from gridcast.functions.horizons import target_time
from gridcast.jobs import fact
from gridcast.operators.balance import build_day_filter, filter_by_keys
from gridcast.operators.columns import alias_columns
from gridcast.operators.picking import descending_id
from gridcast.parallel import side_by_side
from gridcast.plans import accuracy
from gridcast.plans.predictions import filter_run_rows
from gridcast.sources.load_feed import parse_feed
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import materialize_batch, insert_new, replace_groups
from gridcast.streaming.runner import start


def start_fact_refresh_stream(
    load_df: DataFrame,
    weather_df: DataFrame,
    areas_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the load and weather streams to staging, and refresh the fact table in one write per micro-batch."""
    query_name = "fact"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        side_by_side(
            warehouse.spark,
            lambda: warehouse.table("stg_load").append_once(
                batch_df.filter("load_id IS NOT NULL"), query_name, batch_id
            ),
            lambda: warehouse.table("stg_weather").append_once(
                batch_df.filter("weather_id IS NOT NULL"), query_name, batch_id
            ),
        )
        fact.refresh(warehouse, areas_df)

    combined_df = load_df.unionByName(weather_df, allowMissingColumns=True)
    return start(
        combined_df.writeStream.foreachBatch(process_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def start_hourly_load_stream(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain running aggregates of valid feed rows per area and hour in ``hourly_load``."""
    query_name = "hourly-load"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table = warehouse.table("accepted_feed")
        hourly_table = warehouse.table("hourly_load")
        hour = hour_start(col("datetime")).alias("hour_start")
        new_df = insert_new(
            accepted_table, batch_df.distinct(), query_name, batch_id
        ).rows
        affected_hours = materialize_batch(
            hourly_table, new_df.select("area_id", hour).distinct()
        )
        affected_df = filter_by_keys(
            accepted_table.read(affected_hours.labels).select("*", hour),
            affected_hours.rows,
            affected_hours.count,
        )
        aggregations = alias_columns(
            reading_count=count("*"),
            avg_load_mw=avg("load_mw"),
            min_load_mw=F.min("load_mw"),
            max_load_mw=F.max("load_mw"),
            last_load_mw=max_by(
                "load_mw", struct("datetime", descending_id("feed_id"))
            ),
        )
        replace_groups(
            hourly_table,
            affected_hours,
            affected_df.groupBy("area_id", "hour_start").agg(*aggregations),
        )

    parsed_df = parse_feed(feed_df, warehouse.load_bounds)
    valid_df = parsed_df.filter("verdict = 'ok'").select(
        "area_id", "datetime", "feed_id", "load_mw"
    )
    return start(
        valid_df.writeStream.foreachBatch(process_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def start_forecast_errors_stream(
    predictions_df: DataFrame,
    load_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain forecast errors per area, horizon and target date in ``daily_forecast_errors``.

    Forecasts and actuals may arrive in either order.
    """
    query_name = "forecast-errors"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_table = warehouse.table("forecasts_and_actuals")
        errors_table = warehouse.table("daily_forecast_errors")
        target_date = to_date(col("target_datetime")).alias("target_date")
        new_df = buffer_table.append_once(batch_df, query_name, batch_id).rows
        affected_days = materialize_batch(
            errors_table, new_df.select("area_id", target_date).distinct()
        )
        affected_df = build_day_filter(affected_days.rows)(
            buffer_table.read(affected_days.labels), to_date(col("target_datetime"))
        )
        forecasts_df = affected_df.filter("pred_id IS NOT NULL")
        actuals_df = affected_df.filter("load_id IS NOT NULL")
        replace_groups(
            errors_table, affected_days, accuracy.daily_errors(forecasts_df, actuals_df)
        )

    combined_df = (
        filter_run_rows(predictions_df)
        .withColumn("target_datetime", target_time())
        .unionByName(
            load_df.withColumn("target_datetime", col("datetime")),
            allowMissingColumns=True,
        )
        .select(*warehouse.read("forecasts_and_actuals").columns)
    )
    return start(
        combined_df.writeStream.foreachBatch(process_batch),
        warehouse,
        query_name,
        trigger_interval,
    )
