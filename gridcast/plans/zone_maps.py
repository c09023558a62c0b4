"""Assign predicted and actual load to each area's map zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, replace

from gridcast.arguments import wall_clock
from gridcast.checkpoints import materialize_with_metrics
from gridcast.functions.clock import timestamp_lit
from gridcast.functions.grades import load_band, residual_band
from gridcast.operators.balance import filter_by_keys
from gridcast.operators.columns import alias_columns
from gridcast.operators.picking import last_per_key
from gridcast.plans.actuals import get_latest_actual
from gridcast.plans.predictions import (
    deduplicate_forecasts,
    get_latest_prediction,
    get_latest_run,
    filter_by_horizon,
)
from gridcast.plans.staging import deduplicate_readings
from gridcast.schemas import LOAD_KEYS, MODEL_KEYS
from gridcast.sources.zone_files import enrich_geojson

ZONE_LOAD_COLUMNS = ("predicted_load_mw", "actual_load_mw", "residual_mw")


def sum_predictions(log: DataFrame, horizon: str | None = None) -> DataFrame:
    """Sum predictions across all runs per area, horizon and timestamp, returning 0 if all are null."""
    total = coalesce(F.sum("predicted_load_mw"), lit(0.0))
    return (
        filter_by_horizon(log, horizon)
        .groupBy(*MODEL_KEYS, "datetime")
        .agg(
            *alias_columns(
                prediction_count=count("predicted_load_mw"), total_predicted_mw=total
            )
        )
    )


def compute_zone_shares(
    zones: DataFrame,
    log: DataFrame,
    load: DataFrame,
    horizon: str = "H1",
    time: str | datetime | None = None,
) -> DataFrame:
    """Divide each area's total predicted load and actual load at ``time`` by its zone count.

    ``time`` defaults to the area's latest prediction timestamp. An actual load of 0 is treated as missing.
    """
    if time:
        log = log.filter(col("datetime") == timestamp_lit(wall_clock(time)))
    latest_predictions = last_per_key(
        sum_predictions(log, horizon), MODEL_KEYS, "datetime"
    )
    totals = _with_actual_load(latest_predictions, load).join(
        _get_zone_counts(zones), "area_id"
    )
    predicted = expr("total_predicted_mw / zone_count")
    actual = expr("nullif(load_mw, 0) / zone_count")
    share_columns = alias_columns(
        predicted_load_mw=predicted,
        actual_load_mw=actual,
        residual_mw=actual - predicted,
    )
    return totals.select(*MODEL_KEYS, "datetime", *share_columns)


def enrich_geojson_maps(files: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``area_id`` to each area's GeoJSON and the ``compute_zone_shares`` values to every feature's properties."""

    def build_properties(zone_id: Column) -> dict[str, Column]:
        return {
            "zone_id": zone_id,
            **{name: F.round(name, 2) for name in ZONE_LOAD_COLUMNS},
            "timestamp": replace(col("datetime").cast("string"), lit(" "), lit("T")),
            "horizon": col("forecast_horizon"),
        }

    enriched_geojson = enrich_geojson(
        col("geojson"), build_properties, area_id=col("area_id")
    )
    return files.join(shares, "area_id").select(
        "area_id", enriched_geojson.alias("geojson")
    )


def build_latest_snapshot(
    zones: DataFrame,
    log: DataFrame,
    load: DataFrame,
    now: datetime,
    horizon: str = "H1",
) -> DataFrame:
    """Join each zone to the latest area-level predicted and actual load, filling missing values with 0."""
    predicted = get_latest_prediction(log, horizon).select(
        "area_id", "predicted_load_mw"
    )
    actual = get_latest_actual(load).selectExpr(
        "area_id", "load_mw AS actual_load_mw", "datetime"
    )
    zone_keys = zones.select("area_id", "zone_no", "zone_id")
    zone_loads = zone_keys.join(predicted, "area_id", "left").join(
        actual, "area_id", "left"
    )
    return (
        zone_loads.fillna(0.0, ["predicted_load_mw", "actual_load_mw"])
        .withColumn("excess_mw", expr("predicted_load_mw - actual_load_mw"))
        .withColumn("shown_at", coalesce("datetime", timestamp_lit(now)))
        .drop("datetime")
    )


def allocate_load_to_zones(
    zones: DataFrame,
    log: DataFrame,
    load: DataFrame,
    horizon: str | None = None,
    run_times: DataFrame | None = None,
) -> DataFrame:
    """Allocate the latest runs' predictions and the actual load evenly across zones, and add colour bands.

    Shares are computed once per timestamp and exploded to one row per zone only after all shuffles.
    """
    area_loads = _with_actual_load(
        deduplicate_forecasts(get_latest_run(log, horizon, run_times)), load
    )
    predicted = expr("predicted_load_mw / zone_count")
    actual = expr("load_mw / zone_count")
    shares = area_loads.join(_get_zone_counts(zones), "area_id").withColumns(
        {
            name: F.round(share, 6)
            for name, share in zip(
                ZONE_LOAD_COLUMNS, (predicted, actual, actual - predicted)
            )
        }
    )
    return shares.select(
        *MODEL_KEYS,
        "datetime",
        expr("explode(sequence(0, zone_count - 1)) AS zone_no"),
        *ZONE_LOAD_COLUMNS,
        *alias_columns(
            load_band=load_band(col("predicted_load_mw")),
            residual_band=residual_band(col("residual_mw")),
        ),
    )


def _with_actual_load(df: DataFrame, load: DataFrame) -> DataFrame:
    """Left-join ``load_mw`` on area and timestamp. Staging is filtered to those join keys before deduplication."""
    df, metrics = materialize_with_metrics(df, count=count("*"))
    return df.join(
        deduplicate_readings(
            filter_by_keys(load, df.select(*LOAD_KEYS), metrics["count"])
        ),
        list(LOAD_KEYS),
        "left",
    )


def _get_zone_counts(zones: DataFrame) -> DataFrame:
    return zones.filter("zone_no = 0").select("area_id", "zone_count")
