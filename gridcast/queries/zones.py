"""Load allocation queries for map zones and land-use zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import reports
from gridcast.jobs.prediction_log import get_latest_runs
from gridcast.plans import land_use, zone_maps
from gridcast.queries import SNAPSHOT_TIME
from gridcast.sources.landing import open_landing
from gridcast.sources.zone_files import extract_zones
from gridcast.storage.warehouse import Warehouse


def predicted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total predicted load to allocate to map zones and the prediction count for each timestamp."""
    return zone_maps.sum_predictions(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )


def zone_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each area's map as GeoJSON with its latest next-day loads and return one row per zone."""
    warehouse = Warehouse.over(spark, data_dir)
    return reports.export_zone_maps(
        warehouse, open_landing(warehouse), warehouse.path("zone_maps")
    )


def zone_latest_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each map zone with its area's latest prediction and latest actual, as unallocated area totals."""
    warehouse = Warehouse.over(spark, data_dir)
    zones_df = extract_zones(open_landing(warehouse).zone_files())
    return zone_maps.build_latest_snapshot(
        zones_df, warehouse.read("model_predictions"), warehouse.read("stg_load"), now
    )


def zone_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest runs' predictions and the actual load evenly across map zones, with colour bands."""
    warehouse = Warehouse.over(spark, data_dir)
    zones_df = extract_zones(open_landing(warehouse).zone_files())
    predictions_df = warehouse.read("model_predictions")
    return zone_maps.allocate_load_to_zones(
        zones_df,
        predictions_df,
        warehouse.read("stg_load"),
        run_times=get_latest_runs(warehouse),
    )


def zone_mapping_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mapping from each land-use zone to the map zone that contains its point."""
    warehouse = Warehouse.over(spark, data_dir)
    return reports.build_zone_mapping(warehouse, open_landing(warehouse))


def zone_weighted_load(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build and store the population-weighted hourly load of each land-use zone."""
    return reports.load_by_zone(Warehouse.over(spark, data_dir), now)


def energy_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate energy and peak load per area, month and land-use category."""
    warehouse = Warehouse.over(spark, data_dir)
    return land_use.energy_by_category(
        warehouse.read("stg_load"), warehouse.read("geo_land_use")
    )
