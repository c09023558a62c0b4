"""Queries that parse landing files into typed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.arguments import history_range
from gridcast.jobs import intake, reports
from gridcast.queries import SNAPSHOT_TIME
from gridcast.sources import load_files
from gridcast.sources.landing import open_landing
from gridcast.storage.warehouse import Warehouse


def read_export_files(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read hourly load exports with varying headers into a common schema, in each area's local time."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    return intake.read_exports(
        warehouse,
        landing.load_files(),
        now,
        *history_range(now),
        landing.stray_files("export"),
    )


def parse_report_pages(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Extract the net load and its timestamp from each HTML status report that contains them."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    return intake.read_reports(
        warehouse, landing.report_pages(), now, landing.stray_files("report")
    )


def read_intertie_files(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read hourly intertie flows from the neighbouring grid's monthly archives."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    return intake.read_interties(
        warehouse, landing.load_files(), now, landing.stray_files("intertie")
    )


def read_weather_files(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read timestamped records from the monthly station files into a common schema with four measurements."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    records = intake.read_weather(
        warehouse, landing.weather_files(), now, landing.stray_files("weather")
    )
    return records.drop("in_file_month", "fetched_at")


def read_zone_files(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read each area's GeoJSON map into one row per zone, with its properties and polygon."""
    warehouse = Warehouse.over(spark, data_dir)
    landing = open_landing(warehouse)
    return intake.read_zones(
        warehouse, landing.zone_files(), now, landing.stray_files("zones")
    ).drop("zone_count")


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recognized columns and usable records of each landed load file, or the reason it is skipped."""
    warehouse = Warehouse.over(spark, data_dir)
    return reports.header_audit(warehouse, open_landing(warehouse))


def clock_change_collisions(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the export readings dropped when daylight saving time ends and two instants share a local timestamp."""
    warehouse = Warehouse.over(spark, data_dir)
    files = open_landing(warehouse).load_files()
    return load_files.clock_change_collisions(
        files, warehouse.read("grid_areas"), *history_range(now)
    )
