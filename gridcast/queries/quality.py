"""Coverage and data quality queries for the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.arguments import HISTORY_START, history_range, start_of_day
from gridcast.jobs import reports
from gridcast.plans import accuracy, coverage, quality
from gridcast.queries import SNAPSHOT_TIME
from gridcast.sources.landing import open_landing
from gridcast.sources.load_files import intertie_flows
from gridcast.storage.warehouse import Warehouse


def coverage_report(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the coverage report and return each area's historical coverage percentage and gap statistics."""
    return reports.coverage_report(Warehouse.over(spark, data_dir), *history_range(now))


def load_gaps(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all gaps longer than two hours between an area's consecutive readings."""
    return coverage.gaps(
        Warehouse.over(spark, data_dir).read("stg_load"), *history_range(now)
    )


def missing_hours(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the hourly timestamps missing between each area's first reading and ``now``."""
    return coverage.missing_hours(
        Warehouse.over(spark, data_dir).read("stg_load"),
        start_of_day(HISTORY_START),
        now,
    )


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load row count and time range per area and source."""
    return coverage.source_breakdown(Warehouse.over(spark, data_dir).read("stg_load"))


def monthly_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct timestamp count and load statistics per area and month."""
    return coverage.monthly_load(Warehouse.over(spark, data_dir).read("stg_load"))


def monthly_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct timestamp count and temperature statistics per station and month."""
    return coverage.monthly_weather(Warehouse.over(spark, data_dir).read("stg_weather"))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of areas and area-hours with readings by source and month, by month and overall."""
    return reports.coverage_estimates(Warehouse.over(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and time ranges for both staging tables and the prediction log."""
    return quality.compute_table_counts(Warehouse.over(spark, data_dir).read)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the staging tables and the prediction log."""
    return quality.find_duplicate_keys(Warehouse.over(spark, data_dir).read)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the values outside their documented ranges and return violation counts per rule."""
    return reports.check_value_ranges(Warehouse.over(spark, data_dir))


def intertie_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's stored load with its intertie flow and count the flows stored as load."""
    warehouse = Warehouse.over(spark, data_dir)
    flows_df = intertie_flows(open_landing(warehouse).load_files())
    return accuracy.cross_check_intertie(flows_df, warehouse.read("stg_load"))


def source_health_alerts(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write alerts for daily extracts that failed, are stale or are missing data, and return every extract's health."""
    return reports.check_sources(Warehouse.over(spark, data_dir), now)


def input_drift_report(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write a drift report comparing each area's last week of load and weather with its training data."""
    return reports.input_drift(Warehouse.over(spark, data_dir), now)
