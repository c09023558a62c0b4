"""Queries for the gold fact table, its variants and the calendar dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import fact as fact_jobs
from gridcast.jobs import reports, sequences
from gridcast.plans import calendar, fact
from gridcast.plans.land_use import LAND_SHARES
from gridcast.queries import SNAPSHOT_TIME
from gridcast.schemas import LOAD_KEYS, MODEL_KEYS
from gridcast.sources.landing import open_landing
from gridcast.storage.warehouse import Warehouse


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table: one row per reading, with weather, flag, lag and calendar columns."""
    return fact_jobs.build(Warehouse.over(spark, data_dir)).select(*fact.BUILT_COLUMNS)


def gold_build_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table for irregular series, using time-based lags and hour-aligned weather."""
    return fact_jobs.build(
        Warehouse.over(spark, data_dir), lag_mode="clock", align="hour"
    ).select(*fact.BUILT_COLUMNS)


def daily_refresh(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run both daily extracts, refresh the fact table and return change counts and watermarks per area."""
    warehouse = Warehouse.over(spark, data_dir)
    return sequences.daily_refresh(warehouse, open_landing(warehouse), now).summary


def gold_hour_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to weather on the timestamp truncated to the hour, so off-hour readings also match."""
    warehouse = Warehouse.over(spark, data_dir)
    return fact.join_hourly_weather(
        warehouse.read("stg_load"),
        warehouse.read("stg_weather"),
        warehouse.read("grid_areas"),
    )


def lags_by_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load exactly one day and one week before each reading, and flag whether row-based lags agree."""
    return fact.compare_lag_modes(Warehouse.over(spark, data_dir).read("stg_load"))


def single_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row numbers, lags and the 80/20 train/test split, treating staged load as one series across areas."""
    return fact.compute_single_series_lags(
        Warehouse.over(spark, data_dir).read("stg_load")
    )


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the hourly calendar dimension with weekdays, seasons and holidays."""
    return reports.build_calendar(Warehouse.over(spark, data_dir))


def predictions_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to the stored calendar dimension, for slicing by season or holiday."""
    warehouse = Warehouse.over(spark, data_dir)
    log = warehouse.read("model_predictions").select(
        "pred_id", *MODEL_KEYS, "datetime", "predicted_load_mw"
    )
    return calendar.with_dim_date(log, reports.build_calendar(warehouse))


def gold_apply_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the fact table's holiday flag and return its readings with the flag, holiday name, year and season."""
    warehouse = Warehouse.over(spark, data_dir)
    fact_rows = fact_jobs.apply_holidays(warehouse).selectExpr(
        *LOAD_KEYS, "load_mw", "is_holiday AS stored_flag"
    )
    return calendar.with_calendar(
        fact_rows, warehouse.read("holiday_dates")
    ).selectExpr(
        *LOAD_KEYS,
        "load_mw",
        "stored_flag AS is_holiday",
        "holiday_name",
        "year",
        "season",
    )


def gold_apply_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the fact table's commercial and industrial land shares and return its readings with both."""
    return fact_jobs.apply_land_use(Warehouse.over(spark, data_dir)).select(
        *LOAD_KEYS, "load_mw", *LAND_SHARES
    )
