"""Serving queries for actual load: time ranges, latest readings and summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, first, lit

from gridcast.arguments import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    MAX_SUMMARY_DAYS,
    validate_count,
    wall_clock,
)
from gridcast.functions.clock import timestamp_lit, in_time_range
from gridcast.functions.metrics import for_display
from gridcast.operators.columns import alias_columns
from gridcast.operators.picking import (
    last_per_key,
    descending_id,
    top_n_per_group,
    prefilter_top_n,
)
from gridcast.plans.staging import deduplicate_readings
from gridcast.schemas import LOAD_KEYS

DEFAULT_RANGE = timedelta(days=7)
SUMMARY_DAYS = 30
EXPLORER_ROWS = 50
HISTORY_TAIL = timedelta(hours=24)
HISTORY_TAIL_ROWS = 100


def get_actuals_in_range(
    load_df: DataFrame,
    now: datetime,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest readings per area in an inclusive time range (default: the last seven days)."""
    end = wall_clock(end or now)
    start = wall_clock(start or end - DEFAULT_RANGE)
    return get_latest_readings(
        load_df.filter(in_time_range(col("datetime"), start, end)), limit
    )


def get_latest_readings(load_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` readings per area, with ``position`` 1 for the most recent."""
    limit = validate_count("limit", limit, MAX_LIMIT)
    candidates_df = prefilter_top_n(load_df, ["area_id"], desc("datetime"), limit)
    latest_df = top_n_per_group(
        deduplicate_readings(candidates_df, "source"),
        ["area_id"],
        [desc("datetime")],
        limit,
    )
    return latest_df.select(*LOAD_KEYS, "position", "load_mw", "source")


def get_latest_actual(load_df: DataFrame) -> DataFrame:
    """Return the latest reading and row count (``rows_seen``) per area. Supports streaming DataFrames."""
    readings_df = load_df.select(*LOAD_KEYS, "load_id", "load_mw", "source")
    return last_per_key(
        readings_df,
        ["area_id"],
        "datetime",
        descending_id("load_id"),
        rows_seen=count("*"),
    )


def get_history_tail(load_df: DataFrame, now: datetime) -> DataFrame:
    """Return the snapshot sent to a newly connected client: the first 100 readings per area since 24 hours ago."""
    recent_df = load_df.filter(
        col("datetime") >= timestamp_lit(now - HISTORY_TAIL)
    ).withColumn("first_id", col("load_id"))
    earliest_df = top_n_per_group(
        deduplicate_readings(recent_df, "first_id"),
        ["area_id"],
        ["datetime"],
        HISTORY_TAIL_ROWS,
    )
    return earliest_df.selectExpr(
        *LOAD_KEYS, "position", "first_id AS load_id", "load_mw"
    )


def summarize_load(
    load_df: DataFrame, now: datetime, days: int = SUMMARY_DAYS
) -> DataFrame:
    """Return the count, min, max and mean of each area's readings since ``days`` ago, rounded for display."""
    start = now - timedelta(days=validate_count("days", days, MAX_SUMMARY_DAYS))
    return _aggregate_load_since(load_df, start).select(
        "area_id",
        *alias_columns(
            period_days=lit(days),
            start_date=timestamp_lit(start),
            reading_count=col("count"),
        ),
        *(
            for_display(col(stat)).alias(f"{stat}_load_mw")
            for stat in ("min", "max", "avg")
        ),
    )


def build_data_explorer(load_df: DataFrame, now: datetime) -> DataFrame:
    """Return the 50 latest readings per area, with the area's latest actual and 30-day statistics."""
    latest_first_window = Window.partitionBy("area_id").orderBy(desc("datetime"))
    latest_df = get_latest_readings(load_df, EXPLORER_ROWS).withColumns(
        {
            f"latest_{name}": first(name).over(latest_first_window)
            for name in ("datetime", "load_mw")
        }
    )
    stats_df = _aggregate_load_since(load_df, now - timedelta(days=SUMMARY_DAYS))
    stats_30d_df = stats_df.select(
        "area_id",
        *(col(name).alias(f"{name}_30d") for name in ("count", "avg", "min", "max")),
    )
    return latest_df.join(stats_30d_df, "area_id", "left").fillna({"count_30d": 0})


def _aggregate_load_since(load_df: DataFrame, start: datetime) -> DataFrame:
    return (
        deduplicate_readings(load_df.filter(col("datetime") >= timestamp_lit(start)))
        .groupBy("area_id")
        .agg(
            *alias_columns(
                count=count("*"),
                min=F.min("load_mw"),
                max=F.max("load_mw"),
                avg=avg("load_mw"),
            )
        )
    )
