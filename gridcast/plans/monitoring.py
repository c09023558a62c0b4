"""Monitoring checks for source freshness and input data drift."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    signum,
    when,
)

from gridcast.arguments import start_of_day
from gridcast.checkpoints import materialize
from gridcast.functions.clock import timestamp_lit, plus_hours
from gridcast.functions.weather import WEATHER_MEASURES
from gridcast.operators.columns import alias_columns
from gridcast.schemas import WATERMARK_KEYS

# Freshness thresholds: yesterday's run should have extracted the previous day, and staging may lag its watermark slightly.
STALE_AFTER_DAYS = 2
MAX_HOURS_BEHIND_WATERMARK = 2

DRIFT_MEASURES = ("load_mw", *WEATHER_MEASURES)
RECENT_PERIOD = timedelta(days=7)
# Values are sorted within log-scale buckets, with this many buckets per doubling in magnitude.
_BUCKETS_PER_OCTAVE = 32


def check_source_health(
    areas_df: DataFrame,
    watermarks_df: DataFrame,
    load_df: DataFrame,
    weather_df: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return the ``health`` of each daily extract (load reports per area, weather per station).

    ``health`` is the first matching status of ``no_watermark``, ``failed``, ``never_run``, ``stale`` and
    ``missing_data`` (the watermark is ahead of the staged data), or ``ok`` if none match.
    """

    def summarize_extracts(
        source: str, site_col: str, staging_df: DataFrame
    ) -> DataFrame:
        sites_df = (
            areas_df.filter(isnotnull(site_col))
            .groupBy(site_col)
            .agg(count("*").alias("areas_served"))
        )
        latest_df = (
            staging_df.filter(col("datetime") <= timestamp_lit(now))
            .groupBy(site_col)
            .agg(F.max("datetime").alias("latest_stored"))
        )
        joined_df = sites_df.join(latest_df, site_col, "left").withColumnRenamed(
            site_col, "site_id"
        )
        return joined_df.withColumn("source_name", lit(source))

    watermark = col("last_extracted")
    status = col("status")
    latest_stored = col("latest_stored")
    health = (
        when(watermark.isNull(), "no_watermark")
        .when(status == "ERROR", "failed")
        .when(status == "PENDING", "never_run")
        .when(
            watermark
            < timestamp_lit(
                start_of_day(now.date() - timedelta(days=STALE_AFTER_DAYS))
            ),
            "stale",
        )
        .when(
            latest_stored.isNull()
            | (plus_hours(latest_stored, MAX_HOURS_BEHIND_WATERMARK) < watermark),
            "missing_data",
        )
        .otherwise("ok")
    )
    extracts_df = summarize_extracts("report", "area_id", load_df).unionByName(
        summarize_extracts("weather", "station_id", weather_df)
    )
    return extracts_df.join(watermarks_df, list(WATERMARK_KEYS), "left").select(
        *WATERMARK_KEYS,
        "areas_served",
        status,
        watermark,
        latest_stored,
        health.alias("health"),
    )


def input_drift(
    df: DataFrame, now: datetime, recent_period: timedelta = RECENT_PERIOD
) -> DataFrame:
    """Compute drift per area and measure between the recent period ending at ``now`` and all earlier rows.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic, and ``unseen_values`` counts
    recent values outside the historical range. Both ignore nulls and are null if either period has no values.
    """
    keys = ["area_id", "measure"]
    value = col("value")
    is_recent = col("datetime") >= timestamp_lit(now - recent_period)
    as_of_df = df.filter(col("datetime") <= timestamp_lit(now))
    unpivoted_df = as_of_df.unpivot(
        ["area_id", "datetime"], list(DRIFT_MEASURES), "measure", "value"
    )
    value_counts_df = materialize(
        unpivoted_df.groupBy(*keys, value).agg(
            *alias_columns(history=count_if(~is_recent), recent=count_if(is_recent))
        )
    )
    sample_sizes_df = value_counts_df.groupBy(*keys).agg(
        expr("sum(IF(value IS NULL, 0, history)) AS history_values"),
        expr("sum(IF(value IS NULL, 0, recent)) AS recent_values"),
        expr("sum(IF(value IS NULL, recent, 0)) AS recent_nulls"),
    )
    cumulative_df = _with_cumulative_counts(
        value_counts_df.filter(value.isNotNull()), keys
    ).filter("history_all > 0 AND recent_all > 0")
    drift_df = cumulative_df.groupBy(*keys).agg(
        expr(
            "round(max(abs(history_so_far / history_all - recent_so_far / recent_all)), 9) AS distance"
        ),
        expr(
            "sum(IF(history = 0 AND history_so_far IN (0, history_all), recent, 0)) AS unseen_values"
        ),
    )
    return sample_sizes_df.join(drift_df, keys, "left")


def _with_cumulative_counts(value_counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add each period's cumulative and total counts. The per-key window only processes bucket totals."""
    periods = ("history", "recent")
    bucketed_df = value_counts_df.withColumn(
        "range", floor(signum("value") * log2(1 + F.abs("value")) * _BUCKETS_PER_OCTAVE)
    )
    bucket_window = Window.partitionBy(*keys).orderBy("range")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals_df = bucketed_df.groupBy(*keys, "range").agg(
        *(
            (F.sum(F.sum(period)).over(bucket_window) - F.sum(period)).alias(
                f"{period}_before"
            )
            for period in periods
        ),
        *(
            F.sum(F.sum(period)).over(unbounded_window).alias(f"{period}_all")
            for period in periods
        ),
    )
    value_window = Window.partitionBy(*keys, "range").orderBy("value")
    cumulative_counts = {
        f"{period}_so_far": col(f"{period}_before") + F.sum(period).over(value_window)
        for period in periods
    }
    return bucketed_df.join(bucket_totals_df, [*keys, "range"]).withColumns(
        cumulative_counts
    )
