"""Prepare rows for the staging tables and deduplicate them on read.

Staging is first-write-wins per area and timestamp. Older tables may still contain duplicates,
so consumers read through ``deduplicate_readings`` and ``deduplicate_observations``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from gridcast.functions.clock import timestamp_lit
from gridcast.functions.metrics import is_non_constant
from gridcast.functions.weather import WEATHER_MEASURES
from gridcast.operators.picking import first_per_key
from gridcast.schemas import LOAD_KEYS, WEATHER_KEYS
from gridcast.sources.load_feed import LoadBounds, is_plausible_load
from gridcast.sources.weather_files import MEASURE_PATTERNS

_CANDIDATE_COLUMNS = (*LOAD_KEYS, "load_mw", "source", "origin_id")


def deduplicate_readings(
    load: DataFrame, *extra_columns: str, keys: Sequence[str] = ("area_id",)
) -> DataFrame:
    """Keep the first load reading written for each series and timestamp, including its ``extra_columns``."""
    readings = load.select(*keys, "datetime", "load_id", "load_mw", *extra_columns)
    return first_per_key(readings, [*keys, "datetime"], "load_id").drop("load_id")


def deduplicate_observations(weather: DataFrame) -> DataFrame:
    """Keep the first weather row written for each station and timestamp."""
    return first_per_key(
        weather.select(*WEATHER_KEYS, "weather_id", *WEATHER_MEASURES),
        WEATHER_KEYS,
        "weather_id",
    )


def compact_load(load: DataFrame) -> DataFrame:
    """Keep the first row written per area and timestamp, adding a ``copies`` count and a flag for conflicting loads."""
    return first_per_key(
        load,
        LOAD_KEYS,
        "load_id",
        copies=count("*"),
        conflicting=is_non_constant(col("load_mw")),
    )


def load_to_store(
    candidates: DataFrame, inserted_at: Column, bounds: LoadBounds | None = None
) -> DataFrame:
    """Build staging rows from valid load readings, keeping the lowest ``origin_id`` per area and timestamp."""
    valid_rows = candidates.filter(
        is_plausible_load(bounds=bounds) & isnotnull("datetime")
    )
    deduplicated = first_per_key(
        valid_rows.select(*_CANDIDATE_COLUMNS, inserted_at.alias("inserted_at")),
        LOAD_KEYS,
        "origin_id",
    )
    return deduplicated.withColumn("is_processed", lit(False))


def with_replay_outcome(
    rejected: DataFrame, inserted: DataFrame, bounds: LoadBounds
) -> DataFrame:
    """Add an ``outcome`` to each rejected feed row, based on the staging rows inserted by the replay."""
    outcome = (
        when(isnull("datetime") | isnull("load_mw"), "unreadable")
        .when(~is_plausible_load(bounds=bounds), "out_of_range")
        .when(isnull("origin_id"), "already_stored")
        .when(col("origin_id") < col("feed_id"), "repeated")
        .otherwise("inserted")
    )
    inserted_keys = inserted.select(*LOAD_KEYS, "origin_id")
    return rejected.join(inserted_keys, list(LOAD_KEYS), "left").select(
        *rejected.columns, outcome.alias("outcome")
    )


def merge_load_by_priority(
    sources: Mapping[str, DataFrame], now: datetime, bounds: LoadBounds | None = None
) -> DataFrame:
    """Merge valid load readings into one staging row per area and timestamp; sources listed first take priority."""
    source_dfs = (
        df.withColumn("source", lit(name)).select(
            *_CANDIDATE_COLUMNS, lit(priority).alias("priority")
        )
        for priority, (name, df) in enumerate(sources.items())
    )
    valid_rows = reduce(DataFrame.unionByName, source_dfs).filter(
        is_plausible_load(bounds=bounds)
    )
    deduplicated = first_per_key(valid_rows, LOAD_KEYS, "priority", "origin_id").drop(
        "priority"
    )
    return deduplicated.withColumns(
        {"inserted_at": timestamp_lit(now), "is_processed": lit(False)}
    )


def weather_to_store(records: DataFrame, inserted_at: Column) -> DataFrame:
    """Build staging rows from the first record per station and timestamp, without validating its measurements."""
    candidates = records.select(
        *WEATHER_KEYS,
        *MEASURE_PATTERNS,
        "file_id",
        "record_no",
        inserted_at.alias("inserted_at"),
    )
    deduplicated = first_per_key(candidates, WEATHER_KEYS, "file_id", "record_no").drop(
        "record_no"
    )
    return deduplicated.withColumnRenamed("file_id", "origin_id").withColumn(
        "source", lit("weather")
    )


def summarize_by_source(df: DataFrame, site_column: str) -> DataFrame:
    """Return the staging row count and time range for each source and site."""
    return df.groupBy(
        col("source").alias("source_name"), col(site_column).alias("site_id")
    ).agg(
        count("*").alias("rows_inserted"),
        F.min("datetime").alias("earliest"),
        F.max("datetime").alias("latest"),
    )
