"""The gold fact table: load readings enriched with weather, lags and calendar fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    unix_date,
    when,
)

from gridcast.arguments import validate_choice
from gridcast.functions.calendar import calendar_fields
from gridcast.functions.clock import (
    to_date,
    hour_start,
    is_full_hour,
    truncate_to_day,
    plus_hours,
)
from gridcast.functions.weather import WEATHER_MEASURES, observed_weather_features
from gridcast.operators.columns import alias_columns
from gridcast.operators.series import with_series_windows
from gridcast.plans.features import train_size
from gridcast.plans.staging import deduplicate_observations, deduplicate_readings
from gridcast.schemas import LOAD_KEYS

LAG_STEPS = {"lag_load_24h": 24, "lag_load_168h": 168}
LONGEST_LAG = max(LAG_STEPS.values())
LAG_MODES = ("rows", "clock")
ALIGNMENTS = ("exact", "hour")

# A rebuild overwrites the computed columns and preserves the enrichment columns, which other jobs populate.
COMPUTED_COLUMNS = (
    "load_mw",
    *WEATHER_MEASURES,
    "hdd_flag",
    "cdd_flag",
    "windchill",
    *LAG_STEPS,
    "hour",
    "day_of_week",
    "month",
)
ENRICHMENT_COLUMNS = ("is_holiday", "commercial_area_pct", "industrial_area_pct")
BUILT_COLUMNS = (*LOAD_KEYS, *COMPUTED_COLUMNS, "is_holiday")


def build_fact(
    load_df: DataFrame,
    weather_df: DataFrame,
    areas_df: DataFrame,
    lag_mode: str = "rows",
    align: str = "exact",
    shuffle_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the fact table with one row per area and timestamp in the staged load data.

    Lags are row-based, or time-based with ``lag_mode="clock"``. Weather is joined on the exact timestamp,
    or on the timestamp truncated to the hour with ``align="hour"``. ``shuffle_fn`` can shuffle the rows
    before the derived columns widen them; any columns it adds are preserved.
    """
    if validate_choice("lag_mode", lag_mode, LAG_MODES) == "rows":
        lagged_df = with_series_windows(
            deduplicate_readings(load_df), ["area_id"], _row_lags, before=LONGEST_LAG
        )
    else:
        lagged_df = with_clock_lags(deduplicate_readings(load_df))
    derived_exprs = {**derived_columns(), "is_holiday": lit(False)}
    base_df = with_weather(lagged_df, weather_df, areas_df, align).select(
        *LOAD_KEYS, "load_mw", *WEATHER_MEASURES, *LAG_STEPS
    )
    shuffled_df = shuffle_fn(base_df) if shuffle_fn else base_df
    extra_columns = (
        name for name in shuffled_df.columns if name not in base_df.columns
    )
    return shuffled_df.withColumns(derived_exprs).select(*BUILT_COLUMNS, *extra_columns)


def derived_columns() -> dict[str, Column]:
    """Return the fact columns derived from each row's own timestamp and weather."""
    return {**observed_weather_features(), **calendar_fields(col("datetime"))}


def with_weather(
    df: DataFrame, weather_df: DataFrame, areas_df: DataFrame, align: str = "exact"
) -> DataFrame:
    """Add ``weather_id`` and the weather measures for each row's station and timestamp, or nulls if unmatched.

    The join key includes both station and timestamp, so a station serving many areas does not cause skew.
    """
    timestamp = col("datetime")
    observed_at = (
        timestamp
        if validate_choice("align", align, ALIGNMENTS) == "exact"
        else hour_start(timestamp)
    )
    observations_df = deduplicate_observations(weather_df).withColumnRenamed(
        "datetime", "observed_at"
    )
    keyed_df = df.join(
        areas_df.select("area_id", "station_id"), "area_id", "left"
    ).withColumn("observed_at", observed_at)
    joined_df = keyed_df.join(observations_df, ["station_id", "observed_at"], "left")
    return joined_df.select(*df.columns, "weather_id", *WEATHER_MEASURES)


def join_hourly_weather(
    load_df: DataFrame, weather_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Join each reading to the weather at the start of its hour and record the match type."""
    timestamp = col("datetime")
    match_type = (
        when(col("weather_id").isNull(), "none")
        .when(is_full_hour(timestamp), "exact")
        .otherwise("aligned")
    )
    return with_weather(
        deduplicate_readings(load_df), weather_df, areas_df, "hour"
    ).select(
        *LOAD_KEYS,
        "load_mw",
        *alias_columns(hour_start=hour_start(timestamp), weather_match=match_type),
        *WEATHER_MEASURES,
    )


def with_clock_lags(df: DataFrame) -> DataFrame:
    """Add the load from exactly one day and one week earlier.

    Both lags are whole days, so the window can be partitioned by area and time of day. Each
    partition has at most one row per day, and no self-join is needed.
    """
    timestamp = col("datetime")
    time_of_day_window = Window.partitionBy("area_id", "_time_of_day").orderBy(
        "_day_no"
    )
    keyed_df = df.withColumns(
        {
            "_time_of_day": timestamp - truncate_to_day(timestamp),
            "_day_no": unix_date(to_date(timestamp)),
        }
    )
    lags = {
        name: F.max("load_mw").over(
            time_of_day_window.rangeBetween(-hours // 24, -hours // 24)
        )
        for name, hours in LAG_STEPS.items()
    }
    return keyed_df.select(*df.columns, *alias_columns(**lags))


def compare_lag_modes(load_df: DataFrame) -> DataFrame:
    """Return readings with time-based lags, flagging whether row-based lags refer to the same timestamps."""

    def build_match_flags(window: WindowSpec) -> dict[str, Column]:
        timestamp = col("datetime")
        return {
            f"row_lag_{steps}_agrees": lag(timestamp, steps)
            .over(window)
            .eqNullSafe(plus_hours(timestamp, -steps))
            for steps in LAG_STEPS.values()
        }

    flagged_df = with_series_windows(
        deduplicate_readings(load_df),
        ["area_id"],
        build_match_flags,
        before=LONGEST_LAG,
    )
    flag_columns = (f"row_lag_{steps}_agrees" for steps in LAG_STEPS.values())
    return with_clock_lags(flagged_df).select(
        *LOAD_KEYS, "load_mw", *LAG_STEPS, *flag_columns
    )


def compute_single_series_lags(load_df: DataFrame) -> DataFrame:
    """Compute row-based lags and the chronological train/test split, treating the whole table as one series."""
    lagged_df = with_series_windows(
        deduplicate_readings(load_df, keys=()), [], _row_lags, before=LONGEST_LAG
    )
    is_train = col("row_no") <= train_size(col("series_rows"))
    return lagged_df.select(
        "datetime", "row_no", "load_mw", *LAG_STEPS, is_train.alias("is_train")
    )


def find_changed_days(
    new_load_df: DataFrame, new_weather_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Return the (area, day) pairs that have new load or weather rows."""
    day = to_date(col("datetime")).alias("day")
    station_days_df = new_weather_df.select("station_id", day).distinct()
    weather_changes_df = station_days_df.join(areas_df, "station_id").select(
        "area_id", "day"
    )
    return new_load_df.select("area_id", day).unionByName(weather_changes_df)


def count_rows_per_day(fact_df: DataFrame) -> DataFrame:
    return fact_df.groupBy("area_id", to_date(col("datetime")).alias("day")).agg(
        count("*").alias("rows")
    )


def compute_refresh_scope(
    daily_counts_df: DataFrame, changed_days_df: DataFrame
) -> DataFrame:
    """Return the (area, day) pairs that an incremental refresh must read from staging.

    A day ``is_affected`` if it changed or its lags depend on a changed day. The other days in scope
    only provide lookback rows. Row distances use ``count_rows_per_day`` of the stored fact table;
    new rows can only increase them, so the scope is never too small.
    """
    days_df = (
        daily_counts_df.withColumn("touched", lit(False))
        .unionByName(
            changed_days_df.withColumns({"rows": lit(0), "touched": lit(True)})
        )
        .groupBy("area_id", "day")
        .agg(F.sum("rows").alias("rows"), bool_or("touched").alias("touched"))
    )
    asc_window = Window.partitionBy("area_id").orderBy("day")
    desc_window = Window.partitionBy("area_id").orderBy(desc("day"))
    end_offset = F.sum("rows").over(asc_window)
    offsets_df = days_df.withColumns(
        {"start": end_offset - col("rows"), "end": end_offset}
    )
    rows_since_change = col("start") - F.max(when(col("touched"), col("end"))).over(
        asc_window
    )
    rows_until_change = F.min(when(col("touched"), col("start"))).over(
        desc_window
    ) - col("end")
    flagged_df = offsets_df.withColumns(
        {
            "is_affected": coalesce(rows_since_change < LONGEST_LAG, lit(False)),
            "is_context": rows_until_change < LONGEST_LAG,
        }
    )
    return flagged_df.filter("is_affected OR is_context").select(
        "area_id", "day", "is_affected"
    )


def summarize_areas(
    fact_df: DataFrame, areas_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Summarize row counts, inserts, updates and watermarks per area. ``fact_df`` must have an ``action`` column."""
    counts_df = fact_df.groupBy("area_id").agg(
        *alias_columns(
            fact_rows=count("*"),
            inserted_rows=count_if(col("action") == "inserted"),
            updated_rows=count_if(col("action") == "updated"),
            rows_without_temp=count_if(col("temp_c").isNull()),
            latest_datetime=F.max("datetime"),
        )
    )
    load_watermarks_df = watermarks_df.filter("source_name = 'report'").selectExpr(
        "site_id AS area_id", "last_extracted AS load_watermark"
    )
    station_watermarks_df = watermarks_df.filter("source_name = 'weather'").selectExpr(
        "site_id AS station_id", "last_extracted AS weather_watermark"
    )
    weather_watermarks_df = areas_df.join(station_watermarks_df, "station_id").select(
        "area_id", "weather_watermark"
    )
    return counts_df.join(load_watermarks_df, "area_id", "left").join(
        weather_watermarks_df, "area_id", "left"
    )


def _row_lags(window: WindowSpec) -> dict[str, Column]:
    return {
        name: lag("load_mw", steps).over(window) for name, steps in LAG_STEPS.items()
    }
