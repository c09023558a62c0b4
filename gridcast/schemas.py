"""Table schemas and partition layouts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, when, xxhash64

from gridcast.functions.clock import to_date
from gridcast.functions.horizons import is_known_horizon

# Areas are hashed into this many slots, which a bucketed table distributes across its buckets.
AREA_SLOTS = 64


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partition layout. If ``columns`` is unset, the schema comes from the data written."""

    columns: str | None = None
    keys: tuple[str, ...] = ()
    """Natural key, used as the merge key and the file sort order. It determines a row's partition."""
    time_column: str | None = None
    """Partitions the table by month or by day."""
    category: Callable[[], Column] | None = None
    """Partitions the table by a low-cardinality string expression."""
    bucketed: bool = False
    """Partitions the table by a hash of ``area_id``, so that updating one area avoids rewriting most others."""
    id_column: str | None = None
    """Surrogate key that increases with every append."""

    @property
    def is_partitioned(self) -> bool:
        return bool(self.time_column or self.category or self.bucketed)

    def label_parts(self) -> list[Column]:
        """Return a row's date, area slot and category, with an empty string for any not used in partitioning."""
        return [
            (
                to_date(col(self.time_column)).cast("string")
                if self.time_column
                else lit("")
            ),
            (
                pmod(xxhash64("area_id"), lit(AREA_SLOTS)).cast("string")
                if self.bucketed
                else lit("")
            ),
            self.category() if self.category else lit(""),
        ]

    def label(self) -> Column:
        """Return a row's partition lookup label, also valid for tables partitioned by a subset of its parts."""
        return concat_ws(
            "_", *(coalesce(part, lit("none")) for part in self.label_parts())
        )


def _horizon_partition() -> Column:
    return when(is_known_horizon(), col("forecast_horizon")).otherwise("other")


def _model_partition() -> Column:
    return concat_ws("-", "model_name", "forecast_horizon")


# The table versions in which a row was inserted and last updated; maintained by upserts.
VERSION_COLUMNS = "created_in int, updated_in int"

MODEL_COLUMNS = """area_id bigint, forecast_horizon string, model_name string, model_algorithm string,
    model_version string, use_weather boolean, use_rolling boolean, inputs array<string>,
    input_means array<double>, input_sds array<double>, intercept double, coefficients array<double>,
    trees int, max_depth int, ensemble binary, size_bytes bigint, run_rmse double, run_si_pct double,
    saved_at timestamp_ntz"""

LOAD_KEYS = ("area_id", "datetime")
WEATHER_KEYS = ("station_id", "datetime")
WATERMARK_KEYS = ("source_name", "site_id")
MODEL_KEYS = ("area_id", "forecast_horizon")
RUN_KEYS = (*MODEL_KEYS, "model_run_at")
FORECAST_KEYS = (*RUN_KEYS, "datetime")

TABLES = {
    "grid_areas": TableSpec(
        "area_id bigint, area_name string, station_id bigint, time_zone string"
    ),
    "holiday_dates": TableSpec("holiday_date date, holiday_name string"),
    "geo_land_use": TableSpec(
        """zone_id bigint, area_id bigint, zone_code string, zone_category string, population int,
        commercial_pct double, industrial_pct double, area_sq_km double, lat double, lon double"""
    ),
    "load_files": TableSpec(
        "file_id bigint, area_id bigint, source string, file_name string, fetched_at timestamp_ntz, content string"
    ),
    "report_pages": TableSpec(
        "report_id bigint, area_id bigint, fetched_at timestamp_ntz, html string"
    ),
    "parsed_reports": TableSpec(
        "report_id bigint, area_id bigint, datetime timestamp_ntz, load_mw double, time_from_page boolean",
        keys=("datetime", "report_id"),
    ),
    "weather_files": TableSpec(
        "file_id bigint, station_id bigint, file_month date, fetched_at timestamp_ntz, content binary"
    ),
    "zone_files": TableSpec("area_id bigint, geojson string"),
    "load_feed": TableSpec(
        "feed_id bigint, area_id bigint, source string, time_text string, load_text string, received_at timestamp_ntz"
    ),
    # In both staging tables, origin_id identifies the source file, page or feed row.
    "stg_load": TableSpec(
        """load_id bigint, area_id bigint, datetime timestamp_ntz, load_mw double, source string,
        inserted_at timestamp_ntz, is_processed boolean, origin_id bigint""",
        keys=LOAD_KEYS,
        time_column="datetime",
        id_column="load_id",
    ),
    "stg_weather": TableSpec(
        """weather_id bigint, station_id bigint, datetime timestamp_ntz, temp_c double, windspeed_kmh double,
        precip_mm double, humidity_pct double, source string, inserted_at timestamp_ntz, origin_id bigint""",
        keys=WEATHER_KEYS,
        time_column="datetime",
        id_column="weather_id",
    ),
    "etl_watermark": TableSpec(
        f"""source_name string, site_id bigint, last_extracted timestamp_ntz, rows_inserted int, status string,
        updated_at timestamp_ntz, {VERSION_COLUMNS}""",
        keys=WATERMARK_KEYS,
    ),
    "fact_energy_weather": TableSpec(
        f"""area_id bigint, datetime timestamp_ntz, load_mw double, temp_c double, windspeed_kmh double,
        precip_mm double, hdd_flag boolean, cdd_flag boolean, windchill double, lag_load_24h double,
        lag_load_168h double, hour int, day_of_week int, month int, is_holiday boolean,
        commercial_area_pct double, industrial_area_pct double, {VERSION_COLUMNS}""",
        keys=LOAD_KEYS,
        time_column="datetime",
        bucketed=True,
    ),
    "fact_days": TableSpec(
        "area_id bigint, day date, rows bigint", keys=("area_id", "day"), bucketed=True
    ),
    "dim_date": TableSpec(
        """datetime timestamp_ntz, hour int, day_of_week int, month int, year int, season string,
        is_holiday boolean, holiday_name string""",
        keys=("datetime",),
    ),
    "model_predictions": TableSpec(
        """pred_id bigint, area_id bigint, datetime timestamp_ntz, predicted_load_mw double, run_rmse double,
        run_si_pct double, forecast_horizon string, model_version string, model_run_at timestamp_ntz,
        is_backtest boolean, model_algorithm string, use_weather boolean, use_rolling boolean,
        residual_mw double, target_residual_mw double""",
        keys=FORECAST_KEYS,
        time_column="datetime",
        category=_horizon_partition,
        id_column="pred_id",
    ),
    "latest_runs": TableSpec(
        "area_id bigint, forecast_horizon string, model_run_at timestamp_ntz",
        keys=MODEL_KEYS,
    ),
    "models": TableSpec(
        f"{MODEL_COLUMNS}, {VERSION_COLUMNS}",
        keys=(*MODEL_KEYS, "model_name"),
        category=_model_partition,
    ),
    "model_versions": TableSpec(
        MODEL_COLUMNS, keys=(*MODEL_KEYS, "model_version"), category=_horizon_partition
    ),
    "model_registry": TableSpec(
        f"""area_id bigint, forecast_horizon string, active_version string, previous_version string,
        changed_at timestamp_ntz, {VERSION_COLUMNS}""",
        keys=MODEL_KEYS,
    ),
    "model_releases": TableSpec(
        """release_id bigint, area_id bigint, forecast_horizon string, action string, from_version string,
        to_version string, changed_at timestamp_ntz""",
        keys=MODEL_KEYS,
        id_column="release_id",
    ),
    "weather_ingest_ledger": TableSpec(
        """file_id bigint, station_id bigint, record_count bigint, outside_month bigint, inserted_rows bigint,
        skipped_rows bigint, latest_inserted timestamp_ntz"""
    ),
    "accepted_feed": TableSpec(
        "area_id bigint, datetime timestamp_ntz, feed_id bigint, load_mw double",
        keys=(*LOAD_KEYS, "feed_id"),
        time_column="datetime",
        bucketed=True,
    ),
    "hourly_load": TableSpec(
        """area_id bigint, hour_start timestamp_ntz, reading_count bigint, avg_load_mw double, min_load_mw double,
        max_load_mw double, last_load_mw double""",
        keys=("area_id", "hour_start"),
        time_column="hour_start",
        bucketed=True,
    ),
    "latest_actuals": TableSpec(
        f"""area_id bigint, datetime timestamp_ntz, load_id bigint, load_mw double, source string,
        rows_seen bigint, {VERSION_COLUMNS}""",
        keys=("area_id",),
    ),
    "forecasts_and_actuals": TableSpec(
        """area_id bigint, target_datetime timestamp_ntz, datetime timestamp_ntz, load_id bigint, load_mw double,
        pred_id bigint, forecast_horizon string, model_run_at timestamp_ntz, predicted_load_mw double""",
        keys=("area_id", "target_datetime"),
        time_column="target_datetime",
        bucketed=True,
    ),
    "daily_forecast_errors": TableSpec(
        """area_id bigint, forecast_horizon string, target_date date, pair_count bigint, rmse double, mae double,
        si_pct double""",
        keys=(*MODEL_KEYS, "target_date"),
        time_column="target_date",
        bucketed=True,
    ),
}
