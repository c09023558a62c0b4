"""DuckDB reference queries for ``fact``."""

from gridcast.queries.ingestion_sql import EXTRACTED_LOAD, EXTRACTED_WEATHER
from gridcast.queries.shared_sql import (
    HOLIDAYS,
    OBSERVATIONS,
    READINGS,
    SEASON,
    first_per_key_sql,
)

_WEATHER_TERMS = """temp_c, windspeed_kmh, precip_mm, temp_c < 18 AS hdd_flag, temp_c > 22 AS cdd_flag,
    temp_c * coalesce(windspeed_kmh, 1) AS windchill"""
CALENDAR_FIELDS = """CAST(hour(datetime) AS INT) AS hour, CAST(dayofweek(datetime) AS INT) AS day_of_week,
    CAST(month(datetime) AS INT) AS month"""


def build_fact_sql(load: str, weather: str) -> str:
    """Return SQL that builds the fact table from load and weather staging tables or subqueries."""
    return f"""
        SELECT area_id, datetime, load_mw, {_WEATHER_TERMS},
            lag(load_mw, 24) OVER series AS lag_load_24h, lag(load_mw, 168) OVER series AS lag_load_168h,
            {CALENDAR_FIELDS}, false AS is_holiday
        FROM {first_per_key_sql(load, "area_id, datetime", "load_id")} LEFT JOIN grid_areas USING (area_id)
        LEFT JOIN {first_per_key_sql(weather, "station_id, datetime", "weather_id")} USING (station_id, datetime)
        WINDOW series AS (PARTITION BY area_id ORDER BY datetime)"""


GOLD_FACT = build_fact_sql("stg_load", "stg_weather")

DAILY_REFRESH_SUMMARY = f"""
    WITH new_load AS ({EXTRACTED_LOAD}), new_weather AS ({EXTRACTED_WEATHER}),
    all_load AS (FROM stg_load UNION ALL BY NAME FROM new_load),
    all_weather AS (FROM stg_weather UNION ALL BY NAME FROM new_weather),
    old_fact AS ({GOLD_FACT}), new_fact AS ({build_fact_sql("all_load", "all_weather")}),
    counted AS (
        SELECT n.area_id, count(*) AS fact_rows, count(*) FILTER (o.area_id IS NULL) AS inserted_rows,
            count(*) FILTER (o.area_id IS NOT NULL AND n IS DISTINCT FROM o) AS updated_rows,
            count(*) FILTER (n.temp_c IS NULL) AS rows_without_temp, max(n.datetime) AS latest_datetime
        FROM new_fact n LEFT JOIN old_fact o ON o.area_id = n.area_id AND o.datetime = n.datetime GROUP BY ALL)
    SELECT c.*,
        coalesce((SELECT max(new_watermark) FROM new_load l WHERE l.area_id = c.area_id),
            (SELECT last_extracted FROM etl_watermark WHERE source_name = 'report' AND site_id = c.area_id))
            AS load_watermark,
        coalesce((SELECT max(new_watermark) FROM new_weather w WHERE w.station_id = a.station_id),
            (SELECT last_extracted FROM etl_watermark WHERE source_name = 'weather' AND site_id = a.station_id))
            AS weather_watermark
    FROM counted c LEFT JOIN grid_areas a USING (area_id)"""

HOUR_ALIGNED_WEATHER = f"""
    SELECT area_id, r.datetime, load_mw, date_trunc('hour', r.datetime) AS hour_start,
        CASE WHEN weather_id IS NULL THEN 'none' WHEN w.datetime = r.datetime THEN 'exact' ELSE 'aligned' END
            AS weather_match,
        temp_c, windspeed_kmh, precip_mm
    FROM {READINGS} r LEFT JOIN grid_areas a USING (area_id)
    LEFT JOIN {OBSERVATIONS} w ON w.station_id = a.station_id AND w.datetime = date_trunc('hour', r.datetime)"""

CLOCK_LAGS = f"""
    WITH readings AS {READINGS}
    SELECT r.area_id, r.datetime, r.load_mw, d.load_mw AS lag_load_24h, w.load_mw AS lag_load_168h,
        coalesce(lag(r.datetime, 24) OVER series = d.datetime, false) AS row_lag_24_agrees,
        coalesce(lag(r.datetime, 168) OVER series = w.datetime, false) AS row_lag_168_agrees
    FROM readings r
    LEFT JOIN readings d ON d.area_id = r.area_id AND d.datetime = r.datetime - INTERVAL 24 HOUR
    LEFT JOIN readings w ON w.area_id = r.area_id AND w.datetime = r.datetime - INTERVAL 168 HOUR
    WINDOW series AS (PARTITION BY r.area_id ORDER BY r.datetime)"""

GOLD_FACT_BY_CLOCK = f"""
    SELECT area_id, datetime, load_mw, {_WEATHER_TERMS}, lag_load_24h, lag_load_168h, {CALENDAR_FIELDS},
        false AS is_holiday
    FROM ({HOUR_ALIGNED_WEATHER}) JOIN ({CLOCK_LAGS}) USING (area_id, datetime, load_mw)"""

SINGLE_SERIES_LAGS = f"""
    SELECT datetime, row_number() OVER series AS row_no, load_mw,
        lag(load_mw, 24) OVER series AS lag_load_24h, lag(load_mw, 168) OVER series AS lag_load_168h,
        row_number() OVER series <= floor(0.8 * count(*) OVER ()) AS is_train
    FROM {first_per_key_sql("stg_load", "datetime", "load_id")} WINDOW series AS (ORDER BY datetime)"""

HOURLY_CALENDAR = f"""
    SELECT datetime, {CALENDAR_FIELDS}, CAST(year(datetime) AS INT) AS year, {SEASON} AS season,
        holiday_date IS NOT NULL AS is_holiday, holiday_name
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 HOUR) hours(datetime)
    LEFT JOIN {HOLIDAYS} ON holiday_date = CAST(datetime AS DATE)"""

PREDICTIONS_WITH_CALENDAR = f"""
    SELECT pred_id, area_id, forecast_horizon, p.datetime, predicted_load_mw, c.* EXCLUDE (datetime)
    FROM model_predictions p LEFT JOIN ({HOURLY_CALENDAR}) c ON c.datetime = date_trunc('hour', p.datetime)"""

READINGS_WITH_HOLIDAYS = f"""
    SELECT area_id, datetime, load_mw, holiday_date IS NOT NULL AS is_holiday, holiday_name,
        CAST(year(datetime) AS INT) AS year, {SEASON} AS season
    FROM {READINGS} LEFT JOIN {HOLIDAYS} ON holiday_date = CAST(datetime AS DATE)"""

READINGS_WITH_LAND_SHARES = f"""
    SELECT area_id, datetime, load_mw, commercial_area_pct, industrial_area_pct
    FROM {READINGS} LEFT JOIN (
        SELECT area_id,
            sum(commercial_pct * population) FILTER (commercial_pct BETWEEN 0 AND 1)
                / sum(population) FILTER (commercial_pct BETWEEN 0 AND 1) AS commercial_area_pct,
            sum(industrial_pct * population) FILTER (industrial_pct BETWEEN 0 AND 1)
                / sum(population) FILTER (industrial_pct BETWEEN 0 AND 1) AS industrial_area_pct
        FROM geo_land_use WHERE population > 0 GROUP BY ALL) USING (area_id)"""
