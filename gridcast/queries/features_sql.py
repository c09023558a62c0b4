"""DuckDB reference queries for ``features``."""

from gridcast.queries.fact_sql import CALENDAR_FIELDS, GOLD_FACT
from gridcast.queries.shared_sql import HORIZONS, NOW, READINGS, SEASON

_IS_RECENT = f"datetime >= {NOW} - INTERVAL 2 YEAR"
_ENCODINGS = "hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos"

NUMBERED_READINGS = f"""(
    SELECT area_id, datetime, load_mw, row_number() OVER (PARTITION BY area_id ORDER BY datetime) AS place,
        count(*) OVER (PARTITION BY area_id) AS readings
    FROM {READINGS} WHERE {_IS_RECENT})"""

LABELLED_ROWS = f"""(
    WITH numbered AS {NUMBERED_READINGS},
    aimed AS MATERIALIZED (
        SELECT *, place + steps AS target_place, place - steps AS lag_place
        FROM numbered, {HORIZONS} WHERE readings >= 1000)
    SELECT r.area_id, forecast_horizon, r.datetime, r.load_mw, earlier.load_mw AS lag_horizon,
        later.load_mw AS target_load, later.datetime AS target_datetime, target_place,
        r.place <= floor(0.8 * (r.readings - steps)) AS is_train
    FROM aimed r
    JOIN numbered later ON later.area_id = r.area_id AND later.place = target_place
    LEFT JOIN numbered earlier ON earlier.area_id = r.area_id AND earlier.place = lag_place)"""

CALENDAR_FEATURES = f"""
    SELECT area_id, datetime, {CALENDAR_FIELDS},
        round(sin(2 * pi() * hour / 24), 9) AS hour_sin, round(cos(2 * pi() * hour / 24), 9) AS hour_cos,
        round(sin(2 * pi() * day_of_week / 7), 9) AS dow_sin, round(cos(2 * pi() * day_of_week / 7), 9) AS dow_cos,
        round(sin(2 * pi() * month / 12), 9) AS month_sin, round(cos(2 * pi() * month / 12), 9) AS month_cos,
        CAST(day_of_week IN (0, 6) AS INT) AS is_weekend, CAST(hour IN (7, 8, 9, 17, 18, 19) AS INT) AS is_peak_hour,
        {SEASON} AS season
    FROM {READINGS} WHERE {_IS_RECENT}"""

WEATHER_FEATURES = f"""
    WITH filled AS (
        SELECT area_id, datetime, coalesce(temp_c, 10) AS temp_c, coalesce(windspeed_kmh, 15) AS windspeed_kmh,
            coalesce(precip_mm, 0) AS precip_mm, hdd_flag IS TRUE AS hdd_flag, cdd_flag IS TRUE AS cdd_flag
        FROM ({GOLD_FACT}) WHERE {_IS_RECENT})
    SELECT *, temp_c * temp_c AS temp_squared, temp_c * windspeed_kmh AS windchill,
        round(avg(temp_c) OVER recent, 6) AS temp_rolling_24h,
        round(avg(windspeed_kmh) OVER recent, 6) AS wind_rolling_24h
    FROM filled WINDOW recent AS (PARTITION BY area_id ORDER BY datetime ROWS 23 PRECEDING)"""

SUPERVISED_FRAME = f"""
    SELECT * EXCLUDE (target_place), CASE WHEN is_train
        THEN CAST(ntile(3) OVER (PARTITION BY area_id, forecast_horizon, is_train ORDER BY datetime) AS INT) END AS fold
    FROM {LABELLED_ROWS}"""

FEATURE_MATRIX = f"""
    SELECT area_id, forecast_horizon, datetime, is_train, target_load, {_ENCODINGS},
        CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(is_peak_hour AS DOUBLE) AS is_peak_hour,
        CAST(0 AS DOUBLE) AS is_holiday, coalesce(lag_horizon, 0) AS lag_horizon, temp_c, windspeed_kmh, precip_mm,
        CAST(hdd_flag AS DOUBLE) AS hdd_flag, CAST(cdd_flag AS DOUBLE) AS cdd_flag, windchill, temp_squared,
        temp_rolling_24h, wind_rolling_24h
    FROM {LABELLED_ROWS} JOIN ({CALENDAR_FEATURES}) USING (area_id, datetime)
    JOIN ({WEATHER_FEATURES}) USING (area_id, datetime)"""

PREDICTOR_STATISTICS = f"""
    WITH wide AS (
        SELECT area_id, forecast_horizon, is_train, lag_horizon, g.hour, g.day_of_week, g.month,
            CAST(is_holiday AS INT) AS is_holiday, CAST(hdd_flag AS INT) AS hdd_flag, CAST(cdd_flag AS INT) AS cdd_flag,
            windchill, lag_load_24h, lag_load_168h, coalesce(g.temp_c, 10) AS temp_c,
            coalesce(windspeed_kmh, 15) AS windspeed_kmh, coalesce(precip_mm, 0) AS precip_mm,
            g.temp_c * g.temp_c AS temp_squared, 0 AS commercial_area_pct, 0 AS industrial_area_pct,
            {_ENCODINGS}, is_weekend, is_peak_hour,
            CAST(season = 'Winter' AS INT) AS season_winter, CAST(season = 'Spring' AS INT) AS season_spring,
            CAST(season = 'Summer' AS INT) AS season_summer, CAST(season = 'Fall' AS INT) AS season_fall
        FROM {LABELLED_ROWS} JOIN ({GOLD_FACT}) g USING (area_id, datetime)
        JOIN ({CALENDAR_FEATURES}) USING (area_id, datetime)),
    described AS (
        SELECT area_id, forecast_horizon, predictor, count(amount) FILTER (is_train) AS train_values,
            count(DISTINCT amount) FILTER (is_train) > 1 AS kept, favg(amount) FILTER (is_train) AS mean,
            stddev_samp(amount) FILTER (is_train) AS deviation, favg(amount) FILTER (NOT is_train) AS test_mean
        FROM wide UNPIVOT INCLUDE NULLS
            (amount FOR predictor IN (COLUMNS(* EXCLUDE (area_id, forecast_horizon, is_train))))
        GROUP BY ALL)
    SELECT area_id, forecast_horizon, predictor, train_values, kept,
        CASE WHEN kept THEN round(mean, 9) END AS train_mean, CASE WHEN kept THEN round(deviation, 9) END AS train_sd,
        CASE WHEN kept THEN round((test_mean - mean) / deviation, 9) END AS test_mean_z
    FROM described"""

TRAINING_READINESS = f"""
    WITH numbered AS {NUMBERED_READINGS},
    histories AS (
        SELECT area_id, count(datetime) AS readings, min(datetime) AS earliest, max(datetime) AS latest
        FROM grid_areas LEFT JOIN numbered USING (area_id) GROUP BY area_id),
    sized AS (
        SELECT area_id, forecast_horizon, readings, earliest, latest, readings >= 1000 AS is_ready,
            greatest(readings - steps, 0) AS labelled_rows, CAST(floor(0.8 * labelled_rows) AS BIGINT) AS train_rows,
            labelled_rows - train_rows AS test_rows
        FROM histories, {HORIZONS})
    SELECT s.*, CASE WHEN test_rows > 0 THEN n.datetime END AS first_test_datetime
    FROM sized s LEFT JOIN numbered n ON n.area_id = s.area_id AND n.place = s.train_rows + 1"""
