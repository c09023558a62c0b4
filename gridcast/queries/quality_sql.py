"""DuckDB SQL equivalents of the ``quality`` queries."""

from gridcast.queries.fact_sql import GOLD_FACT
from gridcast.queries.files_sql import INTERTIE_FLOWS
from gridcast.queries.shared_sql import IN_HISTORY, NOW, READINGS, round_half_up_sql

_READING_INTERVALS = f"""(
    SELECT area_id, lag(datetime) OVER (PARTITION BY area_id ORDER BY datetime) AS previous, datetime,
        (epoch_us(datetime) - epoch_us(previous)) / 3.6e9 AS step_hours
    FROM (SELECT DISTINCT area_id, datetime FROM stg_load WHERE {IN_HISTORY}))"""

COVERAGE = f"""
    SELECT area_id, date_diff('hour', DATE '2023-01-01', CAST({NOW} AS DATE)) + 23 AS total_hours,
        count(datetime) AS covered, 100 * covered / total_hours AS coverage_pct,
        count(*) FILTER (step_hours > 2) AS gap_count, max(step_hours) FILTER (step_hours > 2) AS longest_gap_hours,
        min(datetime) AS earliest, max(datetime) AS latest
    FROM grid_areas LEFT JOIN {_READING_INTERVALS} USING (area_id) GROUP BY area_id"""

LOAD_GAPS = f"""
    SELECT area_id, previous AS gap_start, datetime AS gap_end, step_hours AS gap_hours,
        row_number() OVER (PARTITION BY area_id ORDER BY datetime) AS gap_no
    FROM {_READING_INTERVALS} WHERE step_hours > 2"""

MISSING_HOURS = f"""
    WITH firsts AS (
        SELECT area_id, greatest(min(datetime), TIMESTAMP '2023-01-01') AS since FROM stg_load GROUP BY ALL),
    expected AS (
        SELECT *, unnest(generate_series(date_trunc('hour', since), {NOW}, INTERVAL 1 HOUR)) AS datetime FROM firsts)
    SELECT area_id, datetime AS missing_hour, row_number() OVER (PARTITION BY area_id ORDER BY datetime) AS position
    FROM expected ANTI JOIN stg_load USING (area_id, datetime) WHERE datetime >= since"""

SOURCE_BREAKDOWN = """
    SELECT area_id,
        CAST(row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, source NULLS LAST) AS INT) AS position,
        source, count(*) AS row_count, min(datetime) AS earliest, max(datetime) AS latest
    FROM stg_load GROUP BY area_id, source"""

MONTHLY_LOAD = f"""
    SELECT area_id, strftime(datetime, '%Y-%m') AS year_month, count(*) AS row_count,
        count(DISTINCT datetime) AS distinct_times, {round_half_up_sql("avg(load_mw)")} AS avg_load_mw,
        min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw
    FROM stg_load GROUP BY ALL"""

MONTHLY_WEATHER = """
    SELECT station_id, strftime(datetime, '%Y-%m') AS year_month, count(*) AS row_count,
        count(DISTINCT datetime) AS distinct_times, count(temp_c) AS temp_count, avg(temp_c) AS avg_temp,
        min(temp_c) AS min_temp, max(temp_c) AS max_temp
    FROM stg_weather GROUP BY ALL"""

TABLE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {site_column}) AS site_count,
        min(datetime) AS earliest, max(datetime) AS latest
    FROM {table}"""
    for table, site_column in (
        ("stg_load", "area_id"),
        ("stg_weather", "station_id"),
        ("model_predictions", "area_id"),
    )
)

DUPLICATE_KEYS = """
    SELECT table_name, min(id) AS first_id, max(id) AS last_id, site_id, datetime, forecast_horizon, model_run_at,
        count(*) AS copies
    FROM (
        SELECT 'model_predictions' AS table_name, pred_id AS id, area_id AS site_id, datetime, forecast_horizon,
            model_run_at
        FROM model_predictions
        UNION ALL SELECT 'stg_load', load_id, area_id, datetime, NULL, NULL FROM stg_load
        UNION ALL SELECT 'stg_weather', weather_id, station_id, datetime, NULL, NULL FROM stg_weather)
    GROUP BY ALL HAVING count(*) > 1"""

RANGE_VIOLATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(*) FILTER ({column} < {lower_bound}) AS too_low,
        count(*) FILTER ({column} > {upper_bound}) AS too_high, min({column}) AS min_value, max({column}) AS max_value
    FROM {table}"""
    for table, column, lower_bound, upper_bound in (
        ("stg_load", "load_mw", 500, 2500),
        ("stg_weather", "temp_c", -40, 40),
        ("stg_weather", "windspeed_kmh", 0, 150),
        ("stg_weather", "precip_mm", 0, "NULL"),
        ("stg_weather", "humidity_pct", 0, 100),
        ("model_predictions", "predicted_load_mw", 500, 2500),
        ("model_predictions", "run_rmse", 0, "NULL"),
        ("geo_land_use", "commercial_pct", 0, 1),
        ("geo_land_use", "industrial_pct", 0, 1),
    )
)

INTERTIE_CROSS_CHECK = f"""
    WITH readings AS {READINGS},
    pairs AS (
        SELECT area_id, flow_mw, load_mw, CASE WHEN load_mw IS NOT NULL THEN flow_mw END AS matched
        FROM ({INTERTIE_FLOWS})
        LEFT JOIN (FROM readings WHERE source IS DISTINCT FROM 'intertie') USING (area_id, datetime))
    SELECT area_id, count(*) AS flow_count, count(*) FILTER (flow_mw BETWEEN 300 AND 3000) AS plausible_as_load,
        count(matched) AS matched_count, avg(matched) AS mean_flow_mw, avg(load_mw) AS mean_load_mw,
        CASE WHEN count(DISTINCT matched) > 1 AND count(DISTINCT load_mw) > 1 THEN corr(matched, load_mw) END
            AS correlation,
        (SELECT count(*) FROM readings r WHERE r.area_id = pairs.area_id AND source = 'intertie') AS stored_as_load
    FROM pairs GROUP BY area_id"""

SOURCE_HEALTH = f"""
    WITH extracts AS (
        SELECT 'report' AS source_name, area_id AS site_id, count(*) AS areas_served,
            (SELECT max(datetime) FROM stg_load s WHERE s.area_id = a.area_id AND datetime <= {NOW}) AS latest_stored
        FROM grid_areas a GROUP BY area_id
        UNION ALL
        SELECT 'weather', station_id, count(*),
            (SELECT max(datetime) FROM stg_weather s WHERE s.station_id = a.station_id AND datetime <= {NOW})
        FROM grid_areas a WHERE station_id IS NOT NULL GROUP BY station_id)
    SELECT source_name, site_id, areas_served, status, last_extracted, latest_stored,
        CASE WHEN watermark_id IS NULL THEN 'no_watermark' WHEN status = 'ERROR' THEN 'failed'
            WHEN status = 'PENDING' THEN 'never_run' WHEN last_extracted < CAST({NOW} AS DATE) - 2 THEN 'stale'
            WHEN latest_stored >= last_extracted - INTERVAL 2 HOUR THEN 'ok' ELSE 'missing_data' END AS health
    FROM extracts LEFT JOIN etl_watermark USING (source_name, site_id)"""

INPUT_DRIFT = f"""
    WITH measured AS (
        SELECT area_id, measure, value, datetime >= {NOW} - INTERVAL 7 DAY AS recent
        FROM ({GOLD_FACT}) UNPIVOT INCLUDE NULLS (value FOR measure IN (load_mw, temp_c, windspeed_kmh, precip_mm))
        WHERE datetime BETWEEN {NOW} - INTERVAL 2 YEAR AND {NOW}),
    shares AS (
        SELECT *, count(value) FILTER (recent) OVER up_to / count(value) FILTER (recent) OVER whole
                - count(value) FILTER (NOT recent) OVER up_to / count(value) FILTER (NOT recent) OVER whole AS gap,
            min(value) FILTER (NOT recent) OVER whole AS low, max(value) FILTER (NOT recent) OVER whole AS high
        FROM measured
        WINDOW whole AS (PARTITION BY area_id, measure), up_to AS (PARTITION BY area_id, measure ORDER BY value))
    SELECT area_id, measure, count(value) FILTER (NOT recent) AS history_values,
        count(value) FILTER (recent) AS recent_values, count(*) FILTER (recent AND value IS NULL) AS recent_nulls,
        CASE WHEN history_values > 0 AND recent_values > 0 THEN round(max(abs(gap)), 9) END AS distance,
        CASE WHEN distance IS NOT NULL THEN count(*) FILTER (recent AND value NOT BETWEEN low AND high) END
            AS unseen_values
    FROM shares GROUP BY area_id, measure"""
