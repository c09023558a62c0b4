"""DuckDB SQL equivalents of the ``zones`` queries."""

from gridcast.queries.files_sql import MAP_ZONES
from gridcast.queries.serving_sql import LATEST_ACTUALS, LATEST_PREDICTIONS
from gridcast.queries.shared_sql import (
    LATEST_RUN_ROWS,
    NOW,
    READINGS,
    first_per_key_sql,
)

_ZONES = f"""(
    SELECT area_id, zone_no, zone_id, zone_name, count(*) OVER (PARTITION BY area_id) AS zones FROM ({MAP_ZONES}))"""

PREDICTED_TOTALS = """
    SELECT area_id, forecast_horizon, datetime, count(predicted_load_mw) AS prediction_count,
        coalesce(sum(predicted_load_mw), 0) AS total_predicted_mw
    FROM model_predictions WHERE forecast_horizon IN ('H1', 'H2', 'H3') GROUP BY ALL"""

ZONE_MAP_LOADS = f"""
    WITH newest AS (
        FROM model_predictions WHERE forecast_horizon = 'H1'
        QUALIFY datetime = max(datetime) OVER (PARTITION BY area_id)),
    totals AS (
        SELECT area_id, forecast_horizon, datetime, coalesce(sum(predicted_load_mw), 0) AS total
        FROM newest GROUP BY ALL)
    SELECT area_id, zone_no, zone_id, zone_name, forecast_horizon, datetime, total / zones AS predicted_load_mw,
        nullif(load_mw, 0) / zones AS actual_load_mw, actual_load_mw - predicted_load_mw AS residual_mw
    FROM {_ZONES} JOIN totals USING (area_id) LEFT JOIN {READINGS} USING (area_id, datetime)"""

ZONE_SNAPSHOT = f"""
    SELECT area_id, zone_no, zone_id, coalesce(p.predicted_load_mw, 0) AS predicted_load_mw,
        coalesce(load_mw, 0) AS actual_load_mw, coalesce(p.predicted_load_mw, 0) - actual_load_mw AS excess_mw,
        coalesce(a.datetime, {NOW}) AS shown_at
    FROM {_ZONES} LEFT JOIN (FROM ({LATEST_PREDICTIONS}) WHERE forecast_horizon = 'H1') p USING (area_id)
    LEFT JOIN ({LATEST_ACTUALS}) a USING (area_id)"""

ZONE_ALLOCATION = f"""
    WITH shares AS (
        SELECT area_id, forecast_horizon, datetime, zone_no, round(p.predicted_load_mw / zones, 6) AS predicted_load_mw,
            round(load_mw / zones, 6) AS actual_load_mw,
            round((load_mw - p.predicted_load_mw) / zones, 6) AS residual_mw
        FROM {first_per_key_sql(LATEST_RUN_ROWS, "area_id, forecast_horizon, datetime", "pred_id")} p
        JOIN {_ZONES} USING (area_id) LEFT JOIN {READINGS} USING (area_id, datetime))
    SELECT *,
        CASE WHEN coalesce(predicted_load_mw, 0) = 0 THEN 'none' WHEN predicted_load_mw < 100 THEN 'low'
            WHEN predicted_load_mw < 200 THEN 'medium' WHEN predicted_load_mw < 300 THEN 'high'
            ELSE 'peak' END AS load_band,
        CASE WHEN coalesce(residual_mw, 0) = 0 THEN 'none' WHEN abs(residual_mw) < 10 THEN 'low'
            WHEN abs(residual_mw) < 25 THEN 'medium' ELSE 'high' END AS residual_band
    FROM shares"""

LOAD_BY_ZONE = f"""
    WITH sized AS (
        SELECT *, CASE WHEN population > 0 THEN population ELSE 0 END AS people,
            CASE WHEN commercial_pct BETWEEN 0 AND 1 AND area_sq_km >= 0 THEN commercial_pct * area_sq_km END AS land
        FROM geo_land_use),
    weighted AS (
        SELECT *, people / nullif(sum(people) OVER area, 0) AS pop_weight,
            land / nullif(sum(land) OVER area, 0) AS comm_weight
        FROM sized WINDOW area AS (PARTITION BY area_id))
    SELECT zone_id, datetime, area_id, load_mw * pop_weight AS estimated_load_mw, pop_weight, comm_weight,
        {NOW} AS computed_at
    FROM {READINGS} JOIN weighted USING (area_id) WHERE datetime = date_trunc('hour', datetime)"""

ENERGY_BY_LAND_USE = f"""
    WITH hourly AS (
        SELECT area_id, datetime, zone_category, count(*) AS zone_count, sum(estimated_load_mw) AS load_mw
        FROM ({LOAD_BY_ZONE}) JOIN geo_land_use USING (area_id, zone_id) GROUP BY ALL)
    SELECT area_id, strftime(datetime, '%Y-%m') AS year_month, zone_category, zone_count, count(*) AS hour_count,
        sum(load_mw) AS energy_mwh, max(load_mw) AS peak_mw
    FROM hourly GROUP BY ALL"""

ZONE_MAPPING = f"""
    WITH rings AS (
        SELECT area_id, zone_no, zone_id AS map_zone_id, unnest(coordinates) AS ring,
            generate_subscripts(coordinates, 1) AS ring_no
        FROM ({MAP_ZONES})),
    edges AS (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings),
    seen AS (
        SELECT zone_id, zone_no, map_zone_id, ring_no,
            a[1] - lon AS ax, a[2] - lat AS ay, b[1] - lon AS bx, b[2] - lat AS b_y,
            ax * b_y - ay * bx AS turn, ax * bx + ay * b_y AS dot
        FROM edges JOIN geo_land_use USING (area_id)),
    tested AS (
        SELECT zone_id, zone_no, map_zone_id, ring_no,
            count(*) FILTER ((ay > 0) <> (b_y > 0) AND (turn > 0) = (b_y > ay)) % 2 = 1 AS inside,
            bool_or(ax * ax + ay * ay <= 1e-18
                OR dot < 0 AND abs(turn) <= 1e-9 * sqrt((bx - ax) ^ 2 + (b_y - ay) ^ 2)) AS touches
        FROM seen GROUP BY ALL),
    matches AS (
        SELECT zone_id, zone_no, map_zone_id FROM tested GROUP BY ALL
        HAVING bool_or(touches) OR list(ring_no) FILTER (inside) = [1])
    SELECT zone_id, area_id, CAST(count(zone_no) AS INT) AS match_count, min(zone_no) AS zone_no,
        arg_min(map_zone_id, zone_no) AS map_zone_id
    FROM geo_land_use LEFT JOIN matches USING (zone_id) GROUP BY zone_id, area_id"""
