"""DuckDB SQL equivalents of the ``training`` queries that can be expressed in SQL."""

from gridcast.queries.features_sql import LABELLED_ROWS, NUMBERED_READINGS
from gridcast.queries.shared_sql import MAE, NOW, RMSE, SCATTER_INDEX

BASELINE_METRICS = f"""
    WITH offered AS (
        SELECT l.area_id, forecast_horizon, is_train, target_load AS actual,
            l.load_mw AS persistence, w.load_mw AS weekly,
            avg(target_load) FILTER (is_train) OVER (PARTITION BY l.area_id, forecast_horizon) AS train_mean
        FROM {LABELLED_ROWS} l
        LEFT JOIN {NUMBERED_READINGS} w ON w.area_id = l.area_id AND w.place = target_place - 168),
    misses AS (
        SELECT *, actual - forecast AS miss
        FROM offered UNPIVOT (forecast FOR baseline IN (persistence, weekly, train_mean)) WHERE NOT is_train)
    SELECT area_id, forecast_horizon, baseline, count(*) AS test_rows, {RMSE} AS rmse, {MAE} AS mae,
        {SCATTER_INDEX} AS si_pct
    FROM misses GROUP BY ALL"""

WALK_FORWARD = f"""
    WITH usable AS (FROM {LABELLED_ROWS} WHERE forecast_horizon = 'H1' AND lag_horizon IS NOT NULL),
    mornings AS (SELECT CAST({NOW} AS DATE) - to_days(ago) + INTERVAL 4 HOUR AS retrain_at FROM range(1, 31) days(ago)),
    fitted AS (
        SELECT area_id, retrain_at, count(*) AS train_rows, regr_slope(target_load, lag_horizon) AS slope,
            regr_intercept(target_load, lag_horizon) AS intercept
        FROM usable JOIN mornings ON target_datetime < retrain_at
        GROUP BY ALL HAVING count(*) >= 1000 AND min(lag_horizon) < max(lag_horizon)),
    misses AS (
        SELECT f.*, target_load - intercept - slope * lag_horizon AS miss
        FROM fitted f JOIN usable u
            ON u.area_id = f.area_id AND u.datetime >= retrain_at AND u.datetime < retrain_at + INTERVAL 24 HOUR)
    SELECT area_id, retrain_at, train_rows, count(*) AS test_rows, slope, intercept, {RMSE} AS rmse, {MAE} AS mae
    FROM misses GROUP BY ALL"""
