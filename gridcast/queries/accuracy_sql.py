"""DuckDB reference queries for ``accuracy``."""

from gridcast.queries.shared_sql import (
    FORECAST_PAIRS,
    MAE,
    READINGS,
    RMSE,
    RUN_ROWS,
    SCATTER_INDEX,
    horizon_case_sql,
    first_per_key_sql,
)

RUN_PERFORMANCE = f"""
    SELECT area_id, forecast_horizon, model_run_at, count(*) AS prediction_count, avg(run_rmse) AS avg_rmse,
        avg(run_si_pct) AS avg_si_pct, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
        CAST(row_number() OVER (PARTITION BY area_id, forecast_horizon ORDER BY model_run_at DESC) AS INT) AS recency
    FROM {RUN_ROWS} GROUP BY area_id, forecast_horizon, model_run_at"""

DEGRADATION_ALERTS = f"""
    WITH runs AS (
        SELECT area_id, forecast_horizon, model_run_at, max(run_si_pct) AS si_pct,
            {horizon_case_sql(5, 7, 10)} AS si_target_pct
        FROM {RUN_ROWS} GROUP BY ALL HAVING si_pct IS NOT NULL),
    ordered AS (
        SELECT *, lag(si_pct) OVER history AS previous_si_pct, lead(si_pct) OVER history IS NULL AS is_latest,
            count(*) FILTER (si_pct <= si_target_pct) OVER history AS good_runs
        FROM runs WINDOW history AS (PARTITION BY area_id, forecast_horizon ORDER BY model_run_at))
    SELECT area_id, forecast_horizon, model_run_at, si_pct, si_target_pct, previous_si_pct,
        CAST(row_number() OVER (PARTITION BY area_id, forecast_horizon, good_runs ORDER BY model_run_at) AS INT)
            AS streak,
        is_latest
    FROM ordered WHERE si_pct > si_target_pct"""

RESIDUALS = f"""
    WITH readings AS {READINGS},
    aimed AS (SELECT *, datetime + to_hours({horizon_case_sql(24, 48, 168)}) AS target_datetime FROM model_predictions)
    SELECT pred_id, p.area_id, forecast_horizon, p.datetime, predicted_load_mw,
        own.load_mw - predicted_load_mw AS residual_mw, target_datetime,
        later.load_mw - predicted_load_mw AS target_residual_mw
    FROM aimed p LEFT JOIN readings own ON own.area_id = p.area_id AND own.datetime = p.datetime
    LEFT JOIN readings later ON later.area_id = p.area_id AND later.datetime = target_datetime"""

RUN_ACCURACY = f"""
    SELECT area_id, forecast_horizon, model_run_at, count(*) AS pair_count, {RMSE} AS rmse, {MAE} AS mae,
        CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(miss * miss) / regr_sxx(miss, actual) END AS r2,
        CASE WHEN count(DISTINCT actual) > 1 AND count(DISTINCT predicted_load_mw) > 1
            THEN pow(corr(actual, predicted_load_mw), 2) END AS rsq,
        {SCATTER_INDEX} AS si_pct
    FROM {FORECAST_PAIRS} GROUP BY ALL"""

ERRORS_BY_CALENDAR = f"""
    SELECT forecast_horizon,
        CASE WHEN CAST(target_time AS DATE) IN (SELECT holiday_date FROM holiday_dates) THEN 'holiday'
            WHEN isodow(target_time) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
        CAST(hour(target_time) AS INT) AS hour, count(*) AS pair_count, avg(miss) AS bias_mw, {MAE} AS mae,
        {RMSE} AS rmse, {SCATTER_INDEX} AS si_pct
    FROM {FORECAST_PAIRS} GROUP BY 1, 2, 3"""

VERSION_COMPARISON = f"""
    WITH latest AS
        {first_per_key_sql(FORECAST_PAIRS, "area_id, forecast_horizon, datetime, model_version", "model_run_at DESC")}
    SELECT area_id, forecast_horizon, count(*) AS shared_count,
        sqrt(avg(a.miss * a.miss)) AS rmse_v1, sqrt(avg(b.miss * b.miss)) AS rmse_v2,
        avg(abs(a.miss)) AS mae_v1, avg(abs(b.miss)) AS mae_v2,
        CASE WHEN abs(rmse_v1 - rmse_v2) < 0.000001 THEN 'tie'
            WHEN rmse_v1 < rmse_v2 THEN 'v1.0' ELSE 'v2.0' END AS winner
    FROM latest a JOIN latest b USING (area_id, forecast_horizon, datetime)
    WHERE a.model_version = 'v1.0' AND b.model_version = 'v2.0' GROUP BY area_id, forecast_horizon"""
