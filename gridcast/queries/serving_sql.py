"""DuckDB SQL equivalents of the ``serving`` queries."""

from gridcast.queries.shared_sql import (
    LATEST_RUN_ROWS,
    NOW,
    READINGS,
    RUN_ROWS,
    horizon_case_sql,
    first_per_key_sql,
    round_half_up_sql,
)

_LAST_WEEK = f"datetime BETWEEN {NOW} - INTERVAL 7 DAY AND {NOW}"
_AROUND_NOW = f"datetime BETWEEN {NOW} - INTERVAL 7 DAY AND {NOW} + INTERVAL 7 DAY"
_MONTH_AGO = f"{NOW} - INTERVAL 30 DAY"
_KNOWN_HORIZON_ROWS = (
    "(FROM model_predictions WHERE forecast_horizon IN ('H1', 'H2', 'H3'))"
)
_NEWEST_FIRST = "datetime DESC, model_run_at DESC NULLS LAST, pred_id"
_SERVING_COLUMNS = "predicted_load_mw, run_rmse AS rmse, run_si_pct AS si_pct, model_version, model_run_at"


def _row_number_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS position"


def _chart_sql(shift_hours: int, shown: str) -> str:
    shifted_run = f"""(
        SELECT * REPLACE (datetime + INTERVAL {shift_hours} HOUR AS datetime)
        FROM {LATEST_RUN_ROWS} WHERE forecast_horizon = 'H1')"""
    return f"""
        WITH measured AS (
            SELECT *, {_row_number_sql("area_id", "datetime DESC")} FROM {READINGS}
            WHERE {_LAST_WEEK} QUALIFY {shown}),
        forecast AS (
            SELECT *, {_row_number_sql("area_id", "datetime")} FROM {first_per_key_sql(shifted_run, "area_id, datetime", "pred_id")}
            WHERE {_LAST_WEEK} QUALIFY {shown})
        SELECT area_id, datetime, load_mw AS actual, predicted_load_mw AS predicted,
            strftime(datetime, '%b %d %H:%M') AS time_label
        FROM measured FULL JOIN forecast USING (area_id, datetime)"""


ACTUALS_OF_LAST_WEEK = f"""
    SELECT area_id, datetime, {_row_number_sql("area_id", "datetime DESC")}, load_mw, source
    FROM {READINGS} WHERE {_LAST_WEEK} QUALIFY position <= 1000"""

RECENT_ACTUALS = f"""
    SELECT area_id, datetime, {_row_number_sql("area_id", "datetime DESC")}, load_mw, source
    FROM {READINGS} QUALIFY position <= 10"""

LATEST_ACTUALS = """
    SELECT area_id, datetime, load_id, load_mw, source, count(*) OVER (PARTITION BY area_id) AS rows_seen
    FROM stg_load QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY datetime DESC, load_id) = 1"""

HISTORY_TAIL = f"""
    SELECT area_id, datetime, {_row_number_sql("area_id", "datetime")}, load_id, load_mw
    FROM {READINGS} WHERE datetime >= {NOW} - INTERVAL 24 HOUR QUALIFY position <= 100"""

LOAD_SUMMARY = f"""
    SELECT area_id, 30 AS period_days, {_MONTH_AGO} AS start_date, count(*) AS reading_count,
        {round_half_up_sql("min(load_mw)")} AS min_load_mw, {round_half_up_sql("max(load_mw)")} AS max_load_mw,
        {round_half_up_sql("avg(load_mw)")} AS avg_load_mw
    FROM {READINGS} WHERE datetime >= {_MONTH_AGO} GROUP BY area_id"""

DATA_EXPLORER = f"""
    SELECT area_id, datetime, {_row_number_sql("area_id", "datetime DESC")}, load_mw, source,
        max(datetime) OVER area AS latest_datetime, arg_max(load_mw, datetime) OVER area AS latest_load_mw,
        count(recent) OVER area AS count_30d, avg(recent) OVER area AS avg_30d,
        min(recent) OVER area AS min_30d, max(recent) OVER area AS max_30d
    FROM (SELECT *, CASE WHEN datetime >= {_MONTH_AGO} THEN load_mw END AS recent FROM {READINGS})
    WINDOW area AS (PARTITION BY area_id) QUALIFY position <= 50"""

LATEST_RUN_PREDICTIONS = f"""
    SELECT pred_id, area_id, forecast_horizon, {_row_number_sql("area_id, forecast_horizon", "datetime DESC, pred_id")},
        datetime, {_SERVING_COLUMNS}
    FROM {LATEST_RUN_ROWS} WHERE {_AROUND_NOW} QUALIFY position <= 1000"""

ALL_RUN_PREDICTIONS = f"""
    SELECT pred_id, area_id, forecast_horizon, datetime, {_SERVING_COLUMNS} FROM {_KNOWN_HORIZON_ROWS} WHERE {_AROUND_NOW}"""

DEFAULT_CONFIG_PREDICTIONS = f"""
    SELECT pred_id, area_id, {_row_number_sql("area_id", "datetime, pred_id")}, datetime, forecast_horizon, model_run_at,
        predicted_load_mw, run_rmse
    FROM model_predictions WHERE model_algorithm = 'boosted_trees' AND use_weather AND NOT use_rolling
    QUALIFY position <= 1000"""

LATEST_PREDICTIONS = f"""
    SELECT area_id, forecast_horizon, pred_id, datetime, {_SERVING_COLUMNS}
    FROM {first_per_key_sql(_KNOWN_HORIZON_ROWS, "area_id, forecast_horizon", _NEWEST_FIRST)}"""

RECENT_PREDICTIONS = f"""
    SELECT pred_id, area_id, {_row_number_sql("area_id", "model_run_at DESC, datetime DESC, pred_id")},
        model_run_at, datetime,
        forecast_horizon, predicted_load_mw, run_rmse
    FROM model_predictions WHERE model_run_at IS NOT NULL QUALIFY position <= 10"""

FORECAST_CHART = _chart_sql(0, shown="position <= 168")
FORECAST_CHART_AT_TARGET = _chart_sql(24, shown="true")

HORIZON_PERFORMANCE = f"""
    SELECT area_id, forecast_horizon, model_run_at AS latest_run_at, count(*) AS prediction_count,
        {round_half_up_sql("nullif(avg(run_rmse), 0)")} AS rmse, {round_half_up_sql("nullif(avg(run_si_pct), 0)")} AS si_pct,
        {horizon_case_sql(50, 75, 100)} AS rmse_target, {horizon_case_sql(5, 7, 10)} AS si_target_pct
    FROM {LATEST_RUN_ROWS} GROUP BY ALL"""

VARIANT_RANKING = f"""
    WITH keyed AS (
        SELECT *, forecast_horizon || if(use_weather, '_W1', '_W0') || if(use_rolling, '_R1', '_R0') AS config_key
        FROM {RUN_ROWS})
    SELECT area_id, config_key, forecast_horizon, model_run_at,
        regexp_replace(model_algorithm, '_', ' ') || if(use_weather, ' (W)', ' (B)')
            || if(use_rolling, '+R', '') AS label,
        run_rmse, run_si_pct, {_row_number_sql("area_id, forecast_horizon", "run_rmse NULLS LAST, config_key")},
        {horizon_case_sql(50, 80, 150)} AS rmse_target,
        CASE WHEN run_rmse <= rmse_target THEN 'On Target' WHEN run_rmse <= 1.2 * rmse_target THEN 'Near Target'
            WHEN run_rmse > 1.2 * rmse_target THEN 'Below Target' END AS status
    FROM {first_per_key_sql("keyed", "area_id, config_key", "model_run_at DESC, pred_id")}"""

MODEL_STATUS = f"""
    SELECT area_id, forecast_horizon, model_run_at, model_version, model_algorithm, run_rmse, run_si_pct,
        'model_' || forecast_horizon || '_' || coalesce(nullif(model_algorithm, ''), 'boosted_trees') || '.json'
            AS artifact_name,
        CAST(count(*) OVER (PARTITION BY area_id) AS INT) AS model_count
    FROM {first_per_key_sql(RUN_ROWS, "area_id, forecast_horizon", "model_run_at DESC, pred_id")}"""
