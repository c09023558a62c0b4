"""DuckDB SQL fragments shared by the ``_sql`` modules. Tables must be registered as views of the same name."""

from gridcast.queries import SNAPSHOT_TIME

NOW = f"TIMESTAMP '{SNAPSHOT_TIME}'"
IN_HISTORY = f"datetime BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '{SNAPSHOT_TIME.date()} 23:59:00'"
HORIZONS = (
    "(VALUES ('H1', 24), ('H2', 48), ('H3', 168)) horizons(forecast_horizon, steps)"
)
SEASON = """CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter' WHEN month(datetime) <= 5 THEN 'Spring'
    WHEN month(datetime) <= 8 THEN 'Summer' ELSE 'Fall' END"""


def first_per_key_sql(relation: str, keys: str, order_by: str) -> str:
    """Return a subquery that deduplicates ``relation``, keeping the first row per key in ``order_by`` order."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def horizon_case_sql(h1: int, h2: int, h3: int) -> str:
    return f"CASE forecast_horizon WHEN 'H1' THEN {h1} WHEN 'H2' THEN {h2} WHEN 'H3' THEN {h3} END"


def round_half_up_sql(expr: str) -> str:
    """Return SQL that rounds half up to two decimals, casting to decimal first to remove floating-point noise."""
    return f"CAST(round(CAST({expr} AS DECIMAL(30, 9)), 2) AS DOUBLE)"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def number(expr: str) -> str:
    parsed = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def parse_local_time_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    formats = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"
    parsed = f"try_strptime(replace({trim_sql(expr)}, 'T', ' '), {formats})"
    return (
        f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN {parsed} END"
    )


READINGS = first_per_key_sql("stg_load", "area_id, datetime", "load_id")
OBSERVATIONS = first_per_key_sql("stg_weather", "station_id, datetime", "weather_id")
HOLIDAYS = "(SELECT holiday_date, min(holiday_name) AS holiday_name FROM holiday_dates GROUP BY ALL)"

RUN_ROWS = "(SELECT * FROM model_predictions WHERE model_run_at IS NOT NULL AND forecast_horizon IN ('H1', 'H2', 'H3'))"
LATEST_RUN_ROWS = f"""(
    SELECT * FROM {RUN_ROWS} QUALIFY model_run_at = max(model_run_at) OVER (PARTITION BY area_id, forecast_horizon))"""

FORECAST_PAIRS = f"""(
    SELECT f.*, r.datetime AS target_time, r.load_mw AS actual, r.load_mw - f.predicted_load_mw AS miss
    FROM {first_per_key_sql(RUN_ROWS, "area_id, forecast_horizon, model_run_at, datetime", "pred_id")} f
    JOIN {READINGS} r ON r.area_id = f.area_id AND r.datetime = f.datetime + to_hours({horizon_case_sql(24, 48, 168)})
    WHERE f.predicted_load_mw IS NOT NULL)"""

# Error metrics computed from the "miss" and "actual" columns.
RMSE = "sqrt(avg(miss * miss))"
MAE = "avg(abs(miss))"
SCATTER_INDEX = f"CASE WHEN avg(actual) = 0 THEN 0 ELSE 100 * {RMSE} / avg(actual) END"
