"""DuckDB SQL equivalents of the final ``streams`` results not already covered by a batch query."""

from gridcast.queries.files_sql import WEATHER_RECORDS
from gridcast.queries.ingestion_sql import (
    RECORDS_OF_FILE_MONTH,
    TYPED_FEED,
    new_load_sql,
    new_weather_sql,
)
from gridcast.queries.shared_sql import (
    FORECAST_PAIRS,
    MAE,
    READINGS,
    RMSE,
    SCATTER_INDEX,
    first_per_key_sql,
)
from gridcast.queries.streams import CLIENT_CONNECTS_AT

_CONNECTED_AT = f"TIMESTAMP '{CLIENT_CONNECTS_AT}'"

LIVE_TAIL_MESSAGES = f"""
    WITH on_connecting AS (
        FROM stg_load WHERE inserted_at <= {_CONNECTED_AT} AND datetime >= {_CONNECTED_AT} - INTERVAL 24 HOUR),
    polled AS (
        SELECT *, CAST(greatest(ceil((epoch_us(inserted_at) - epoch_us({_CONNECTED_AT})) / 3e7), 1) AS BIGINT) AS poll
        FROM stg_load WHERE inserted_at IS NOT NULL)
    SELECT 'historical' AS message_type, area_id, datetime, load_id, load_mw, {_CONNECTED_AT} AS sent_at
    FROM {first_per_key_sql("on_connecting", "area_id, datetime", "load_id")}
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY datetime) <= 100
    UNION ALL
    SELECT 'live_actual', area_id, datetime, load_id, load_mw, {_CONNECTED_AT} + to_seconds(30 * poll)
    FROM {first_per_key_sql("polled", "area_id, datetime", "poll, load_id")}
    QUALIFY datetime > greatest({_CONNECTED_AT},
        max(datetime) OVER (PARTITION BY area_id ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

PUBLISHED_ROWS = """
    SELECT load_id, area_id, datetime, load_mw, source, inserted_at,
        (epoch_us(inserted_at) - epoch_us(datetime)) // 1000000 AS delay_seconds
    FROM stg_load"""

STAGING_AFTER_FEED = f"""
    SELECT area_id, datetime, load_mw, source, received_at AS inserted_at, feed_id
    FROM {new_load_sql(TYPED_FEED, "feed_id")}
    UNION ALL SELECT area_id, datetime, load_mw, source, inserted_at, NULL FROM {READINGS}"""

WEATHER_LEDGER = f"""
    WITH records AS ({WEATHER_RECORDS}), in_month AS {RECORDS_OF_FILE_MONTH}, inserted AS {new_weather_sql("in_month")},
    counted AS (
        SELECT file_id, station_id,
            (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS record_count,
            (SELECT count(*) FROM in_month r WHERE r.file_id = f.file_id) AS of_month,
            (SELECT count(*) FROM inserted r WHERE r.file_id = f.file_id) AS inserted_rows,
            (SELECT max(datetime) FROM inserted r WHERE r.file_id = f.file_id) AS latest_inserted
        FROM weather_files f)
    SELECT file_id, station_id, record_count, record_count - of_month AS outside_month, inserted_rows,
        of_month - inserted_rows AS skipped_rows, latest_inserted
    FROM counted"""

HOURLY_LOAD = f"""
    SELECT area_id, date_trunc('hour', datetime) AS hour_start, count(*) AS reading_count, avg(load_mw) AS avg_load_mw,
        min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw,
        first(load_mw ORDER BY datetime DESC, feed_id) AS last_load_mw
    FROM {TYPED_FEED} WHERE datetime IS NOT NULL AND load_mw BETWEEN 300 AND 3000 GROUP BY ALL"""

DAILY_FORECAST_ERRORS = f"""
    SELECT area_id, forecast_horizon, CAST(target_time AS DATE) AS target_date, count(*) AS pair_count,
        {RMSE} AS rmse, {MAE} AS mae, {SCATTER_INDEX} AS si_pct
    FROM {FORECAST_PAIRS} GROUP BY ALL"""
