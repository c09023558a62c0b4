"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from gridcast.queries.files_sql import (
    EXPORT_READINGS,
    INTERTIE_FLOWS,
    REPORT_READINGS,
    WEATHER_RECORDS,
)
from gridcast.queries.shared_sql import (
    IN_HISTORY,
    NOW,
    first_per_key_sql,
    parse_local_time_sql,
    number,
)

_PERIOD_START = f"coalesce(w.last_extracted, {NOW} - INTERVAL 1 DAY) + INTERVAL 1 HOUR"
_PERIOD_END = f"CAST({NOW} AS DATE) - INTERVAL 1 SECOND"
_WEATHER_MEASURE_COLUMNS = "temp_c, windspeed_kmh, precip_mm, humidity_pct"


def _incremental_extract_sql(relation: str, site_column: str) -> str:
    """Select rows in the extract period per source and site, adding their latest timestamp as the new watermark."""
    return f"""(
        SELECT r.*, max(r.datetime) OVER (PARTITION BY r.source, r.{site_column}) AS new_watermark
        FROM {relation} r LEFT JOIN etl_watermark w ON w.source_name = r.source AND w.site_id = r.{site_column}
        WHERE r.source IS NOT NULL AND r.datetime BETWEEN {_PERIOD_START} AND {_PERIOD_END})"""


def new_load_sql(relation: str, order_by: str) -> str:
    """Select the first in-range load reading per area and timestamp, excluding keys already in staging."""
    valid_rows = f"(SELECT * FROM {relation} WHERE datetime IS NOT NULL AND load_mw BETWEEN 300 AND 3000)"
    return f"""(
        SELECT *, {NOW} AS inserted_at, false AS is_processed
        FROM {first_per_key_sql(valid_rows, "area_id, datetime", order_by)} ANTI JOIN stg_load USING (area_id, datetime))"""


def new_weather_sql(relation: str) -> str:
    """Select the first record per station and timestamp, excluding keys already in staging."""
    deduplicated = first_per_key_sql(
        relation, "station_id, datetime", "file_id, record_no"
    )
    return f"(SELECT *, {NOW} AS inserted_at FROM {deduplicated} ANTI JOIN stg_weather USING (station_id, datetime))"


RECORDS_OF_FILE_MONTH = f"""(
    SELECT r.*, 'weather' AS source FROM ({WEATHER_RECORDS}) r JOIN weather_files f USING (file_id)
    WHERE date_trunc('month', r.datetime) = date_trunc('month', f.file_month))"""

TYPED_FEED = f"""(
    SELECT feed_id, area_id, source, received_at, {parse_local_time_sql("time_text")} AS datetime,
        {number("load_text")} AS load_mw, count(*) AS deliveries
    FROM load_feed GROUP BY ALL)"""

_SEED_CANDIDATES = f"""(
    SELECT area_id, datetime, load_mw, 'export' AS source, 1 AS priority, 0 AS report_id FROM ({EXPORT_READINGS})
    UNION ALL
    SELECT area_id, datetime, load_mw, 'report', 2, report_id FROM ({REPORT_READINGS})
    WHERE {IN_HISTORY} AND datetime >= TIMESTAMP '2025-01-01'
    UNION ALL
    SELECT area_id, datetime, flow_mw, 'intertie', 3, 0 FROM ({INTERTIE_FLOWS}))"""

SEEDED_LOAD = f"""
    SELECT area_id, datetime, load_mw, source, inserted_at, is_processed
    FROM {new_load_sql(_SEED_CANDIDATES, "priority, report_id")}"""

SEEDED_WEATHER = f"""
    SELECT station_id, datetime, {_WEATHER_MEASURE_COLUMNS}, source, inserted_at
    FROM {new_weather_sql(RECORDS_OF_FILE_MONTH)} WHERE {IN_HISTORY}"""

SEED_SUMMARY = f"""
    WITH inserted AS (
        SELECT source AS source_name, area_id AS site_id, datetime FROM ({SEEDED_LOAD})
        UNION ALL SELECT source, station_id, datetime FROM ({SEEDED_WEATHER})),
    counted AS (
        SELECT source_name, site_id, count(*) AS rows_inserted, min(datetime) AS earliest, max(datetime) AS latest
        FROM inserted GROUP BY ALL)
    SELECT c.*, CASE WHEN source_name = 'intertie' THEN w.last_extracted ELSE {NOW} END AS last_extracted,
        CASE WHEN source_name = 'intertie' THEN w.status ELSE 'SEEDED' END AS status
    FROM counted c LEFT JOIN etl_watermark w USING (source_name, site_id)"""

_FETCHED_REPORTS = _incremental_extract_sql(
    f"(SELECT *, 'report' AS source FROM ({REPORT_READINGS}))", "area_id"
)

EXTRACTED_LOAD = f"""
    SELECT area_id, datetime, report_id, load_mw, source, inserted_at, is_processed, new_watermark
    FROM {new_load_sql(_FETCHED_REPORTS, "report_id")}"""

EXTRACTED_WEATHER = f"""
    SELECT station_id, datetime, {_WEATHER_MEASURE_COLUMNS}, source, inserted_at, new_watermark
    FROM {new_weather_sql(_incremental_extract_sql(RECORDS_OF_FILE_MONTH, "station_id"))}"""

BOOTSTRAPPED_WATERMARKS = f"""
    WITH needed AS (
        SELECT unnest(['export', 'report', 'intertie', 'fallback']) AS source_name, area_id AS site_id FROM grid_areas
        UNION SELECT 'weather', station_id FROM grid_areas WHERE station_id IS NOT NULL)
    SELECT source_name, site_id, last_extracted, rows_inserted, status, updated_at, false AS is_new FROM etl_watermark
    UNION ALL
    SELECT source_name, site_id, TIMESTAMP '2023-01-01', 0, 'PENDING', {NOW}, true
    FROM needed ANTI JOIN etl_watermark USING (source_name, site_id)"""

FEED_VALIDATION_RESULTS = f"""
    SELECT feed_id, area_id, source, datetime, load_mw,
        CASE WHEN datetime IS NULL THEN 'bad_time' WHEN load_mw IS NULL THEN 'bad_load'
            WHEN load_mw < 300 OR load_mw > 3000 THEN 'out_of_range' ELSE 'ok' END AS verdict,
        deliveries
    FROM {TYPED_FEED}"""

STORED_FEED = f"""
    SELECT area_id, datetime, feed_id, load_mw, source, inserted_at, is_processed
    FROM {new_load_sql(TYPED_FEED, "feed_id")}"""

REPLAY_OUTCOMES = f"""
    WITH held AS (SELECT area_id, datetime FROM stg_load UNION SELECT area_id, datetime FROM ({STORED_FEED})),
    rejected AS (
        SELECT *, load_mw BETWEEN if(source = 'intertie', 0, 300) AND 3000 AS passes
        FROM ({FEED_VALIDATION_RESULTS}) WHERE verdict <> 'ok')
    SELECT feed_id, area_id, source, datetime, load_mw, verdict AS first_verdict,
        CASE WHEN datetime IS NULL OR load_mw IS NULL THEN 'unreadable' WHEN NOT passes THEN 'out_of_range'
            WHEN held.area_id IS NOT NULL THEN 'already_stored'
            WHEN feed_id > min(feed_id) OVER (PARTITION BY area_id, datetime, passes) THEN 'repeated'
            ELSE 'inserted' END AS outcome
    FROM rejected LEFT JOIN held USING (area_id, datetime)"""

EXTRACT_PREVIEW = f"""
    WITH dated AS (
        SELECT r.*, {_PERIOD_START} AS period_start, {_PERIOD_END} AS period_end,
            EXISTS (FROM stg_load s WHERE s.area_id = r.area_id AND s.datetime = r.datetime) AS is_stored
        FROM {TYPED_FEED} r LEFT JOIN etl_watermark w ON w.source_name = r.source AND w.site_id = r.area_id
        WHERE r.source IS NOT NULL AND r.datetime IS NOT NULL)
    SELECT area_id, source, period_start, period_end, period_start > period_end AS up_to_date,
        count(*) FILTER (datetime < period_start) AS rows_before,
        count(*) FILTER (datetime BETWEEN period_start AND period_end) AS rows_inside,
        count(*) FILTER (datetime >= period_start AND datetime > period_end) AS rows_after,
        count(DISTINCT datetime) FILTER (datetime < period_start AND load_mw BETWEEN 300 AND 3000 AND NOT is_stored)
            AS late_times_lost
    FROM dated GROUP BY ALL"""

ADVANCED_WATERMARKS = f"""
    WITH moved AS (
        SELECT source AS source_name, area_id AS site_id, new_watermark, CAST(count(*) AS INT) AS inserts
        FROM {new_load_sql(_incremental_extract_sql(TYPED_FEED, "area_id"), "feed_id")} GROUP BY ALL)
    SELECT source_name, site_id, CASE WHEN watermark_id IS NULL THEN 'created' ELSE 'advanced' END AS action,
        new_watermark AS last_extracted, inserts AS rows_inserted, 'OK' AS status, {NOW} AS updated_at
    FROM moved LEFT JOIN etl_watermark USING (source_name, site_id)
    UNION ALL
    SELECT source_name, site_id, 'kept', last_extracted, rows_inserted, status, updated_at
    FROM etl_watermark ANTI JOIN moved USING (source_name, site_id)"""

COMPACTED_STAGING = """
    SELECT area_id, datetime, load_id, load_mw, source, inserted_at, is_processed,
        count(*) OVER same_key AS copies, count(DISTINCT load_mw) OVER same_key > 1 AS conflicting
    FROM stg_load WINDOW same_key AS (PARTITION BY area_id, datetime) QUALIFY load_id = min(load_id) OVER same_key"""

RESTORED_STAGING = "SELECT load_id, area_id, datetime, load_mw, source, inserted_at, is_processed FROM stg_load"
