"""DuckDB SQL equivalents of the ``files`` queries."""

from gridcast.queries.shared_sql import (
    IN_HISTORY,
    first_per_key_sql,
    parse_local_time_sql,
    number,
    trim_sql,
)


def _split_fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all(',' || {line}, ',("[^"]*")*[^,]*')"""
    unquoted = (
        """CASE WHEN f[2] = '"' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END"""
    )
    return f"list_transform({raw_fields}, lambda f: {unquoted})"


def _first_matching_index(condition: str) -> str:
    return f"list_position(list_transform(names, lambda n: {condition}), true)"


def _first_alias_index(*aliases: str) -> str:
    return "coalesce({}, NULL)".format(
        ", ".join(f"list_position(names, '{alias}')" for alias in aliases)
    )


def _parse_measure(*patterns: str) -> str:
    indices = ", ".join(
        _first_matching_index(f"contains(n, '{pattern}')") for pattern in patterns
    )
    return number(f"fields[coalesce({indices})]")


def _parse_integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+\s*') THEN TRY_CAST({text} AS INTEGER) END"


_EXPORT_TIME_INDEX = _first_alias_index(
    "datetime", "Datetime", "DateTime", "timestamp", "Date"
)
_EXPORT_LOAD_INDEX = _first_alias_index(
    "consumption",
    "Consumption",
    "load",
    "Load",
    "total_consumption",
    "Power Consumption Breakdown (MW)",
)
_INTERTIE_TIME_INDEX = _first_matching_index(
    "contains(n, 'DATE') OR contains(n, 'TIME') OR contains(n, 'HOUR')"
)
_INTERTIE_FLOW_INDEX = _first_matching_index(
    "n = 'NS' OR (contains(n, 'NS') AND contains(n, 'LOAD'))"
)

LOAD_HEADERS = rf"""(
    WITH split AS (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM load_files),
    given AS (SELECT *, {_split_fields("ltrim(lines[1], chr(65279))")} AS raw FROM split),
    named AS (
        SELECT *, CASE WHEN source = 'export' THEN raw
            ELSE list_transform(raw, lambda n: upper({trim_sql("n")})) END AS names
        FROM given),
    chosen AS (
        SELECT *, CASE WHEN source = 'export' THEN {_EXPORT_TIME_INDEX} ELSE {_INTERTIE_TIME_INDEX} END AS time_at,
            CASE WHEN source = 'export' THEN {_EXPORT_LOAD_INDEX} ELSE {_INTERTIE_FLOW_INDEX} END AS value_at
        FROM named)
    SELECT *, CASE
        WHEN NOT (source = 'intertie' OR (source = 'export' AND ends_with(file_name, '.csv'))) THEN 'ignored'
        WHEN content IS NULL OR {trim_sql("content")} = '' THEN 'empty'
        WHEN time_at IS NULL OR value_at IS NULL THEN 'no_columns' ELSE 'ok' END AS status
    FROM chosen)"""

LOAD_RECORDS = rf"""(
    WITH numbered AS (
        SELECT file_id, area_id, source, file_name, time_at, value_at,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM {LOAD_HEADERS} WHERE status = 'ok'),
    split AS (SELECT *, {_split_fields("line")} AS fields FROM numbered WHERE line_no > 1 AND {trim_sql("line")} <> ''),
    texts AS (SELECT *, {trim_sql("fields[time_at]")} AS stamp FROM split),
    zoned AS (
        SELECT *, CASE WHEN source = 'export'
            THEN regexp_extract(stamp, ':\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$', 1) ELSE '' END AS suffix
        FROM texts)
    SELECT file_id, area_id, source, file_name, line_no, {number("fields[value_at]")} AS amount,
        {parse_local_time_sql("stamp[:length(stamp) - length(suffix)]")} - to_minutes(CASE WHEN length(suffix) < 6 THEN 0
            ELSE CAST(suffix[1] || '1' AS INT) * (CAST(suffix[2:3] AS INT) * 60 + CAST(suffix[5:6] AS INT))
            END) AS moment
    FROM zoned)"""

_EXPORT_RECORDS = f"""(
    SELECT * FROM (
        SELECT area_id, timezone(time_zone, timezone('UTC', moment)) AS datetime, moment AS ts_utc,
            amount AS load_mw, file_name, file_id, line_no
        FROM {LOAD_RECORDS} JOIN grid_areas USING (area_id) WHERE source = 'export' AND amount IS NOT NULL)
    WHERE {IN_HISTORY})"""

EXPORT_READINGS = f"""
    SELECT area_id, datetime, ts_utc, load_mw, file_id
    FROM {first_per_key_sql(_EXPORT_RECORDS, "area_id, datetime", "file_name, file_id, line_no")}"""

CLOCK_CHANGE_COLLISIONS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER in_order AS place, first(ts_utc) OVER in_order AS kept_utc FROM {_EXPORT_RECORDS}
        WINDOW in_order AS (PARTITION BY area_id, datetime ORDER BY file_name, file_id, line_no))
    SELECT area_id, datetime, count(*) AS records, min(ts_utc) AS first_utc, max(ts_utc) AS last_utc, kept_utc,
        arg_min(load_mw, place) AS kept_load_mw, arg_min(load_mw, place) FILTER (ts_utc <> kept_utc) AS lost_load_mw
    FROM ranked GROUP BY ALL HAVING count(DISTINCT ts_utc) > 1"""

INTERTIE_FLOWS = f"""
    SELECT area_id, moment AS datetime, amount AS flow_mw, file_id
    FROM {LOAD_RECORDS} WHERE source = 'intertie' AND moment IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, moment ORDER BY file_id, line_no) = 1"""

HEADER_AUDIT = f"""
    SELECT file_id, area_id, source, status,
        CASE WHEN status = 'ok' THEN names[time_at] END AS time_column,
        CASE WHEN status = 'ok' THEN names[value_at] END AS value_column,
        CASE WHEN status = 'ok' THEN coalesce(total, 0) END AS records,
        CASE WHEN status = 'ok' THEN coalesce(usable, 0) END AS usable_records
    FROM {LOAD_HEADERS} LEFT JOIN (
        SELECT file_id, count(*) AS total, count(*) FILTER (moment IS NOT NULL AND amount IS NOT NULL) AS usable
        FROM {LOAD_RECORDS} GROUP BY ALL) USING (file_id)"""

REPORT_READINGS = rf"""
    WITH pages AS (
        SELECT *, regexp_extract_all(
            array_to_string(regexp_extract_all(html, '(?is)<table\b.*?</table>'), ''), '(?is)<tr\b.*?</tr>') AS all_rows
        FROM report_pages),
    numbered AS (
        SELECT report_id, area_id, fetched_at, unnest(all_rows) AS markup, generate_subscripts(all_rows, 1) AS place
        FROM pages),
    texts AS (
        SELECT *, list_transform(regexp_extract_all(markup, '(?is)<t[dh]\b.*?</t[dh]>'), lambda cell:
            trim(regexp_replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '\s+', ' ', 'g')))
            AS cells
        FROM numbered),
    parsed AS (
        SELECT *, CASE WHEN contains(cells[1], 'Net Load') THEN {number("replace(cells[2], ',', '')")} END AS amount,
            CASE WHEN contains(cells[1], 'Last Updated') THEN try_strptime(regexp_replace(
                trim(string_split(cells[1], 'Updated:')[-1]), '-(\d\d) ', '-20\1 '), '%d-%b-%Y %H:%M:%S') END AS moment
        FROM texts)
    SELECT report_id, area_id, coalesce(arg_max(moment, place), fetched_at) AS datetime,
        arg_max(amount, place) AS load_mw, count(moment) > 0 AS time_from_page
    FROM parsed GROUP BY report_id, area_id, fetched_at HAVING count(amount) > 0"""

_WEATHER_TIME_INDEX = _first_matching_index(
    "contains(n, 'Date/Time') OR starts_with(n, 'Date')"
)
_YEAR, _MONTH, _DAY = (
    _parse_integer(f"fields[{_first_alias_index(name)}]")
    for name in ("Year", "Month", "Day")
)
_HOUR = _parse_integer(
    f"split_part(fields[{_first_alias_index('Time', 'Hour (LST)', 'Hour')}], ':', 1)"
)

WEATHER_RECORDS = rf"""
    WITH decoded AS (
        SELECT file_id, station_id, array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda digits: chr(CAST('0x' || digits AS INT))), '') AS body
        FROM weather_files),
    split AS (
        SELECT file_id, station_id, regexp_split_to_array(regexp_replace(body, '^ï»¿', ''), '\r?\n') AS lines
        FROM decoded),
    numbered AS (
        SELECT file_id, station_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
    marked AS (
        SELECT *, contains(line, 'Date/Time') OR (contains(line, ',')
            AND {trim_sql("lag(line) OVER (PARTITION BY file_id ORDER BY line_no)")} = '') AS may_be_header
        FROM numbered),
    placed AS (
        SELECT *, coalesce(min(line_no) FILTER (may_be_header) OVER (PARTITION BY file_id), 1) AS header_no
        FROM marked),
    headers AS (
        SELECT file_id, list_transform({_split_fields("line")}, lambda n: {trim_sql("n")}) AS names
        FROM placed WHERE line_no = header_no),
    records AS (
        SELECT file_id, station_id, {_split_fields("line")} AS fields,
            CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INT) AS record_no
        FROM placed WHERE line_no > header_no AND {trim_sql("line")} <> ''),
    typed AS (
        SELECT file_id, record_no, station_id,
            CASE WHEN {_WEATHER_TIME_INDEX} IS NOT NULL THEN {parse_local_time_sql(f"fields[{_WEATHER_TIME_INDEX}]")}
                ELSE try_strptime({_YEAR} || '-' || {_MONTH} || '-' || {_DAY} || ' ' || {_HOUR}, '%Y-%m-%d %H')
                END AS datetime,
            {_parse_measure("Temp (C)", "Temp (°C)")} AS temp_c,
            {_parse_measure("Wind Speed (km/h)", "Wind Spd (km/h)")} AS windspeed_kmh,
            {_parse_measure("Total Precip (mm)", "Precip. Amount (mm)")} AS precip_mm,
            {_parse_measure("Relative Humidity (%)", "Rel Hum (%)")} AS humidity_pct
        FROM records JOIN headers USING (file_id))
    SELECT * FROM typed WHERE datetime IS NOT NULL"""

MAP_ZONES = """
    WITH maps AS (
        SELECT area_id, json_extract(CASE WHEN json_valid(geojson) THEN geojson END, '$.features[*]') AS features
        FROM zone_files),
    numbered AS (
        SELECT area_id, unnest(features) AS feature, CAST(generate_subscripts(features, 1) - 1 AS INT) AS zone_no
        FROM maps)
    SELECT area_id, zone_no, coalesce(feature ->> '$.id', 'zone_' || zone_no) AS zone_id,
        feature ->> '$.properties.zone_name' AS zone_name,
        CAST(feature ->> '$.properties.population' AS BIGINT) AS population,
        CAST(feature ->> '$.properties.commercial_area_pct' AS DOUBLE) AS commercial_area_pct,
        CAST(feature ->> '$.properties.industrial_area_pct' AS DOUBLE) AS industrial_area_pct,
        feature ->> '$.geometry.type' AS geometry_type,
        CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][]) AS coordinates,
        CAST(len(coordinates) AS INT) AS ring_count, CAST(len(flatten(coordinates)) AS INT) AS point_count
    FROM numbered"""
