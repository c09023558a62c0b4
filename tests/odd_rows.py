"""A small snapshot of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

from tests.builders import (
    HOUR,
    NOW,
    make_load_rows,
    make_report_page,
    ts,
    make_weather_rows,
)

# This wall-clock time doesn't exist in the test session's time zone (DST gap).
DST_GAP_HOUR = ts("2024-03-10 02:00")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "grid_areas": [
            (1, "Busy", 7, "America/Toronto"),
            (2, "Flat", 7, "America/Phoenix"),
            (3, None, None, "Asia/Kolkata"),
            (4, "Silent", 8, "UTC"),
        ],
        "holiday_dates": [
            (date(2025, 1, 1), "New Year"),
            (date(2025, 1, 1), "New Year"),
            (date(2025, 1, 1), "Année"),
            (date(2025, 1, 16), None),
        ],
        "geo_land_use": [
            (1, 1, "a", "Urban", 300, 0.5, 45.0, 2.0),
            (2, 1, "b", "urban ", 100, 1.0, 0.0, None),
            (3, 1, "c", None, None, None, 0.2, 1.0),
            (4, 1, "d", "Urban", -5, 0.1, 0.3, 4.0),
            (5, 2, "e", "Rural", 0, 0.0, 0.1, 3.0),
            (6, 9, "f", "Rural", 10, 0.3, 0.1, 3.0),
        ],
        "etl_watermark": [
            ("report", 1, ts("2025-01-18 09:00"), 3, "OK", ts("2025-01-19 06:00")),
            ("report", 2, ts("2025-02-01 00:00"), None, None, None),
            ("intertie", 1, ts("2024-01-01 00:00"), 0, "ERROR", None),
            ("weather", 7, ts("2024-12-31 22:00"), 1, "OK", ts("2025-03-01 00:00")),
            ("retired", 99, DST_GAP_HOUR, 1, "OK", None),
        ],
        "stg_load": _make_load_rows(),
        "stg_weather": _make_weather_rows(),
        "model_predictions": _make_prediction_rows(),
        "load_feed": _make_feed_rows(),
        "load_files": _make_load_files(),
        "report_pages": _make_report_pages(),
        "weather_files": _make_weather_files(),
        "zone_files": _make_zone_files(),
    }


def _make_load_rows() -> list[tuple]:
    rows_with_gaps = [
        row
        for i, row in enumerate(make_load_rows(1, ts("2024-11-25"), 1300))
        if not 700 <= i < 712 and i % 97
    ]
    constant_load_rows = [
        (200_000 + i, 2, ts("2024-12-05") + i * HOUR, 800.0, "report", None, None)
        for i in range(1100)
    ]
    return [
        *rows_with_gaps,
        *constant_load_rows,
        (1, 1, ts("2025-01-15 05:00"), 999.9, None, ts("2025-01-19 00:00"), True),
        (
            900_001,
            1,
            ts("2025-01-15 05:00"),
            1.5,
            "Report ",
            ts("2025-01-15 05:00:10"),
            False,
        ),
        (
            900_002,
            1,
            ts("2024-12-24 08:30:10.5"),
            0.0,
            "",
            ts("2025-01-16 00:00"),
            False,
        ),
        (
            900_003,
            1,
            ts("2025-01-22 00:00"),
            3000.0,
            "intertie",
            ts("2025-01-18 06:00:30"),
            False,
        ),
        (
            900_004,
            1,
            ts("2022-12-31 23:30"),
            700.0,
            'a "b",\nc\\N\r',
            ts("2023-01-01 00:00"),
            False,
        ),
        (
            900_005,
            3,
            DST_GAP_HOUR,
            500.0,
            "\\N",
            DST_GAP_HOUR - timedelta(microseconds=1),
            None,
        ),
        (
            900_006,
            3,
            DST_GAP_HOUR + HOUR / 2,
            -20.0,
            " Île ",
            DST_GAP_HOUR + 2 * HOUR,
            None,
        ),
        (900_007, 3, ts("2024-03-10 04:30:00.000001"), 2500.01, "export", None, None),
        (900_008, 3, ts("2024-03-10 06:30:00.000001"), 1e-7, "export", None, None),
        (
            900_009,
            5,
            ts("2025-01-20 05:30"),
            640.0,
            "fallback",
            ts("2025-01-14 06:00"),
            False,
        ),
        (
            900_010,
            6,
            ts("2025-01-21 00:00"),
            640.0,
            "fallback",
            ts("2025-01-14 06:00:30"),
            False,
        ),
    ]


def _make_weather_rows() -> list[tuple]:
    return [
        *make_weather_rows(7, ts("2024-12-01"), 1000),
        (
            1,
            7,
            ts("2024-12-10 03:00"),
            None,
            None,
            None,
            None,
            None,
            ts("2025-01-17 00:00"),
        ),
        (2, 7, ts("2024-12-24 08:30:10.5"), 99.9, -1.0, -0.1, 101.0, "weather", None),
        (
            3,
            7,
            ts("2025-01-15 05:00"),
            18.0,
            None,
            0.0,
            0.0,
            "weather",
            ts("2025-01-15 06:00"),
        ),
        (4, 9, DST_GAP_HOUR, None, 150.0, None, 100.0, "weather", None),
    ]


def _make_prediction_rows() -> list[tuple]:
    ids, rows = count(100), []
    runs = [
        (1, "H1", "2025-01-14 04:00", "v1.0", 50.0, 5.0, None, None, None),
        (1, "H1", "2025-01-15 04:00", "v2.0", 60.0, 5.1, "boosted_trees", True, False),
        (1, "H1", "2025-01-15 09:00", "v2.0", 60.0, None, "a_b_c", True, True),
        (1, "H1", "2025-01-16 04:00", "v2.0", 60.01, 8.0, "", False, True),
        (1, "H2", "2025-01-15 04:00", "v2.0", 0.0, 7.005, "linear", False, False),
        (1, "H3", None, None, None, 20.0, "boosted_trees", True, False),
        (1, "h1", "2025-01-19 04:00", "v2.0", -1.0, 20.0, "boosted_trees", True, False),
        (1, None, None, "v2.0", 10.0, 20.0, "boosted_trees", True, None),
        (2, "H1", "2025-01-15 04:00", "v1.0", None, 9.0, None, None, None),
        (2, "H1", "2025-01-16 04:00", "v2.0", 45.125, 9.5, "random_forest", True, True),
        (4, "H1", "2025-01-16 04:00", "v2.0", 20.0, 2.0, "linear", True, False),
    ]
    for area_id, horizon, run_at, version, rmse, scatter_index, *config in runs:
        for step in (0, 1, 2, 2, 3, 30):
            predicted_load = None if step == 1 else 900.0 + 7 * step
            timestamp = ts("2025-01-14 03:00") + step * HOUR
            run_metadata = (
                rmse,
                scatter_index,
                horizon,
                version,
                run_at and ts(run_at),
                False,
                *config,
            )
            rows.append((next(ids), area_id, timestamp, predicted_load, *run_metadata))
    rows.append(
        (
            1,
            1,
            ts("2025-01-14 03:00"),
            None,
            60.0,
            5.1,
            "H1",
            "v2.0",
            ts("2025-01-15 04:00"),
        )
    )
    rows.append(
        (2, 3, DST_GAP_HOUR - 24 * HOUR, 0.0, 1.0, 1.0, "H1", "v1.0", DST_GAP_HOUR)
    )
    return rows


def _make_feed_rows() -> list[tuple]:
    raw_records = [
        (1, "report", "2025-01-19 10:00", "abc"),
        (1, "report", "2025-01-19T10:00:00", " +1020 "),
        (1, "fallback", " 2025-01-19 10:00:00\t", "1.2e3"),
        (1, "report", "2025-01-19 10:30:10", "300"),
        (1, "report", "2025-01-19 23:59:59", "3000.01"),
        (1, "report", "2025-01-20", "3000"),
        (1, "report", "2024-12-24 09:00", "1000."),
        (1, "report", "2025-01-15 05:00", ".9e3"),
        (1, "Report ", "2025-01-19 07:00", "299.99"),
        (1, None, "2025-01-19 12:00", "700"),
        (2, "report", "2025-01-25 00:00", "700"),
        (3, "export", "2024-03-10 02:15", "800"),
        (3, "export", "2025-01-19 08:00", "800"),
        (3, "export", "2025-02-30 08:00", "1e999"),
        (3, "export", "2025-01-19 24:00", "1,204.5"),
        (3, "export", "2025-01-19 09:00Z", "NaN"),
        (3, "export", None, None),
    ]
    rows = [
        (feed_id, *record, NOW - HOUR) for feed_id, record in enumerate(raw_records, 1)
    ]
    return [*rows, rows[1], rows[1], rows[-1]]


def _make_load_files() -> list[tuple]:
    dst_overlap_csv = (
        '\ufeff"zone, name",Date,timestamp,load,consumption\r\n'
        '"a, b",x,2024-11-03T05:30:00Z,1,"901"\r\n'
        "a,x,2024-11-03 01:30-05:00,1,902,surplus\r\n"
        " \r\n"
        "a,x,2024-11-03 11:00+05:30,1,903\r\n"
        "a,x,2024-11-03 09:00\r\n"
        "a,x,2022-06-01,1,904"
    )
    padded_header_csv = " Hour ,NS_Limit, ns \n2025-01-19 15:00,1,400\n2025-01-15 05:00,1,-30\n2025-01-15 06:00,,20\n"
    files = [
        (1, "export", "b.csv", dst_overlap_csv),
        (
            1,
            "export",
            "B.csv",
            "datetime,load\n2025-01-19 20:00,12\n2025-01-19 20:00,950\n2025-01-19 21:00,951\n",
        ),
        (1, "export", "a.csv", "datetime,load,load\n2025-01-19 21:00,952,953\n"),
        (1, "export", "a.csv.tmp", "datetime,load\n2025-01-19 22:00,954\n"),
        (
            3,
            "export",
            "c.csv",
            "Datetime,Load\n2024-03-09 20:45,960\n2024-03-10 02:30,961\n",
        ),
        (9, "export", "d.csv", "Datetime,Load\n2024-03-10 02:30,962\n"),
        (2, "export", "e.csv", " datetime,load\n2025-01-19 22:00,954\n"),
        (2, "export", "f.csv", " \n"),
        (2, "export", "g.csv", None),
        (2, "export", "h.csv", "Date,Load"),
        (2, "other", "i.csv", "Date,Load\n2025-01-01,1"),
        (1, "intertie", "j", padded_header_csv),
        (
            1,
            "intertie",
            "k",
            "Date,Trans_Load\n2025-01-22,350\n2025-01-15 05:00,77\n2025-01-15 07:00Z,1\n",
        ),
        (2, "intertie", "l", "Date,NS\n2024-12-06,10\n2024-12-07,20\n"),
        (2, "intertie", "m", "<html>busy</html>"),
    ]
    return [(file_id, *file[:3], NOW, file[3]) for file_id, file in enumerate(files, 1)]


def _make_report_pages() -> list[tuple]:
    noisy_html = (
        '<p>Net Load 5</p><TABLE id="t"><TR class="r">\n<TH><b>Net</b>&nbsp;\nLoad</TH><TD> 900 </TD></TR>'
        "<tr><td>Net Load (now)</td><td><i>1,100</i>.5</td></tr><tr><td>Net Load</td><td>n/a</td></tr>"
        "<tr><td>net load</td><td>1</td></tr><tr></tr><tr><td>Net Load</td></tr></TABLE>"
        "<table><tr><td>Last Updated: x Updated: 19-Jan-25 14:30:16</td></tr>"
        "<tr><td>Last Updated: 30-Feb-25 10:00:00</td></tr></table>"
    )
    pages = [
        (1, noisy_html),
        (1, make_report_page("777", "19-Jan-25 14:30:16")),
        (1, make_report_page("5", "19-Jan-25 22:00:00")),
        (1, make_report_page("780", "19-Jan-25 16:00:00")),
        (1, make_report_page("781", "18-Jan-25 09:59:59")),
        (2, make_report_page("782", "19-Jan-25 22:10:00")),
        (3, make_report_page("783")),
        (3, make_report_page("784", "10-Mar-24 02:10:00")),
        (4, make_report_page("12", "19-Jan-25 10:00:00")),
        (4, "<html><h1>Busy</h1></html>"),
        (4, None),
    ]
    return [
        (report_id, area_id, ts("2025-01-19 12:00:01"), html)
        for report_id, (area_id, html) in enumerate(pages, 1)
    ]


def _make_weather_files() -> list[tuple]:
    csv_with_preamble = (
        '"Station","Île, East"\r\n \r\n"Year","Month","Day","Hour (LST)","Dew Point Temp (°C)", Temp (C) \r\n'
        '"2025","1","15","5","1","2.5"\r\n2025,01,16,07:45,1,M\r\n\r\n'
        "2025,1,16,24,1,3\r\n2024,12,31,23,1,4\r\n2025,1,17,0"
    )
    revised_csv = "Date/Time (LST),Temp (°C),Wind Spd (km/h),Rel Hum (%)\n2025-01-16 07:00,9,9,9\n2025-01-20 03:00,1,2,3\n"
    files = [
        (7, date(2025, 1, 1), csv_with_preamble.encode("latin-1")),
        (7, date(2025, 1, 1), revised_csv.encode("latin-1")),
        (
            8,
            date(2025, 1, 1),
            "\ufeffDate,Temp (°C),Total Precip (mm)\n2025-01-19 07:00,1,0.2\n".encode(),
        ),
        (8, date(2024, 3, 1), b"Year,Month,Day,Time,Temp (C)\n2024,3,10,02:00,-4\n"),
        (8, date(2024, 4, 1), b"Year,Month,Temp (C)\n2024,4,5\n"),
        (8, date(2024, 5, 1), b""),
        (8, date(2024, 6, 1), None),
    ]
    return [
        (file_id, station_id, month, NOW, content)
        for file_id, (station_id, month, content) in enumerate(files, 1)
    ]


def _make_zone_files() -> list[tuple]:
    geojson = """{"type": "FeatureCollection", "name": "districts", "features": [
        {"type": "Feature", "id": "d", "bbox": [0, 0, 1, 1],
         "properties": {"zone_name": "\\u00cele", "population": 5, "note": {"a": [1]}, "horizon": "old"},
         "geometry": {"coordinates": [[[0, 0], [1.25, 0], [0, 1e-3]], [[0.1, 0.1]]], "type": "Polygon"}},
        {"id": null, "properties": null, "geometry": null},
        {"id": "d", "properties": {"commercial_area_pct": 18}, "geometry": {"type": "Polygon"}}]}"""
    return [
        (1, geojson),
        (2, '{"features": [{}]}'),
        (3, geojson[:-1]),
        (4, '{"features": []}'),
        (5, None),
        (8, geojson),
    ]
