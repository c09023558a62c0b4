"""Test reports on small tables against hand-computed results."""

from math import sqrt

import pytest
from pytest import approx

from gridcast.queries import accuracy, quality, zones
from tests.builders import HOUR, NOW, ts, values, write_snapshot

DAY = ts("2025-01-10")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns the result as sorted tuples."""

    def run_query(query, where="true", **tables):
        result_df = query(spark, write_snapshot(tmp_path, **tables)).filter(where)
        return values(result_df, *result_df.columns)

    return run_query


def make_hourly_load_rows(start, *loads_mw, area_id=1):
    return [
        (100 * area_id + hour, area_id, start + hour * HOUR, load)
        for hour, load in enumerate(loads_mw)
    ]


def make_prediction_log_rows(*specs):
    """Build prediction log rows for area 1 from (hour, prediction, run number, horizon, version, scatter index) tuples."""

    def make_row(
        pred_id,
        hour,
        predicted_load,
        run_number=0,
        horizon="H1",
        version=None,
        si_pct=None,
    ):
        return (
            pred_id,
            1,
            DAY + hour * HOUR,
            predicted_load,
            None,
            si_pct,
            horizon,
            version,
            DAY + run_number * HOUR,
        )

    return [make_row(pred_id, *spec) for pred_id, spec in enumerate(specs)]


def make_polygon_geojson(*polygons):
    features = (
        f'{{"geometry": {{"type": "Polygon", "coordinates": {rings}}}}}'
        for rings in polygons
    )
    return f'{{"features": [{", ".join(features)}]}}'


def test_run_accuracy(run):
    """Errors are -10, 20 and 20 on actuals of 100, 200 and 300. Duplicate and unmatched rows are excluded."""
    load_rows = [
        *make_hourly_load_rows(DAY + 24 * HOUR, 100, 200, 300, 400),
        (999, 1, DAY + 24 * HOUR, 5000),
    ]
    prediction_rows = make_prediction_log_rows(
        (0, 110),
        (1, 180),
        (2, 280),
        (2, 7000),
        (3, None),
        (4, 500),
        (0, 90, 1),
        (0, 100, 2, "H2"),
    )
    first_run, second_run = run(
        accuracy.run_accuracy, stg_load=load_rows, model_predictions=prediction_rows
    )
    assert first_run[3:] == approx(
        (
            3,
            sqrt(300),
            50 / 3,
            1 - 900 / 20_000,
            17_000**2 / (20_000 * 14_600),
            sqrt(300) / 2,
        )
    )
    assert second_run == (1, "H1", DAY + HOUR, 1, 10, 10, None, None, 10)


def test_model_version_comparison(run):
    """The versions overlap on only two hours. The first version uses its latest non-null prediction per hour."""
    v1_rows = [(0, 150, 0), (1, 207, 0), (2, 300, 0), (0, 101, 1), (1, None, 1)]
    v2_rows = [(0, 104, 2), (1, 196, 2)]
    rows_by_version = {"v1.0": v1_rows, "v2.0": v2_rows, "V2.0": [(2, 1, 3)]}
    prediction_rows = make_prediction_log_rows(
        *(
            (*row, "H1", version)
            for version, rows in rows_by_version.items()
            for row in rows
        )
    )
    result = run(
        accuracy.version_head_to_head,
        stg_load=make_hourly_load_rows(DAY + 24 * HOUR, 100, 200, 300),
        model_predictions=prediction_rows,
    )
    assert result == [(1, "H1", 2, 5, 4, 4, 4, "v2.0")]


def test_degradation_alerts(run):
    """A run that meets the target resets the consecutive breach count; a null scatter index does not."""
    scatter_indices = [(0, 6), (1, 5), (2, 4), (2, 8), (3, None), (4, 9), (5, None)]
    prediction_rows = make_prediction_log_rows(
        *((0, 1, run_number, "H1", None, si) for run_number, si in scatter_indices),
        (0, 1, 0, "H2", None, 6),
    )
    assert run(accuracy.degradation_alerts, model_predictions=prediction_rows) == [
        (1, "H1", DAY, 6, 5, None, 1, False),
        (1, "H1", DAY + 2 * HOUR, 8, 5, 5, 1, False),
        (1, "H1", DAY + 4 * HOUR, 9, 5, 8, 2, True),
    ]


def test_zone_allocation(run):
    prediction_rows = make_prediction_log_rows(
        (0, 999, 0), (0, 200, 1), (0, 999, 1), (1, 600, 1), (2, None, 1)
    )
    tables = {
        "zone_files": [(1, make_polygon_geojson([], []))],
        "stg_load": [
            *make_hourly_load_rows(DAY, 150),
            *make_hourly_load_rows(DAY + 2 * HOUR, 500),
        ],
    }
    result = run(zones.zone_allocation, model_predictions=prediction_rows, **tables)
    allocations = [
        (100, 75, -25, "medium", "high"),
        (300, None, None, "peak", "none"),
        (None, 250, None, "none", "none"),
    ]
    assert result == [
        (1, "H1", DAY + hour * HOUR, zone, *allocations[hour])
        for hour in range(3)
        for zone in (0, 1)
    ]


def test_energy_by_land_use(run):
    populations = [
        (1, "Urban", 10),
        (1, "Urban", 20),
        (1, None, 10),
        (1, "urban", -5),
        (2, "Rural", None),
    ]
    land_use_rows = [
        (zone_id, area_id, None, category, population)
        for zone_id, (area_id, category, population) in enumerate(populations)
    ]
    load_rows = [
        *make_hourly_load_rows(DAY, 400, 800),
        (7, 1, DAY + HOUR / 2, 9000),
        (999, 1, DAY, 9000),
        *make_hourly_load_rows(DAY, 500, area_id=2),
    ]
    assert run(
        zones.energy_by_land_use, stg_load=load_rows, geo_land_use=land_use_rows
    ) == [
        (1, "2025-01", None, 1, 2, 300, 200),
        (1, "2025-01", "Urban", 2, 2, 900, 600),
        (1, "2025-01", "urban", 1, 2, 0, 0),
        (2, "2025-01", "Rural", 1, 1, None, None),
    ]


def test_zone_mapping(run):
    """Cover an unclosed square with a hole, a zone without rings, and a clockwise triangle on the square's right edge."""
    square = [
        [[0, 0], [4, 0], [4, 4], [0, 4]],
        [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]],
    ]
    triangle = [[[4, 0], [4, 4], [8, 0], [4, 0]]]
    expected = {
        (3, 3): (1, 0, "zone_0"),
        (1.5, 1.5): (0, None, None),
        (1, 1.5): (1, 0, "zone_0"),
        (4, 2): (2, 0, "zone_0"),
        (6, 2): (1, 2, "zone_2"),
        (7, 2): (0, None, None),
        (-5e-10, 2): (1, 0, "zone_0"),
        (-2e-9, 2): (0, None, None),
        (None, 2): (0, None, None),
    }
    land_use_rows = [
        (zone_id, 1, *[None] * 6, lat, lon)
        for zone_id, (lon, lat) in enumerate(expected)
    ]
    tables = {
        "geo_land_use": [*land_use_rows, (99, 2, *[None] * 6, 3, 3)],
        "zone_files": [(1, make_polygon_geojson(square, [], triangle))],
    }
    assert [row[2:] for row in run(zones.zone_mapping_build, **tables)] == [
        *expected.values(),
        (0, None, None),
    ]


def test_input_drift(run):
    """Three of four reference loads and one of three recent loads are at most 2. Weather data is missing."""
    load_rows = [
        *make_hourly_load_rows(NOW - 172 * HOUR, 1, 2, 2, 4, 2, 3, 5),
        (7, 1, NOW + HOUR, 9),
        (8, 1, ts("2023-01-20"), 9),
    ]
    load_drift, *weather_drift = run(quality.input_drift_report, stg_load=load_rows)
    assert load_drift == (1, "load_mw", 4, 3, 0, 0.416666667, 1)
    assert [row[2:] for row in weather_drift] == [(0, 0, 3, None, None)] * 3


def test_source_health(run):
    due_at = ts("2025-01-18")
    cases = {
        "failed": (due_at, "ERROR", due_at),
        "never_run": (due_at - HOUR, "PENDING", due_at),
        "stale": (due_at - HOUR, "error", due_at),
        "missing_data": (due_at, "OK", due_at - 2.5 * HOUR),
        "ok": (due_at, None, due_at - 2 * HOUR),
    }
    result = run(
        quality.source_health_alerts,
        grid_areas=[(area_id, None, 7 if area_id else None) for area_id in range(5)],
        etl_watermark=[
            ("report", n, watermark, 0, status)
            for n, (watermark, status, _) in enumerate(cases.values())
        ],
        stg_load=[
            (n, n, time, 500)
            for n, case in enumerate(cases.values())
            for time in (case[2], NOW + HOUR)
        ],
    )
    assert [row[-1] for row in result[:-1]] == list(cases)
    assert result[-1] == ("weather", 7, 4, None, None, None, "no_watermark")
