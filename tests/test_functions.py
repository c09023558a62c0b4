"""Test column expressions against hand-computed values and Python's own parsers.

The malformed input strings are synthetic.
"""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from gridcast.functions import calendar, clock, grades, metrics, text, weather
from gridcast.operators.columns import alias_columns
from tests.builders import make_df, ts


def evaluate_column_function(spark, data_type, inputs, function):
    df = make_df(spark, f"position int, value {data_type}", enumerate(inputs))
    return [
        row[1]
        for row in sorted(df.select("position", function(col("value"))).collect())
    ]


def assert_function_outputs(spark, data_type, function, expected):
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, data_type, expected, function)
            )
        )
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    valid_cases = {
        "+1020": 1020.0,
        " 1.2e3\t": 1200.0,
        "-.5": -0.5,
        "7.": 7.0,
        "1E-400": 0.0,
    }
    long_input = "9" * 50_000 + "x"
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1,204.5",
        "812 MW",
        "1e999",
        "1d",
        "0x10",
        "1 2",
        "١٢",
        long_input,
    ]
    assert_function_outputs(
        spark,
        "string",
        text.to_number,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_local_times_are_parsed_strictly(spark):
    valid_inputs = [
        "2024-02-29",
        "2025-01-01 23:59",
        "2025-01-01T00:00:59",
        " 2024-03-10 02:30\r\n",
    ]
    invalid_inputs = [
        "2025",
        "2025-02-29",
        "2025-1-1",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
        "2025-01-01 10:00Z",
        "",
    ]
    expected = {
        **{value: ts(value.strip()) for value in valid_inputs},
        **dict.fromkeys(invalid_inputs),
    }
    assert_function_outputs(spark, "string", text.to_local_time, expected)


def test_offset_timestamps_are_converted_to_utc(spark):
    expected = {
        "2025-01-01T00:10:00Z": ts("2025-01-01 00:10"),
        "2025-01-01 00:10+05:30 ": ts("2024-12-31 18:40"),
        "2025-01-01 23:00:05-03:30": ts("2025-01-02 02:30:05"),
        "2025-01-01": ts("2025-01-01"),
        "2025-01-01Z": None,
        "2025-01-01 00:10+0530": None,
    }
    assert_function_outputs(spark, "string", text.to_utc_time, expected)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"é$\\', max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=30,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_column_function(
            spark,
            "string",
            lines,
            lambda line: transform(text.split_csv_line(line), text.unquote),
        )
        == records
    )


def test_timestamp_arithmetic_ignores_session_dst_transition(spark):
    dst_gap_time = ts("2024-03-10 02:30:00.5")
    for function, expected in [
        (clock.hour_start, ts("2024-03-10 02:00")),
        (clock.time_label, "Mar 10 02:30"),
        (clock.year_month, "2024-03"),
        (clock.is_full_hour, False),
        (lambda time: clock.plus_hours(time, -24), ts("2024-03-09 02:30:00.5")),
        (
            lambda time: clock.hours_between(
                time, clock.timestamp_lit(ts("2024-03-10 04:00:00.5"))
            ),
            1.5,
        ),
    ]:
        assert_function_outputs(
            spark, "timestamp_ntz", function, {dst_gap_time: expected}
        )


def test_weekdays_seasons_and_peak_hours(spark):
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        calendar.day_of_week,
        {ts("2024-01-07"): 0, ts("2024-01-06"): 6},
    )
    seasons = {2: "Winter", 3: "Spring", 6: "Summer", 9: "Fall", 12: "Winter"}
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        calendar.season,
        {ts(f"2024-{m:02}-01"): name for m, name in seasons.items()},
    )
    peak_flags = {
        ts(f"2024-01-01 {hour:02}:59"): int(hour in (7, 8, 9, 17, 18, 19))
        for hour in range(24)
    }
    assert_function_outputs(
        spark,
        "timestamp_ntz",
        lambda time: calendar.calendar_encodings(time)["is_peak_hour"],
        peak_flags,
    )


def test_weather_features_with_and_without_imputation(spark):
    measurements = [
        (-5.0, None),
        (17.99, 10.0),
        (18.0, 0.0),
        (22.0, 1.0),
        (22.01, 1.0),
        (None, 10.0),
    ]
    df = make_df(
        spark, "temp_c double, windspeed_kmh double, precip_mm double", measurements
    )
    observed = (
        df.select(*alias_columns(**weather.observed_weather_features()))
        .toArrow()
        .to_pydict()
    )
    assert observed["hdd_flag"] == [True, True, False, False, False, None]
    assert observed["cdd_flag"] == [False, False, False, False, True, None]
    assert observed["windchill"][::5] == [-5.0, None]
    imputed = (
        df.select(*alias_columns(**weather.imputed_weather_features()))
        .toArrow()
        .to_pydict()
    )
    assert imputed["windchill"][::5] == [-75.0, 100.0]
    assert (imputed["hdd_flag"][-1], imputed["temp_squared"][-1]) == (False, 100.0)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(10, 12), (20, 18), (30, 33)],
            [(17 / 3) ** 0.5, 7 / 3, 0.915, 49 / 52, 5 * (17 / 3) ** 0.5],
        ),
        ([(0.1, 1.1), (0.1, -0.9), (0.1, 1.1)], [1, 1, None, None, 1000]),
        ([(-1, 0), (1, 0)], [1, 1, 0, None, 0]),
    ],
    ids=["ordinary", "constant actual", "zero mean"],
)
def test_error_metrics(spark, pairs, expected):
    metric_functions = (
        metrics.rmse,
        metrics.mae,
        metrics.r_squared,
        metrics.squared_correlation,
        metrics.scatter_index,
    )
    df = make_df(spark, "actual double, predicted double", pairs)
    result = df.agg(
        *(metric(col("actual"), col("predicted")) for metric in metric_functions)
    ).first()
    assert list(result) == pytest.approx(expected)


def test_bands_and_grades_at_boundary_values(spark):
    load_bands = {
        None: "none",
        0: "none",
        -1: "low",
        99.9: "low",
        100: "medium",
        200: "high",
        300: "peak",
    }
    assert_function_outputs(spark, "double", grades.load_band, load_bands)
    assert_function_outputs(
        spark,
        "double",
        grades.residual_band,
        {0: "none", -9.9: "low", 10: "medium", -25: "high"},
    )
    statuses = {50: "On Target", 60: "Near Target", 60.01: "Below Target", None: None}
    assert_function_outputs(
        spark, "double", lambda error: grades.target_status(error, lit(50)), statuses
    )
    assert_function_outputs(
        spark,
        "double",
        metrics.for_display,
        {2.675: 2.68, 45.12499999999999: 45.13, 45.1249: 45.12},
    )
