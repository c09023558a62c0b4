"""Test serving options, argument validation and coverage reports on handcrafted series."""

import pytest

from gridcast.plans import actuals, predictions, runs
from tests.builders import HOUR, NOW, make_df, ts, values

DAY = ts("2025-01-15")


@pytest.fixture(scope="module")
def load(spark):
    return make_df(
        spark,
        "stg_load",
        [
            (hour, 1, DAY + hour * HOUR, 500.0 + hour)
            for hour in (0, 1, 2, 5, 6, 8, 12, 23)
        ],
    )


@pytest.fixture(scope="module")
def log(spark):
    run_specs = [
        ("H1", "2025-01-14", "boosted_trees", 40.0),
        ("H1", "2025-01-15", "linear", 70.0),
        ("H2", "2025-01-10", "linear", 1.0),
    ]
    rows = [
        (
            pred_id,
            1,
            DAY,
            600.0,
            rmse,
            5.0,
            horizon,
            "v2.0",
            ts(run_at),
            False,
            algorithm,
            True,
            False,
        )
        for pred_id, (horizon, run_at, algorithm, rmse) in enumerate(run_specs, 1)
    ]
    return make_df(spark, "model_predictions", rows)


def test_ranges_are_inclusive_and_accept_iso_strings(load):
    def get_load_values(**options):
        return values(actuals.get_actuals_in_range(load, NOW, **options), "load_mw")

    assert get_load_values(start="2025-01-15T01:00:00Z", end="2025-01-15 05:00") == [
        501,
        502,
        505,
    ]
    assert get_load_values(end="2025-01-22T13:00+01:00") == [512, 523]
    assert get_load_values(limit=1) == [523]


@pytest.mark.parametrize(
    "options",
    [{"start": "yesterday"}, {"end": "2025-13-01"}, {"limit": 10_001}, {"limit": 0}],
)
def test_rejects_invalid_dates_and_limits(load, log, options):
    with pytest.raises(ValueError):
        actuals.get_actuals_in_range(load, NOW, **options)
    with pytest.raises(ValueError):
        predictions.get_predictions_in_range(log, NOW, **options)


def test_rejects_long_periods_and_unknown_horizons(load, log):
    with pytest.raises(ValueError, match="365"):
        actuals.summarize_load(load, NOW, 366)
    with pytest.raises(ValueError, match="horizon"):
        predictions.get_predictions_in_range(log, NOW, "7d")


def test_selects_latest_run_per_horizon(log):
    assert values(predictions.get_predictions_in_range(log, NOW), "pred_id") == [2, 3]
    assert values(
        predictions.get_predictions_in_range(log, NOW, "h1", latest_run_only=False),
        "pred_id",
    ) == [1, 2]


def test_all_predictions_and_forecast_vs_actual_are_not_truncated(spark):
    minute, day = HOUR / 60, 24 * HOUR
    times = [NOW - 5 * step * minute for step in range(1500)]
    load_df = make_df(
        spark, "stg_load", [(n, 1, time, 500.0 + n) for n, time in enumerate(times)]
    )
    prediction_rows = [
        (n, 1, time - day, 400.0 + n, None, None, "H1", None, NOW)
        for n, time in enumerate(times)
    ]
    predictions_df = make_df(spark, "model_predictions", prediction_rows)
    assert predictions.get_all_predictions(predictions_df, NOW).count() == 1500
    assert (
        predictions.forecast_vs_actual_at_target(load_df, predictions_df, NOW)
        .filter("actual - predicted = 100")
        .count()
        == 1500
    )


def test_configuration_filters_apply_only_when_given(log):
    def get_prediction_ids(**options):
        return values(predictions.get_predictions_by_config(log, **options), "pred_id")

    assert get_prediction_ids() == [1, 2, 3]
    assert get_prediction_ids(algorithm="linear", horizon="h2") == [3]
    assert (
        get_prediction_ids(use_weather=False)
        == get_prediction_ids(start="2025-01-16")
        == []
    )


def test_newer_algorithm_supersedes_older_unless_ranked_by_algorithm(log):
    day_ahead_df = log.filter("forecast_horizon = 'H1'")
    assert values(runs.rank_variants(day_ahead_df), "position", "label") == [
        (1, "linear (W)")
    ]
    by_algorithm_df = runs.rank_variants(day_ahead_df, by_algorithm=True)
    assert values(by_algorithm_df, "position", "label") == [
        (1, "boosted trees (W)"),
        (2, "linear (W)"),
    ]
