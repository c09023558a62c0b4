"""Check that both residuals are computed with a single shuffle of the prediction log."""

from gridcast.functions.horizons import HORIZON_HOURS
from gridcast.plans.accuracy import with_residuals
from tests.builders import HOUR, make_df, ts, values
from tests.test_plans import configured, plan_of

START = ts("2024-03-09 02:30")


def test_horizons_are_whole_days():
    assert all(hours % 24 == 0 for hours in HORIZON_HOURS.values())


def test_computes_both_residuals_in_one_shuffle(spark):
    predictions = [
        (1, 1, START, 10.0, "H1"),
        (2, 1, START, 20.0, "H3"),
        (3, 1, START, 30.0, "7d"),
    ]
    predictions += [
        (4, None, START, 40.0, "H1"),
        (5, 1, None, 50.0, "H1"),
        predictions[0],
    ]
    base_schema = "pred_id bigint, area_id bigint, datetime timestamp_ntz, predicted_load_mw double"
    predictions_df = make_df(
        spark, f"{base_schema}, forecast_horizon string", predictions
    )
    readings = [
        (1, START, 100.0),
        (1, START + 24 * HOUR, 200.0),
        (None, START, 300.0),
        (1, None, 400.0),
    ]
    actuals_df = make_df(
        spark, "area_id bigint, datetime timestamp_ntz, load_mw double", readings
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        residuals_df = with_residuals(predictions_df, actuals_df)
        assert plan_of(residuals_df).count("Exchange") == 1
    expected = [
        (1, 90, 190),
        (1, 90, 190),
        (2, 80, None),
        (3, 70, None),
        (4, None, None),
        (5, None, None),
    ]
    assert (
        values(residuals_df, "pred_id", "residual_mw", "target_residual_mw") == expected
    )
