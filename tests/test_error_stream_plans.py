"""Check that a forecast error micro-batch looks up the pending rows for its days without shuffling them."""

import re

from gridcast.operators import balance
from gridcast.plans import accuracy
from gridcast.streaming import derived
from tests.builders import make_load_rows, ts, values
from tests.test_plans import configured, plan_of

START = ts("2024-10-01")


def test_multi_day_batch_is_filtered_with_broadcast_semi_join(
    spark, warehouse_with, monkeypatch
):
    load_rows = make_load_rows(1, START, 480)
    prediction_rows = [(*row[:4], None, None, "H1", "v2.0", START) for row in load_rows]
    warehouse = warehouse_with(stg_load=load_rows, model_predictions=prediction_rows)
    plans = []
    original_daily_errors = accuracy.daily_errors

    def spy_daily_errors(forecasts_df, actuals_df):
        plans.extend(map(plan_of, (forecasts_df, actuals_df)))
        return original_daily_errors(forecasts_df, actuals_df)

    monkeypatch.setattr(accuracy, "daily_errors", spy_daily_errors)
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", 10 * balance.NARROW_ROW_BYTES)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        streams = (
            warehouse.table(name).stream() for name in ("model_predictions", "stg_load")
        )
        derived.start_forecast_errors_stream(*streams, warehouse).awaitTermination()
    assert set(re.findall(r"(\w+Join) .*LeftSemi", "".join(plans))) == {
        "BroadcastHashJoin"
    }
    assert values(warehouse.read("daily_forecast_errors"), "pair_count") == [24] * 19
