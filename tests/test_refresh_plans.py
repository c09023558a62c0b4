"""Check that a refresh filters to the affected days without shuffling the source tables."""

import re
from datetime import date, timedelta

from pyspark.sql.functions import col

from gridcast.jobs import fact
from gridcast.operators import balance
from tests.builders import make_load_rows, make_df, ts, make_weather_rows
from tests.compare import assert_same_rows
from tests.test_plans import configured, capture_physical_plans

START = ts("2024-10-01")


def test_day_filter_matches_semi_join(spark):
    days = [None, *(date(1969, 9, 1) + timedelta(offset) for offset in range(300))]
    df = make_df(
        spark,
        "site bigint, day date",
        [(site, day) for site in (None, 1, 2) for day in days] * 2,
    )
    keys_df = make_df(
        spark,
        "site bigint, day date",
        [(site, day) for site in (None, 1) for day in days[::3]] * 2,
    )
    assert_same_rows(
        balance.build_day_filter(keys_df)(df, col("day")),
        df.join(keys_df, ["site", "day"], "left_semi"),
    )


def test_refresh_uses_broadcast_semi_join_when_day_keys_exceed_broadcast_limit(
    spark, warehouse_with, monkeypatch
):
    load = make_load_rows(1, START, 960)
    weather = make_weather_rows(7, START, 960)
    warehouse = warehouse_with(
        stg_load=load[::2], stg_weather=weather, grid_areas=[(1, "a", 7, "UTC")]
    )
    fact.build(warehouse)
    warehouse.table("stg_load").append(make_df(spark, "stg_load", load[1::2]))
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", 10 * balance.NARROW_ROW_BYTES)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = "".join(
            capture_physical_plans(spark, lambda *_: fact.refresh(warehouse), None)
        )
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plans)) == {"BroadcastHashJoin"}


def test_initial_build_derives_columns_after_final_shuffle(spark, warehouse_with):
    load = make_load_rows(1, START, 48)
    weather = make_weather_rows(7, START, 48)
    warehouse = warehouse_with(
        stg_load=load, stg_weather=weather, grid_areas=[(1, "a", 7, "UTC")]
    )
    (write_plan,) = (
        plan
        for plan in capture_physical_plans(
            spark, lambda *_: fact.build(warehouse), None
        )
        if "WriteFiles" in plan
    )
    after_shuffle, _, before_shuffle = write_plan.partition(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert (
        "AS windchill" in after_shuffle
        and before_shuffle
        and "windchill" not in before_shuffle
    )
