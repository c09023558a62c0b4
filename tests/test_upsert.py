"""Check that an upsert uses a single shuffle to merge rows and partition them for writing."""

from gridcast.jobs import fact
from gridcast.operators.merge import upsert
from tests.builders import make_load_rows, make_df, ts, values
from tests.test_plans import capture_physical_plans


def test_merging_and_writing_share_one_shuffle(spark, warehouse_with):
    load = make_load_rows(1, ts("2024-10-01"), 1000)
    warehouse = warehouse_with()
    fact.merge(warehouse, make_df(spark, "stg_load", load[:800]))
    plans = capture_physical_plans(
        spark,
        lambda *_: fact.merge(warehouse, make_df(spark, "stg_load", load[700:])),
        None,
    )
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert write_plan.count("Exchange") == 1
    action_counts_df = (
        fact.changes_since(warehouse.table(fact.FACT_TABLE), 1)
        .groupBy("action")
        .count()
    )
    assert values(action_counts_df, "action", "count") == [
        ("inserted", 200),
        ("kept", 700),
        ("updated", 100),
    ]


def test_null_keys_never_match(spark):
    schema = "key int, computed int, edited int"
    target_df, batch_df = (
        make_df(spark, schema, [(None, value, value), (1, value, value)])
        for value in (1, 2)
    )
    merged_df = upsert(target_df, batch_df, ["key"], keep=["edited"])
    assert values(merged_df, *merged_df.columns) == [
        (None, 1, 1),
        (None, 2, 2),
        (1, 2, 1),
    ]
