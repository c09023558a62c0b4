"""Test the physical plan properties that jobs rely on to run at scale."""

import re
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from gridcast.operators import balance
from gridcast.operators.series import with_series_windows
from gridcast.queries import serving, zones
from tests.builders import values


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(spark, query, data_dir):
    """Run a query and return the physical plan of each execution, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    settings = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(spark, settings):
        query(spark, data_dir).collect()
    spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    executions = status_store.executionsList().takeRight(50)
    query_executions = (
        execution
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == job_description
    )
    return [
        execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        for execution in query_executions
    ]


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (serving.recent_actuals, "WindowGroupLimit.*dense_rank.*Partial"),
        (serving.data_explorer, "WindowGroupLimit.*dense_rank.*Partial"),
        (zones.zone_map_export, "BroadcastHashJoin.*LeftSemi"),
        (zones.zone_allocation, "BroadcastHashJoin.*LeftSemi"),
    ],
)
def test_staging_is_filtered_before_first_shuffle(spark, small_dir, query, step):
    plans = "".join(capture_physical_plans(spark, query, small_dir))
    assert re.search(rf"{step}.*\n((?!.*Exchange).*\n)*.*FileScan.*stg_load", plans)


def test_predicate_pushdown_column_pruning_and_pre_shuffle_limits(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        summary_plan = plan_of(serving.load_summary(spark, small_dir))
        by_config_plan = plan_of(serving.predictions_by_config(spark, small_dir))
    assert "GreaterThanOrEqual(datetime,2024-12-21T06:00)" in summary_plan
    assert (
        "ReadSchema: struct<load_id:bigint,area_id:bigint,datetime:timestamp_ntz,load_mw:double>"
        in summary_plan
    )
    assert "partial_min_by" in summary_plan
    assert "EqualTo(model_algorithm,boosted_trees)" in by_config_plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", by_config_plan)


def test_skewed_series_is_distributed_across_tasks(spark):
    datetime_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * id AS datetime"
    df = spark.range(200_000).selectExpr(
        "IF(id % 10 > 0, 0, id % 1000) AS area_id", datetime_expr
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = with_series_windows(
            df, ["area_id"], block_rows=2000
        ).withColumn("task", spark_partition_id())
        assert (
            max(values(partitioned_df.groupBy("task").count(), "count")) < 200_000 / 4
        )


@pytest.mark.parametrize("prepare", ["attach", "lookup"])
def test_uses_skew_join_when_summary_is_too_large_to_broadcast(
    spark, prepare, monkeypatch
):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    summary_df = df.groupBy("key").agg(F.max("value").alias("top"))
    monkeypatch.setattr(balance, "MAX_BROADCAST_BYTES", 1000)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_settings):
        if prepare == "attach":
            joined_df = balance.attach(df, summary_df, ["key"])
        else:
            joined_df = df.join(balance.lookup(summary_df), "key")
        totals_df = joined_df.groupBy("key").agg(count_if(col("value") == col("top")))
        assert len(totals_df.collect()) == 2501
    assert "skew=true" in plan_of(totals_df)


def test_broadcasts_only_when_size_check_passes(spark):
    df, keys_df = spark.range(100), spark.range(3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(df.join(balance.lookup(keys_df), "id"))
        assert "Broadcast" in plan_of(balance.filter_by_keys(df, keys_df, at_most=3))
        assert "Broadcast" not in plan_of(
            balance.filter_by_keys(df, keys_df, at_most=10**9)
        )
