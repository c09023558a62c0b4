"""Publish dashboard feeds of new staging rows and the latest actual per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.clock import seconds_between
from gridcast.plans.actuals import get_latest_actual
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import upsert_into
from gridcast.streaming.runner import start

NEW_ROWS_FOLDER = "new_rows"
NEW_ROW_SCHEMA = """load_id bigint, area_id bigint, datetime timestamp_ntz, load_mw double, source string,
    inserted_at timestamp_ntz, delay_seconds bigint"""


def publish_new_rows(
    load_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each staging row to a Parquet sink exactly once, along with its ingestion latency."""
    latency = (
        seconds_between(col("datetime"), col("inserted_at"))
        .cast("bigint")
        .alias("delay_seconds")
    )
    output_df = load_df.select(
        "load_id", "area_id", "datetime", "load_mw", "source", "inserted_at", latency
    )
    writer = output_df.writeStream.format("parquet").option(
        "path", warehouse.path(NEW_ROWS_FOLDER)
    )
    return start(writer, warehouse, "new-rows", trigger_interval)


def read_published_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(NEW_ROW_SCHEMA).parquet(
        warehouse.path(NEW_ROWS_FOLDER)
    )


def publish_latest_actuals(
    load_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the areas updated by each micro-batch into ``latest_actuals``. Streaming state is one row per area."""

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        upsert_into(warehouse.table("latest_actuals"), updates_df)

    writer = (
        get_latest_actual(load_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(writer, warehouse, "latest-actuals", trigger_interval)
