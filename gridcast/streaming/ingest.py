"""Streaming ingestion into the staging tables.

Rows are deduplicated against the target table rather than within a watermark. Late data is never
dropped, no streaming state accumulates, and replaying a micro-batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from gridcast.checkpoints import materialize
from gridcast.operators.columns import alias_columns
from gridcast.operators.merge import find_new_rows
from gridcast.plans import staging
from gridcast.sources.landing import Landing
from gridcast.sources.load_feed import parse_feed
from gridcast.sources.weather_files import weather_records
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import insert_new
from gridcast.streaming.runner import start


def ingest_load(
    feed_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest valid rows from a feed stream and record per-batch row counts in ``load_ingest_ledger``."""
    query_name = "ingest-load"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_feed(batch_df, warehouse.load_bounds).withColumnRenamed(
            "feed_id", "origin_id"
        )
        staging_df = staging.load_to_store(
            parsed_df, col("received_at"), warehouse.load_bounds
        )
        inserted_count = insert_new(
            warehouse.table("stg_load"), staging_df, query_name, batch_id
        ).count
        is_valid = col("verdict") == "ok"
        metrics = alias_columns(
            batch_id=lit(batch_id).cast("bigint"),
            inserted_rows=lit(inserted_count).cast("bigint"),
            skipped_rows=count_if(is_valid) - inserted_count,
            rejected_rows=count_if(~is_valid),
        )
        warehouse.table("load_ingest_ledger").append_once(
            parsed_df.agg(*metrics), query_name, batch_id
        )

    return start(
        feed_df.writeStream.foreachBatch(process_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def ingest_weather(
    files_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    landing: Landing | None = None,
) -> StreamingQuery:
    """Ingest records from a stream of station files and record per-file row counts in ``weather_ingest_ledger``.

    If the stream's ``landing`` source is provided, files that the stream skips are also recorded in the ledger.
    """
    query_name = "ingest-weather"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_table = warehouse.table("weather_ingest_ledger")
        records_df = materialize(weather_records(batch_df))
        staging_df = staging.weather_to_store(
            records_df.filter("in_file_month"), col("fetched_at")
        )
        inserted_df = insert_new(
            warehouse.table("stg_weather"), staging_df, query_name, batch_id
        ).rows
        if landing:
            batch_df = batch_df.unionByName(
                find_new_rows(
                    landing.unstreamed_weather_files(), ledger_table.read(), ["file_id"]
                )
            )
        ledger_table.append_once(
            _build_weather_ledger(batch_df, records_df, inserted_df),
            query_name,
            batch_id,
        )

    return start(
        files_df.writeStream.foreachBatch(process_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def _build_weather_ledger(
    files_df: DataFrame, records_df: DataFrame, inserted_df: DataFrame
) -> DataFrame:
    read_stats_df = records_df.groupBy("file_id").agg(
        *alias_columns(
            record_count=count("*"), outside_month=count_if(~col("in_file_month"))
        )
    )
    insert_stats_df = inserted_df.groupBy(col("origin_id").alias("file_id")).agg(
        *alias_columns(inserted_rows=count("*"), latest_inserted=F.max("datetime"))
    )
    count_columns = ["record_count", "outside_month", "inserted_rows"]
    joined_df = (
        files_df.select("file_id", "station_id")
        .join(read_stats_df, "file_id", "left")
        .join(insert_stats_df, "file_id", "left")
    )
    return joined_df.fillna(0, count_columns).selectExpr(
        "file_id",
        "station_id",
        *count_columns,
        "record_count - outside_month - inserted_rows AS skipped_rows",
        "latest_inserted",
    )
