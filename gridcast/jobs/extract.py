"""Incremental extracts: insert the rows newer than each watermark, then advance the watermarks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.functions.clock import timestamp_lit
from gridcast.jobs import intake
from gridcast.jobs import watermarks as bookkeeping
from gridcast.operators.balance import attach
from gridcast.operators.merge import find_new_rows
from gridcast.plans import staging, watermarks
from gridcast.plans.watermarks import Period
from gridcast.sources.landing import Landing
from gridcast.sources.load_feed import (
    LoadBounds,
    parse_feed,
    parse_and_deduplicate_feed,
)
from gridcast.sources.weather_files import weather_records
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import materialize_batch, insert_new, filter_new_rows

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "feed_quarantine"


def extract_load(
    warehouse: Warehouse, landing: Landing, period: Period, dry_run: bool = False
) -> DataFrame:
    """Ingest the valid load readings from the report pages within each area's period.

    Returns the new rows with their area's ``new_watermark``. A dry run returns the same rows without writing.
    """
    if dry_run:
        pages = intake.preview_reports(warehouse, landing.report_pages())
    else:
        pages = intake.read_reports(
            warehouse, landing.report_pages(), period.now, landing.stray_files("report")
        )
    pages = pages.filter(
        watermarks.in_any_period(warehouse.read("etl_watermark"), "report", period)
    )
    incoming = pages.withColumnRenamed("report_id", "origin_id").withColumn(
        "source", lit("report")
    )
    return _extract(
        warehouse,
        "stg_load",
        "load-extract",
        incoming,
        _make_load_transform(warehouse),
        period,
        dry_run,
    )


def extract_weather(
    warehouse: Warehouse, landing: Landing, period: Period, dry_run: bool = False
) -> DataFrame:
    """Ingest the observations within each station's period. Otherwise behaves like ``extract_load``."""
    watermark_df = warehouse.read("etl_watermark")
    files = materialize(
        watermarks.weather_files_in_period(
            landing.weather_files(), watermark_df, period
        )
    )
    if dry_run:
        records = weather_records(files)
    else:
        records = intake.read_weather(
            warehouse, files, period.now, landing.stray_files("weather")
        )
    incoming = records.filter("in_file_month").withColumn("source", lit("weather"))
    return _extract(
        warehouse,
        "stg_weather",
        "weather-extract",
        incoming,
        staging.weather_to_store,
        period,
        dry_run,
    )


def extract_feed(
    warehouse: Warehouse, feed: DataFrame, period: Period, dry_run: bool = False
) -> DataFrame:
    """Ingest the feed rows within the period for their area and source. Otherwise behaves like ``extract_load``."""
    incoming = (
        parse_feed(feed)
        .withColumnRenamed("feed_id", "origin_id")
        .drop("time_text", "load_text")
    )
    return _extract(
        warehouse,
        "stg_load",
        "feed-extract",
        incoming,
        _make_load_transform(warehouse),
        period,
        dry_run,
    )


def store_feed(warehouse: Warehouse, feed: DataFrame, now: datetime) -> DataFrame:
    """Insert the valid rows of a feed batch, ignoring watermarks so that late-arriving rows backfill gaps."""
    incoming = parse_feed(feed).withColumnRenamed("feed_id", "origin_id")
    return insert_new(
        warehouse.table("stg_load"),
        _make_load_transform(warehouse)(incoming, timestamp_lit(now)),
        "feed",
    ).rows


def validate_feed(warehouse: Warehouse, feed: DataFrame, now: datetime) -> DataFrame:
    """Add a ``verdict`` to every feed row, and append rejected rows with their raw text to ``feed_quarantine``."""
    validated = materialize(parse_and_deduplicate_feed(feed, warehouse.load_bounds))
    rejected = validated.filter("verdict != 'ok'").withColumn(
        "rejected_at", timestamp_lit(now)
    )
    quarantine = warehouse.table(QUARANTINE_TABLE)
    if quarantine.exists:
        rejected = find_new_rows(rejected, quarantine.read(), ["feed_id"])
    log.info("%d feed rows quarantined", quarantine.append(rejected).count)
    return validated


def replay_quarantine(
    warehouse: Warehouse, now: datetime, bounds: LoadBounds | None = None
) -> DataFrame:
    """Revalidate quarantined rows, with ``bounds`` merged over the warehouse's bounds, and insert those that pass.

    Returns each row with its ``outcome``. Only unparseable and out-of-range rows stay in quarantine. If a run
    fails after the insert, a retry picks up the rows it already wrote and reports the same outcomes.
    """
    quarantine = warehouse.table(QUARANTINE_TABLE)
    table = warehouse.table("stg_load")
    bounds = {**warehouse.load_bounds, **(bounds or {})}
    rows = quarantine.read()
    candidates = staging.load_to_store(
        rows.withColumnRenamed("feed_id", "origin_id"), timestamp_lit(now), bounds
    )
    inserted = insert_new(
        table, candidates, "replay", f"{quarantine.version} {sorted(bounds.items())}"
    ).rows
    outcomes = staging.with_replay_outcome(rows, inserted, bounds)
    quarantine.replace(
        outcomes.filter("outcome IN ('unreadable', 'out_of_range')").select(
            *rows.columns
        )
    )
    return outcomes


def _make_load_transform(
    warehouse: Warehouse,
) -> Callable[[DataFrame, Column], DataFrame]:
    return partial(staging.load_to_store, bounds=warehouse.load_bounds)


def _extract(
    warehouse: Warehouse,
    table_name: str,
    writer: str,
    incoming: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    period: Period,
    dry_run: bool,
) -> DataFrame:
    table = warehouse.table(table_name)
    watermark_table = warehouse.table("etl_watermark")
    site_key = table.spec.keys[0]
    in_period = watermarks.in_period(incoming, site_key, watermark_table.read(), period)
    fetched, metrics = materialize_with_metrics(in_period, rows=count("*"))
    log.info("%s: %d rows fetched", writer, metrics["rows"])
    candidates = transform(fetched, timestamp_lit(period.now))
    summary = staging.summarize_by_source(fetched, site_key)

    if dry_run:
        inserted = filter_new_rows(table, materialize_batch(table, candidates))
    else:
        inserted = insert_new(table, candidates, writer).rows
        uncounted = bookkeeping.uncounted(watermark_table, [table], writer)
        advanced_watermarks = watermarks.advanced_marks(
            uncounted, summary, watermark_table.read(), period.now
        )
        bookkeeping.record(warehouse, advanced_watermarks, [table], writer)
    new_watermarks = summary.selectExpr(
        "source_name AS source", f"site_id AS {site_key}", "latest AS new_watermark"
    )
    return attach(inserted, new_watermarks, ["source", site_key]).select(
        *inserted.columns, "new_watermark"
    )
