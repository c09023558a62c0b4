"""Queries for ingestion, staging table maintenance and watermark management."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs import extract, maintenance, seed
from gridcast.jobs.watermarks import bootstrap
from gridcast.plans import watermarks
from gridcast.plans.watermarks import Period
from gridcast.queries import SNAPSHOT_TIME
from gridcast.schemas import LOAD_KEYS, WATERMARK_KEYS
from gridcast.sources.landing import open_landing
from gridcast.sources.load_feed import parse_and_deduplicate_feed
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import VERSION_COLUMNS, get_upsert_action_since

# Intertie flow to a neighbouring grid can be lower than any area's load.
INTERTIE_BOUNDS = {"intertie": (0, 3000)}

_STORED_LOAD_COLUMNS = ("load_mw", "source", "inserted_at", "is_processed")


def seed_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill all sources and return one summary row per source and site with inserted rows."""
    warehouse = Warehouse.over(spark, data_dir)
    return seed.seed_history(warehouse, open_landing(warehouse), seed.SeedOptions(now))


def seed_load_sources(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge exports, report pages and intertie files into load staging by priority and return the inserted rows."""
    warehouse = Warehouse.over(spark, data_dir)
    return seed.seed_load(
        warehouse, open_landing(warehouse), seed.SeedOptions(now)
    ).select(*LOAD_KEYS, *_STORED_LOAD_COLUMNS)


def seed_weather_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill weather staging from the station files and return the inserted rows."""
    warehouse = Warehouse.over(spark, data_dir)
    return seed.seed_weather(
        warehouse, open_landing(warehouse), seed.SeedOptions(now)
    ).drop("weather_id", "origin_id")


def extract_load_daily(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily load extract from report pages and return the inserted rows with their area's new watermark."""
    warehouse = Warehouse.over(spark, data_dir)
    inserted_df = extract.extract_load(warehouse, open_landing(warehouse), Period(now))
    return inserted_df.selectExpr(
        *LOAD_KEYS, "origin_id AS report_id", *_STORED_LOAD_COLUMNS, "new_watermark"
    )


def extract_weather_daily(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily weather extract and return the inserted rows with their station's new watermark."""
    warehouse = Warehouse.over(spark, data_dir)
    return extract.extract_weather(
        warehouse, open_landing(warehouse), Period(now)
    ).drop("weather_id", "origin_id")


def bootstrap_watermarks(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Initialize the tables, create missing watermarks for each source and site, and return all watermarks."""
    return bootstrap(Warehouse.over(spark, data_dir), now).drop(*VERSION_COLUMNS)


def validate_load_feed(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Parse the load feed, quarantine invalid rows and return every row with its validation result."""
    warehouse = Warehouse.over(spark, data_dir)
    validated_df = extract.validate_feed(warehouse, warehouse.read("load_feed"), now)
    return validated_df.select(
        "feed_id", "area_id", "source", "datetime", "load_mw", "verdict", "deliveries"
    )


def insert_ignore_load(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Insert the load feed, keeping the first write per area and timestamp, and return the inserted rows."""
    warehouse = Warehouse.over(spark, data_dir)
    inserted_df = extract.store_feed(warehouse, warehouse.read("load_feed"), now)
    return inserted_df.selectExpr(
        *LOAD_KEYS, "origin_id AS feed_id", *_STORED_LOAD_COLUMNS
    )


def replay_rejected_loads(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest the feed, replay quarantined rows with wider intertie bounds and return each replayed row's outcome."""
    warehouse = Warehouse.over(spark, data_dir)
    extract.store_feed(warehouse, warehouse.read("load_feed"), now)
    extract.validate_feed(warehouse, warehouse.read("load_feed"), now)
    return extract.replay_quarantine(warehouse, now, INTERTIE_BOUNDS).selectExpr(
        "feed_id",
        "area_id",
        "source",
        "datetime",
        "load_mw",
        "verdict AS first_verdict",
        "outcome",
    )


def extract_dry_run(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview the next feed extract, including late-arriving rows that it would permanently skip."""
    warehouse = Warehouse.over(spark, data_dir)
    feed_df = parse_and_deduplicate_feed(warehouse.read("load_feed"))
    return watermarks.dry_run(
        feed_df,
        warehouse.read("etl_watermark"),
        warehouse.read("stg_load"),
        Period(now),
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run an incremental feed extract and return every watermark with its upsert action."""
    warehouse = Warehouse.over(spark, data_dir)
    action = get_upsert_action_since(
        warehouse.table("etl_watermark").version, inserted="created", updated="advanced"
    )
    extract.extract_feed(warehouse, warehouse.read("load_feed"), Period(now))
    return warehouse.read("etl_watermark").select(
        *WATERMARK_KEYS,
        action.alias("action"),
        "last_extracted",
        "rows_inserted",
        "status",
        "updated_at",
    )


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate load staging and return the retained rows with their copy counts and conflict flags."""
    return maintenance.compact_staging(Warehouse.over(spark, data_dir)).drop(
        "origin_id"
    )


def backup_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up load staging as CSV and return the rows restored from that backup alone."""
    warehouse = Warehouse.over(spark, data_dir)
    backup_dir = warehouse.path("backup")
    maintenance.back_up(warehouse, "stg_load", backup_dir)
    return maintenance.restore(warehouse, "stg_load", backup_dir).drop("origin_id")
