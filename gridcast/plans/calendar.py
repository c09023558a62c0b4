"""The hourly calendar dimension and holidays."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, year

from gridcast.functions.calendar import calendar_fields, season
from gridcast.functions.clock import timestamp_lit, to_date, hour_start, plus_hours
from gridcast.operators.columns import alias_columns

CALENDAR_START = datetime(2023, 1, 1)
CALENDAR_END = datetime(2026, 12, 31, 23)


def build_hour_spine(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Generate one ``datetime`` row per hour from ``start`` to ``end`` inclusive, using 24-hour days."""
    num_hours = (end - start) // timedelta(hours=1) + 1
    return spark.range(num_hours).select(
        plus_hours(timestamp_lit(start), col("id")).alias("datetime")
    )


def build_dim_date(
    holidays: DataFrame, start: datetime = CALENDAR_START, end: datetime = CALENDAR_END
) -> DataFrame:
    """Build the calendar dimension: one row per hour with calendar fields, season and holiday."""
    spine_df = build_hour_spine(holidays.sparkSession, start, end)
    return with_calendar(
        spine_df.withColumns(calendar_fields(col("datetime"))), holidays
    )


def with_dim_date(rows: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Left join the calendar dimension on ``datetime`` truncated to the hour. Rows outside its range get nulls."""
    lookup_df = dim_date_df.withColumnRenamed("datetime", "_hour")
    return rows.join(
        lookup_df, hour_start(col("datetime")) == col("_hour"), "left"
    ).drop("_hour")


def with_calendar(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add year, season and holiday columns by date, so rows that are not on the hour are also covered."""
    timestamp = col("datetime")
    return with_holidays(
        rows.select(
            "*", *alias_columns(year=year(timestamp), season=season(timestamp))
        ),
        holidays,
    )


def with_holidays(
    rows: DataFrame, holidays: DataFrame, time: str = "datetime"
) -> DataFrame:
    """Set ``is_holiday`` and ``holiday_name`` by the date of ``time``, using each date's first name in sort order."""
    # Deduplicate to one row per date, so the broadcast size is bounded by the calendar.
    holiday_dates_df = holidays.groupBy("holiday_date").agg(
        F.min("holiday_name").alias("_name")
    )
    joined_df = rows.join(
        broadcast(holiday_dates_df), to_date(col(time)) == col("holiday_date"), "left"
    )
    holiday_columns = {
        "is_holiday": col("holiday_date").isNotNull(),
        "holiday_name": col("_name"),
    }
    return joined_df.withColumns(holiday_columns).drop("holiday_date", "_name")
