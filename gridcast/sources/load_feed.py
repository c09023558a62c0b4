"""Parse and validate the raw load feed, whose times and loads are strings and whose rows may be redelivered."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from gridcast.functions import text
from gridcast.operators.columns import require_columns, with_columns_evaluated_once

# Loads outside this inclusive range, in MW, are treated as meter or transmission errors.
PLAUSIBLE_LOAD_MW = (300, 3000)

# Per-source (min, max) overrides of the plausible load range.
LoadBounds = Mapping[str, tuple[float, float]]


def is_plausible_load(
    load_column: str = "load_mw", bounds: LoadBounds | None = None
) -> Column:
    """Check a load against the bounds for its ``source`` (exact match), falling back to the default range."""
    in_range = col(load_column).between(*PLAUSIBLE_LOAD_MW)
    for source, (low, high) in (bounds or {}).items():
        if not low <= high:
            raise ValueError(
                f"the bounds of {source!r} must rise, not go from {low} to {high}"
            )
        in_range = when(
            col("source") == source, col(load_column).between(low, high)
        ).otherwise(in_range)
    return in_range


def parse_feed(feed_df: DataFrame, bounds: LoadBounds | None = None) -> DataFrame:
    """Add ``datetime``, ``load_mw`` and a validation status (``verdict``) to each row. Also supports streams."""
    require_columns(feed_df, "time_text", "load_text")
    parsed_df = with_columns_evaluated_once(
        feed_df,
        datetime=text.to_local_time(col("time_text")),
        load_mw=text.to_number(col("load_text")),
    )
    validation_status = (
        when(col("datetime").isNull(), "bad_time")
        .when(col("load_mw").isNull(), "bad_load")
        .when(~is_plausible_load(bounds=bounds), "out_of_range")
        .otherwise("ok")
    )
    return parsed_df.withColumn("verdict", validation_status)


def parse_and_deduplicate_feed(
    feed_df: DataFrame, bounds: LoadBounds | None = None
) -> DataFrame:
    """Return one parsed row per ``feed_id`` with its ``deliveries`` count. Redeliveries are exact duplicates."""
    return parse_feed(
        feed_df.groupBy(*feed_df.columns).agg(count("*").alias("deliveries")), bounds
    )
