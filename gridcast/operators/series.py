"""Exact window functions over time series of any length.

A window partitioned by area would sort the largest area in a single task, and an unpartitioned window
would do so for the whole table. Instead, each series is first aggregated by calendar day. Only that
summary, 365 rows per year regardless of sampling rate, goes through a full-series window, which
computes the cumulative state preceding each chunk of the series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    row_number,
)

from gridcast.checkpoints import materialize
from gridcast.functions.clock import to_date
from gridcast.operators.balance import lookup

# Series up to this length (nearly four years of hourly data) are not split.
BLOCK_ROWS = 32_768


def with_series_windows(
    df: DataFrame,
    keys: Sequence[str],
    columns_fn: Callable[[WindowSpec], dict[str, Column]] | None = None,
    *,
    before: int = 0,
    after: int = 0,
    time: str = "datetime",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number the rows of each series in time order and evaluate window expressions over it.

    Adds ``row_no`` (1-based), ``series_rows`` (the series length) and any columns that ``columns_fn``
    builds from the ordered window, which may look ``before`` rows back and ``after`` rows ahead.
    Keys must not be null, and timestamps must be unique within a series.

    A long series is split into blocks of consecutive rows. Each block is padded with the days that
    contain its neighbouring rows, so the result matches a single window over the whole series.
    The input is materialized eagerly because both the block layout and the block contents read it.
    """
    dated_df = materialize(df).withColumn("_day", to_date(col(time)))
    layout_df = lookup(_compute_block_layout(dated_df, keys, before, after, block_rows))
    blocks_df = dated_df.join(layout_df, [*keys, "_day"], "left").withColumn(
        "_block", explode_outer("_blocks")
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        "row_no": coalesce(F.min("_offset").over(unbounded_window), lit(0))
        + row_number().over(block_window),
        "series_rows": coalesce("_total", count("*").over(unbounded_window)),
        **(columns_fn(block_window) if columns_fn else {}),
    }
    unpadded_df = blocks_df.withColumns(new_columns).filter(
        "_block IS NULL OR _block = (row_no - 1) DIV _size"
    )
    return unpadded_df.select(
        *(name for name in df.columns if name not in new_columns), *new_columns
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], time: str, value: Column, output_column: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows of the series, or null if there is none."""
    dated_df = df.withColumns({"_day": to_date(col(time)), "_value": value})
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = dated_df.groupBy(*keys, "_day").agg(
        F.max(F.max("_value")).over(prior_days_window).alias("_carried")
    )
    return dated_df.join(prior_max_df, [*keys, "_day"]).select(
        *df.columns,
        greatest("_carried", F.max("_value").over(intraday_window)).alias(
            output_column
        ),
    )


def _compute_block_layout(
    dated_df: DataFrame, keys: Sequence[str], before: int, after: int, block_rows: int
) -> DataFrame:
    """For each day of a long series, compute its row offset and the blocks that need its rows.

    The block size is at least the series' largest daily row count, which limits how often a day is replicated.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("_day")
    series_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_counts_df = dated_df.groupBy(*keys, "_day").agg(count("*").alias("_rows"))
    layout_df = daily_counts_df.withColumns(
        {
            "_offset": F.sum("_rows").over(cumulative_window) - col("_rows"),
            "_total": F.sum("_rows").over(series_window),
            "_size": greatest(F.max("_rows").over(series_window), lit(block_rows)),
        }
    )
    first_block = f"greatest(_offset - {after}, 0) DIV _size"
    last_block = f"(least(_offset + _rows + {before}, _total) - 1) DIV _size"
    return layout_df.filter("_total > _size").selectExpr(
        *keys,
        "_day",
        "_offset",
        "_total",
        "_size",
        f"sequence({first_block}, {last_block}) _blocks",
    )
