"""Load-balancing helpers: skew-tolerant joins, size-checked broadcasts and scan repartitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    unix_date,
    xxhash64,
)

from gridcast.checkpoints import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
# Upper bound on the hash table footprint of a row with a few fixed-width columns.
NARROW_ROW_BYTES = 128
# Number of rows, each a few dozen columns wide, that one task can sort or group in memory.
ROWS_PER_TASK = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and bounds the number of rows per task."""
    return max(row_count // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def attach(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary aggregated by the same, possibly skewed, join keys.

    Spark broadcasts the summary if its measured size is small. Otherwise AQE splits skewed partitions
    across tasks, but only if both sides were shuffled for the join itself. The summary is already
    partitioned by the keys, so it is repartitioned first to force that shuffle.
    """
    return rows.join(summary_df.repartition(xxhash64(*keys)), list(keys), how)


def lookup(rows: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> DataFrame:
    """Materialize and count the smaller side of a join, adding a broadcast hint if it is small enough.

    Spark would otherwise learn its size only after needlessly shuffling the larger side. Above the limit,
    the join falls back to a shuffle and AQE handles any skew.
    """
    rows, metrics = materialize_with_metrics(rows, count=count("*"))
    return broadcast_if_small(rows, metrics["count"] * row_bytes)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``. ``at_most`` is a known upper bound on the row count of ``keys_df``.

    A small key set is broadcast so a large table is filtered without a shuffle. A large key set
    falls back to a shuffle join.
    """
    return rows.join(
        broadcast_if_small(keys_df, at_most * NARROW_ROW_BYTES),
        keys_df.columns,
        "left_semi",
    )


def build_day_filter(days: DataFrame) -> Callable[[DataFrame, Column], DataFrame]:
    """Build a filter that takes rows and a day column, and keeps those matching a (site, day) pair in ``days``.

    Each site's days are packed into 64-bit masks, so far more days fit within the broadcast limit.
    """
    site_column, day_column = days.columns

    def get_bitmap_position(day: Column) -> tuple[Column, Column]:
        epoch_day = unix_date(day)
        return shiftright(epoch_day, 6), call_function(
            "shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63)
        )

    word_index, bit = get_bitmap_position(col(day_column))
    masks_df = lookup(
        days.groupBy(col(site_column).alias("_site"), word_index.alias("_word")).agg(
            bit_or(bit).alias("_mask")
        )
    )

    def filter_by_days(rows: DataFrame, day: Column) -> DataFrame:
        word_index, bit = get_bitmap_position(day)
        is_bit_set = col("_mask").bitwiseAND(bit) != 0
        return rows.join(
            masks_df,
            (col(site_column) == col("_site"))
            & (word_index == col("_word"))
            & is_bit_set,
            "left_semi",
        )

    return filter_by_days


def repartition_files(files_df: DataFrame, id_column: str) -> DataFrame:
    """Repartition raw files across all cores before parsing, unless the scan is streaming or has enough partitions."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.isStreaming or files_df.rdd.getNumPartitions() >= parallelism:
        return files_df
    return files_df.repartition(parallelism, id_column)


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast limit."""
    return broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows
