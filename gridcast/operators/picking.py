"""Select the first, last or top N rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    dense_rank,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from gridcast.operators.balance import get_shuffle_partitions


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``, with ``aggregates`` computed over the key's rows.

    The ordering must break all ties between distinct rows of a key. This uses an aggregation rather than
    a window, so a heavily duplicated key is reduced to one row per task before the shuffle.
    """
    return _select_row_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row. Nulls sort first in a multi-column ordering."""
    return _select_row_per_key(max_by, df, keys, order_by, aggregates)


def descending_id(id_column: str) -> Column:
    """Return a sort key that orders ids descending, so the smallest id sorts last."""
    return bitwise_not(id_column)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Up to a threshold, Spark pushes the limit down into each task before the shuffle. Larger limits
    are first applied to salted subgroups, so no task has to sort an entire group.
    """

    def take_top_n(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            col("position") <= limit
        )

    spark = df.sparkSession
    if not _supports_group_limit_pushdown(spark, limit):
        df = take_top_n(
            df, *keys, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        )
    return take_top_n(df, *keys)


def prefilter_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, limit: int
) -> DataFrame:
    """Drop rows whose dense rank within their group exceeds ``limit``, pruning before the shuffle.

    This only reduces downstream work. It is a no-op if the limit is too large for Spark to push down.
    """
    if not _supports_group_limit_pushdown(df.sparkSession, limit):
        return df
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def _supports_group_limit_pushdown(spark: SparkSession, limit: int) -> bool:
    return limit <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def _select_row_per_key(
    select_fn: Callable[[Column | str, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # One aggregate per column allows column pruning and hash aggregation of numeric columns.
        return grouped.agg(
            *(select_fn(name, order_by[0]).alias(name) for name in value_columns),
            *agg_exprs,
        )
    selected_df = grouped.agg(
        select_fn(struct(*value_columns), struct(*order_by)).alias("_row"), *agg_exprs
    )
    return selected_df.select(*keys, "_row.*", *aggregates)
