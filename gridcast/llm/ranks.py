"""Assign global row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from gridcast.checkpoints import materialize
from gridcast.llm.arrays import lengths_to_offsets


def with_global_rank(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add a zero-based ``rank``. The last sort column should be unique, so hot keys can span partitions.

    Rows are range-partitioned and sorted. Only per-partition statistics are collected to the driver,
    and the resulting offsets are broadcast.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols))
    partition_stats = indexed_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    rank_offsets = (
        lengths_to_offsets(partition_stats["rows"].to_numpy())[:-1]
        - partition_stats["first_id"].to_numpy()
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": partition_stats["_range"], "_shift": rank_offsets})
    )
    return indexed_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, expr("_id + _shift AS rank")
    )
