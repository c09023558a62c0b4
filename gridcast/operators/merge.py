"""Insert-ignore, upsert and change detection between a target table and an incoming batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, isnotnull, lit, struct, when


def find_new_rows(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the target. Target keys are deduplicated before the shuffle."""
    return batch_df.join(target_df.select(*keys).distinct(), list(keys), "left_anti")


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert a batch into the target. Both must have the same columns and one row per key.

    On a match, batch values (including nulls) overwrite all columns except those in ``keep``. Keys containing
    a null never match. ``repartition_fn`` may repartition the union of both inputs by the keys and by columns
    it derives from them. The upsert then retains those columns and needs no additional shuffle.
    """
    keep = [name for name in target_df.columns if name in keep and name not in keys]
    union_df = target_df.withColumn("_is_new", lit(False))
    union_df = union_df.unionByName(
        batch_df.select(*target_df.columns, lit(True).alias("_is_new"))
    )
    partitioned_df = repartition_fn(union_df) if repartition_fn else union_df
    key_window = Window.partitionBy(
        *(name for name in partitioned_df.columns if name not in union_df.columns),
        *keys,
    )
    is_new = col("_is_new")
    has_key = reduce(and_, map(isnotnull, keys))
    old_values = first(
        when(has_key & ~is_new, struct("_is_new", *keep)), ignorenulls=True
    )
    flagged_df = partitioned_df.withColumns(
        {
            "_old": old_values.over(key_window),
            "_is_replaced": F.max(has_key & is_new).over(key_window),
        }
    )
    preserved_columns = {
        name: expr(f"IF(_is_new AND _old IS NOT NULL, _old.`{name}`, `{name}`)")
        for name in keep
    }
    return (
        flagged_df.filter("_is_new OR NOT _is_replaced")
        .withColumns(preserved_columns)
        .drop("_is_new", "_old", "_is_replaced")
    )


def find_changed_rows(
    batch_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return batch rows that are new or differ from the target row in any of ``compare_columns``."""
    joined_df = batch_df.join(
        _pack_values_as_struct(target_df, keys, compare_columns, "_stored"),
        list(keys),
        "left",
    )
    return joined_df.filter(~struct(*compare_columns).eqNullSafe(col("_stored"))).drop(
        "_stored"
    )


def _pack_values_as_struct(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], alias: str
) -> DataFrame:
    return df.select(*keys, struct(*value_columns).alias(alias))
