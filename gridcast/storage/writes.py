"""Key-based inserts, upserts and updates that read and rewrite only the partitions affected by a batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, struct, when

from gridcast.checkpoints import materialize_with_metrics
from gridcast.operators.balance import filter_by_keys
from gridcast.operators.columns import conform_to_schema
from gridcast.operators.merge import find_new_rows, upsert
from gridcast.storage.table import Table, WriteResult

log = logging.getLogger(__name__)

VERSION_COLUMNS = ("created_in", "updated_in")


@dataclass(frozen=True)
class Batch:
    """A materialized DataFrame with its row count and distinct partition labels.

    Label cardinality is bounded by the number of dates and slots.
    """

    rows: DataFrame
    count: int
    labels: list[str]


def materialize_batch(table: Table, df: DataFrame) -> Batch:
    labels = array_join(collect_set(table.spec.label()), " ")
    df, metrics = materialize_with_metrics(df, count=F.count("*"), labels=labels)
    return Batch(df, metrics["count"], metrics["labels"].split())


def filter_new_rows(table: Table, batch: Batch) -> DataFrame:
    """Return the batch rows whose key is not in the table. Small batches avoid shuffling the table."""
    keys = table.spec.keys
    existing_df = filter_by_keys(
        table.read(batch.labels), batch.rows.select(*keys), batch.count
    )
    return find_new_rows(batch.rows, existing_df, keys)


def insert_new(
    table: Table, df: DataFrame, writer_id: str, token: str | int | None = None
) -> WriteResult:
    """Append rows whose key is not yet in the table (first write wins). Expects one row per key.

    A retry inserts nothing. With the same idempotency ``token``, it returns the rows written by the first call.
    """
    batch = materialize_batch(table, df)
    new_df = filter_new_rows(table, batch)
    result = (
        table.append(new_df, writer_id)
        if token is None
        else table.append_once(new_df, writer_id, token)
    )
    skipped_count = batch.count - result.count
    log.info(
        "%s: %d rows inserted into %s, %d skipped as already stored",
        writer_id,
        result.count,
        table.name,
        skipped_count,
    )
    return result


def upsert_into(
    table: Table,
    df: DataFrame,
    keep: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> WriteResult:
    """Upsert ``df``, which must have one row per key. Existing rows retain their values in the ``keep`` columns."""
    df = df.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(table.version + 1)))
    if table.is_empty:
        return table.replace(df, notes=notes)
    if table.spec.is_partitioned:
        batch = materialize_batch(table, df)
        df = batch.rows
        labels = batch.labels
        existing_df = table.read(batch.labels)
        # Only time series rows are narrow enough to size tasks by row count.
        repartition_fn = (
            partial(table.arranged, row_count=existing_df.count() + batch.count)
            if table.spec.time_column
            else None
        )
    else:
        labels = None
        existing_df = table.read()
        repartition_fn = None
    merged_df = upsert(
        existing_df,
        conform_to_schema(df, existing_df.schema),
        table.spec.keys,
        [*keep, "created_in"],
        repartition_fn,
    )
    return table.replace(merged_df, labels, notes)


def overwrite_with(
    table: Table,
    df: DataFrame,
    keep: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
) -> WriteResult:
    """Upsert like ``upsert_into``, and also delete existing rows whose key is not in ``df``."""
    existing_df, keys = table.read(), table.spec.keys
    df = conform_to_schema(
        df.withColumns(dict.fromkeys(VERSION_COLUMNS, lit(table.version + 1))),
        existing_df.schema,
    )
    merged_df = upsert(existing_df, df, keys, keep=[*keep, "created_in"])
    return table.replace(
        merged_df.filter(col("updated_in") > table.version), notes=notes
    )


def update_columns(
    table: Table, columns: Sequence[str], update_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Update ``columns`` using ``update_fn``, rewriting only the partitions in which a value changes."""
    if table.reads_adopted:
        # External data has no table partitions to skip, so rewrite the whole table.
        table.replace(update_fn(table.read()))
        return
    values = struct(*columns)
    changed_df = update_fn(table.read().withColumn("_before", values)).filter(
        ~values.eqNullSafe(col("_before"))
    )
    if labels := changed_df.agg(collect_set(table.spec.label())).first()[0]:
        table.replace(update_fn(table.read(labels)), labels)


def replace_groups(table: Table, group_keys: Batch, df: DataFrame) -> WriteResult:
    """Replace all existing rows that match ``group_keys`` with ``df``."""
    unmatched_df = table.read(group_keys.labels).join(
        group_keys.rows, group_keys.rows.columns, "left_anti"
    )
    return table.replace(unmatched_df.unionByName(df), group_keys.labels)


def get_upsert_action_since(
    version: int, inserted: str = "inserted", updated: str = "updated"
) -> Column:
    """Return a column labelling each row as inserted or updated after ``version``, or ``"kept"`` if neither."""
    return (
        when(col("created_in") > version, inserted)
        .when(col("updated_in") > version, updated)
        .otherwise("kept")
    )
