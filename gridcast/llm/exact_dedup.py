"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions.

Duplicates are aggregated in three stages: map-side within each task, by digest and salt, and finally
across salts. However many duplicates a text has, the second stage sees one row per task and the
third one row per salt. Every stage groups by the full content as well as the digest, so hash
collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.llm.documents import (
    DOCUMENT_KEYS,
    document_key_cols,
    filter_kept_documents,
    text_col,
)
from gridcast.operators.balance import (
    NARROW_ROW_BYTES,
    attach,
    broadcast_if_small,
    lookup,
)

NUM_SALTS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_duplicate_groups(
    documents: DataFrame,
    num_salts: int = NUM_SALTS,
    hash_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (in rows), ``kept``,
    ``digest`` (of the text without whitespace) and ``text_hash``. Each group keeps the text with the
    most code points; ties go to the smallest id, nulls last. Null, empty and blank texts form one
    group. Duplicate rows each count towards the group size and share the same result. Texts of any
    length are compared in full, other columns are ignored, and empty input gives empty output.
    """
    content = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_col(documents)
    )
    rows = documents.select(
        *document_key_cols(documents),
        length(text_col(documents)).alias("code_points"),
        content.alias("content"),
    ).withColumn("digest", hash_fn(col("content")))

    # A text with a unique digest has no duplicates, so avoid shuffling its content.
    index = materialize(rows.drop("content"))
    duplicate_digests = index.groupBy("digest").count().filter("count > 1")
    candidate_hashes = lookup(
        attach(index, duplicate_digests, ["digest"], "left_semi")
        .select("text_hash")
        .distinct()
    )
    candidates = rows.join(candidate_hashes, "text_hash", "left_semi")

    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups, metrics = materialize_with_metrics(
        _aggregate_with_salt(candidates, num_salts).withColumn(
            "content", when(has_collision, col("content"))
        ),
        rows=count("*"),
        collisions=count("content"),
    )
    if metrics["collisions"]:
        groups = groups.withColumnsRenamed(
            {"digest": "group_digest", "content": "group_content"}
        )
        join_condition = expr(
            "digest = group_digest AND (group_content IS NULL OR content = group_content)"
        )
        members = rows.join(groups, join_condition, "left")
    else:
        groups = broadcast_if_small(
            groups.drop("content"), 2 * NARROW_ROW_BYTES * metrics["rows"]
        )
        members = index.join(groups, "digest", "left")

    canonical = coalesce("winner", _dedup_priority())
    return members.select(
        "doc_id",
        canonical.doc_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        canonical.eqNullSafe(_dedup_priority()).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, num_salts: int = NUM_SALTS
) -> DataFrame:
    """Keep exactly one row per group from ``find_duplicate_groups``, with all its columns unchanged."""
    return filter_kept_documents(documents, find_duplicate_groups(documents, num_salts))


def _dedup_priority() -> Column:
    """Return the sort key that selects a group's canonical row; the row with the smallest key is kept."""
    return struct(
        (-col("code_points")).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        *DOCUMENT_KEYS,
    )


def _aggregate_with_salt(df: DataFrame, num_salts: int) -> DataFrame:
    """Return the canonical row's sort key (``winner``) and the size of each group.

    All rows in a partition share one salt, so the first aggregation deduplicates them map-side.
    """
    salted = df.withColumn("salt", spark_partition_id() % num_salts)
    partial_aggregates = salted.groupBy("digest", "salt", "content").agg(
        F.min(_dedup_priority()).alias("winner"), count("*").alias("group_size")
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
