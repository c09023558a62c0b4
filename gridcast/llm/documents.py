"""Document keys, and helpers for joining per-document results back to the source rows.

Ids may be null or duplicated, so a document is identified by the composite key of ``doc_id`` and
``text_hash``. Rows with the same key are duplicates of one document and share all results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from gridcast.checkpoints import materialize_with_metrics
from gridcast.operators.balance import NARROW_ROW_BYTES, broadcast_if_small

DOCUMENT_KEYS = ("doc_id", "text_hash")


def text_col(documents: DataFrame) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(documents["text"].cast("string"), lit(""))


def text_bytes_col(documents: DataFrame) -> Column:
    """Return the text as UTF-8 bytes, aliased to ``text``."""
    return text_col(documents).cast("binary").alias("text")


def doc_id_col(documents: DataFrame) -> Column:
    return documents["doc_id"].cast("long").alias("doc_id")


def document_key_cols(documents: DataFrame) -> list[Column]:
    return [doc_id_col(documents), xxhash64(text_col(documents)).alias("text_hash")]


def join_results(
    documents: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join results (at most one row per document), returning the joined DataFrame and the result struct column."""
    packed = results.select(struct(*results.columns).alias("finding"))
    result = packed["finding"]
    doc_id, text_hash = document_key_cols(documents)
    return (
        documents.join(
            packed,
            doc_id.eqNullSafe(result.doc_id) & (text_hash == result.text_hash),
            how,
        ),
        result,
    )


def filter_kept_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document marked ``kept`` in the per-row ``results``.

    Only the exceptions are joined to the corpus: dropped documents, and kept ones with duplicate rows.
    """
    row_counts = results.groupBy(*DOCUMENT_KEYS, "kept").count()
    exceptions, metrics = materialize_with_metrics(
        row_counts.filter("NOT kept OR count > 1"),
        rows=count("*"),
        repeated=count_if("kept"),
    )
    exceptions = broadcast_if_small(exceptions, metrics["rows"] * NARROW_ROW_BYTES)
    unique, _ = join_results(documents, exceptions, "left_anti")
    if not metrics["repeated"]:
        return unique
    duplicates, _ = join_results(documents, exceptions.filter("kept"), "left_semi")
    keyed = duplicates.select(*document_key_cols(duplicates), struct("*").alias("row"))
    return unique.union(
        keyed.groupBy(*DOCUMENT_KEYS)
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
