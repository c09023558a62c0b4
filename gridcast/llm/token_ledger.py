"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Update cost scales with the size of the delta: only the affected documents are tokenized, deltas are
aggregated by key before being stored, and totals are updated from their last state without rescanning the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, grouping, length, lit

from gridcast.llm.documents import text_bytes_col
from gridcast.llm.tokens import TokenizerFile, with_tokens
from gridcast.schemas import TableSpec
from gridcast.storage.table import Table

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_bytes", "n_tokens")
BYTES_PER_ESTIMATED_TOKEN = 4

_SPEC = TableSpec(
    ", ".join(
        [*(f"{name} string" for name in KEYS), *(f"{name} bigint" for name in MEASURES)]
    ),
    KEYS,
)


def count_tokens(documents_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Tokenize each document in full and return its keys and measures as an insert delta.

    Null or empty text counts as a document with zero tokens. A null source or language is a distinct key.
    Rows are not deduplicated by id. Other columns are ignored, and empty input produces empty output.
    """
    return _to_delta(
        with_tokens(_select_keys_and_text(documents_df), tokenizer), tokenizer
    )


def estimate_tokens(documents_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Like ``count_tokens``, but estimate provisional counts from byte size, to be revised with exact counts later."""
    estimated_tokens = ceil(col("n_bytes") / BYTES_PER_ESTIMATED_TOKEN)
    return _to_delta(
        _select_keys_and_text(documents_df).withColumn("n_tokens", estimated_tokens),
        tokenizer,
    )


def deletion_delta(counts_df: DataFrame) -> DataFrame:
    """Return a delta that retracts previously committed counts."""
    return counts_df.withColumns({name: -col(name) for name in MEASURES})


def revision_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return a delta that replaces committed counts. Keys may also change, e.g. when a language is corrected."""
    return deletion_delta(before_df).unionByName(after_df)


class TokenLedger:
    """A journal of aggregated deltas and a totals table, stored under ``path``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def commit(self, batch_id: str, deltas_df: DataFrame) -> None:
        """Apply a batch exactly once. If ``batch_id`` is already committed, ``deltas_df`` is not evaluated.

        The journal append is the commit point. The totals are written afterwards and record the last applied
        journal version, so the next call recovers from a failure between the two writes.
        """
        journal = self._table("journal")
        totals = self._table("totals")
        journal.append_once(_sum_deltas(deltas_df), "ledger", batch_id)
        if totals.notes.get("applied", 0) < journal.version:
            totals.replace(
                _apply_pending_deltas(totals, journal),
                notes={"applied": journal.version},
            )

    def totals(self) -> DataFrame:
        """Return the measures per key across all committed batches, omitting keys whose measures are all zero."""
        return _apply_pending_deltas(self._table("totals"), self._table("journal"))

    def rollup(self) -> DataFrame:
        """Return totals plus subtotals flagged by ``all_sources`` and ``all_langs``, always grouped by tokenizer."""
        grouping_sets = [
            [*names, "tokenizer"]
            for names in (["source", "lang"], ["source"], ["lang"], [])
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *KEYS)
            .agg(
                (grouping("source") == 1).alias("all_sources"),
                (grouping("lang") == 1).alias("all_langs"),
                *(F.sum(name).alias(name) for name in MEASURES),
            )
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}", _SPEC)


def _select_keys_and_text(documents_df: DataFrame) -> DataFrame:
    text = text_bytes_col(documents_df)
    keys = (
        documents_df[name].cast("string").alias(name) for name in ("source", "lang")
    )
    return documents_df.select(*keys, length(text).cast("long").alias("n_bytes"), text)


def _to_delta(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    constants = {
        "tokenizer": lit(tokenizer.version),
        "n_documents": lit(1).cast("long"),
    }
    return df.withColumns(constants).select(*KEYS, *MEASURES)


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums_df = deltas_df.groupBy(*KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return sums_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))


def _apply_pending_deltas(totals: Table, journal: Table) -> DataFrame:
    return _sum_deltas(
        totals.read().unionByName(
            journal.appended_since(totals.notes.get("applied", 0))
        )
    )
