"""Pack tokenized documents into training sequences with little padding and few document splits.

Each document is split into *items* no longer than one sequence. Spark builds a histogram of item
lengths, whose size is bounded by the sequence length, and it is solved as a cutting-stock problem.
The resulting plan consists of rank ranges, so each item can be assigned to a sequence independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from gridcast.checkpoints import materialize
from gridcast.llm.arrays import lengths_to_offsets, find_runs
from gridcast.llm.cutting_stock import build_integer_plan
from gridcast.llm.documents import DOCUMENT_KEYS, text_bytes_col, document_key_cols
from gridcast.llm.ranks import with_global_rank
from gridcast.llm.texts import binary_array, flat_bytes
from gridcast.llm.tokens import TokenizerFile, with_tokens
from gridcast.operators.balance import lookup

_PLAN_COLUMNS = ("size", "first_rank", "stop_rank", "origin", "per_step", "stride")


@dataclass(frozen=True)
class Layout:
    """Packing options for sequences of ``length`` tokens. Planning rounds item lengths up to multiples of ``grid``.

    If a pattern's fill ratio is below ``min_fill``, its items are instead concatenated and split at
    sequence boundaries, which keeps padding low for any length distribution.
    """

    length: int = 4096
    grid: int = 8
    min_fill: float = 0.98

    def __post_init__(self) -> None:
        if not 0 < self.grid <= self.length or self.length % self.grid:
            raise ValueError(
                f"the grid must divide the length; {self.grid} doesn't divide {self.length}"
            )


def pack(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    layout: Layout = Layout(),
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and the ``ids`` as little-endian unsigned 32-bit
    integers. Sequences are numbered from 0 and filled from offset 0, both without gaps.

    A null or empty text produces only the EOS token, and long texts span multiple sequences.
    Items of equal length are ranked by document ID. Every row is packed, including duplicate rows
    and rows with null or duplicate IDs. Other columns are ignored. Empty input gives empty output.
    """
    id_type = tokenizer.id_type(eos_id)
    tokens = with_tokens(
        documents.select(*document_key_cols(documents), text_bytes_col(documents)),
        tokenizer,
        id_type,
        eos_id,
    )
    materialized = materialize(tokens.withColumn("row", monotonically_increasing_id()))
    pieces = lookup(assign_placements(materialized.drop("ids"), layout, *DOCUMENT_KEYS))

    @arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(ids)
        return binary_array(
            data.view(id_type).astype("<u4").view(np.uint8),
            offsets * (4 // id_type.itemsize),
        )

    ids = substring(
        "ids", col("start") * id_type.itemsize + 1, col("length") * id_type.itemsize
    )
    joined = materialized.withColumnRenamed("n_tokens", "doc_tokens").join(
        pieces, "row"
    )
    return joined.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        cast_to_uint32(ids).alias("ids"),
    )


def assign_placements(
    token_counts: DataFrame, layout: Layout, *order_by: str
) -> DataFrame:
    """Assign rows with a unique ``row`` and positive ``n_tokens`` to sequences, breaking length ties by ``order_by``.

    Returns ``row``, ``start``, ``length``, ``sequence_id`` and ``offset`` per piece.
    """
    seq_len = layout.length
    items = token_counts.withColumn(
        "start", explode(expr(f"sequence(0L, n_tokens - 1, {seq_len})"))
    )
    items = materialize(
        items.select(
            *order_by,
            "row",
            "start",
            expr(f"least(n_tokens - start, {seq_len}) AS length"),
        )
    )
    histogram = items.groupBy("length").count().toArrow().sort_by("length")
    plan = _build_packing_plan(
        histogram["length"].to_numpy(), histogram["count"].to_numpy(), layout
    )

    assigned = (
        with_global_rank(items, "length", *order_by, "start", "row")
        .withColumn("size", expr(f"(length + {layout.grid - 1}) DIV {layout.grid}"))
        .join(broadcast(token_counts.sparkSession.createDataFrame(plan)), "size")
        .filter("rank >= first_rank AND rank < stop_rank")
        .withColumn(
            "position", expr("origin + (rank - first_rank) DIV per_step * stride")
        )
        .withColumn("head", expr(f"least(length, {seq_len} - position % {seq_len})"))
    )
    pieces = assigned.selectExpr(
        "row",
        "position",
        "rank",
        f"""stack(2, start, head, position DIV {seq_len}, start + head, length - head, position DIV {seq_len} + 1)
        AS (start, length, sequence_id)""",
    ).filter("length > 0")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("position", desc("rank"))
    )
    return pieces.select(
        "row",
        "start",
        "length",
        "sequence_id",
        (cumulative_length - col("length")).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its piece ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", col("ids").cast("string").alias("ids")))
    )
    return pieces.groupBy("sequence_id").agg(
        array_join(sorted_pieces["ids"], "").cast("binary").alias("ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _build_packing_plan(
    lengths: np.ndarray, counts: np.ndarray, layout: Layout
) -> pa.Table:
    """Build a table of rank ranges. In each, the global token position advances by ``stride`` every ``per_step`` items."""
    item_sizes = -(-lengths // layout.grid)
    rank_offsets = lengths_to_offsets(counts)
    run_starts, run_lengths = find_runs(item_sizes)
    sizes = item_sizes[run_starts]
    demand = np.add.reduceat(counts, run_starts)
    mean_length = np.add.reduceat(lengths * counts, run_starts) / demand

    rows = []
    next_rank = rank_offsets[run_starts]
    origin = 0
    for pattern, num_bins in build_integer_plan(
        sizes, demand, layout.length // layout.grid
    ):
        if pattern @ mean_length >= layout.min_fill * layout.length:
            stop_rank = next_rank + pattern * num_bins
            for i in np.flatnonzero(pattern):
                rows.append(
                    (
                        sizes[i],
                        next_rank[i],
                        stop_rank[i],
                        origin,
                        pattern[i],
                        layout.length,
                    )
                )
            next_rank = stop_rank
            origin = origin + num_bins * layout.length

    first_unassigned_rank = np.maximum(rank_offsets[:-1], next_rank.repeat(run_lengths))
    for i in np.flatnonzero(first_unassigned_rank < rank_offsets[1:]):
        rows.append(
            (
                item_sizes[i],
                first_unassigned_rank[i],
                rank_offsets[i + 1],
                origin,
                1,
                lengths[i],
            )
        )
        origin += (rank_offsets[i + 1] - first_unassigned_rank[i]) * lengths[i]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T),
        list(_PLAN_COLUMNS),
    )
