"""SentencePiece encoding with a lattice built from joins, and the matching decoder.

Texts are split into words at boundaries that no piece can span. For each distinct word, Spark
explodes the candidate substrings, joins them to the vocabulary, groups the resulting edges by word
and runs Viterbi over them. The token ids are then joined back to the document blocks.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    first,
    floor,
    from_json,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from gridcast.llm import word_blocks
from gridcast.llm.arrays import concat_ranges, runs_from_mask
from gridcast.llm.documents import document_key_cols, text_col
from gridcast.llm.piece_model import POSITION_SHIFT, PieceModel
from gridcast.llm.texts import Words, split_at_mask, flat_bytes
from gridcast.operators.balance import get_shuffle_partitions

MAX_WORD_BYTES = 256
# Each word is encoded once per group of this many input partitions, which bounds the size of its slot list.
TASKS_PER_LEXICON = 4096
# A word's edges are over 100 times the size of the word, so words need more partitions than other rows.
LATTICE_TASKS_PER_PARTITION = 4


def encode(
    documents: DataFrame, model: PieceModel, max_word_bytes: int = MAX_WORD_BYTES
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``text_hash`` and ``ids`` for every input row.

    The ids match SentencePiece with two exceptions, both of which still round-trip through ``decode``:
    a literal ``▁`` is encoded as bytes rather than treated as a space, and a run longer than
    ``max_word_bytes`` with no safe split point is split into words of that size.

    Null and empty texts produce no tokens. Document ids are passed through, so null ids, duplicate ids
    and duplicate rows need no special handling. Ties between paths go to the longest final piece.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 4 <= max_word_bytes < 1 << 15:
        raise ValueError(
            f"max_word_bytes must be from 4 to 32767, not {max_word_bytes}"
        )
    text = text_col(documents)
    prefixed_text = (
        when(text != "", concat(lit(" "), text)).otherwise(text)
        if model.adds_prefix
        else text
    )
    texts_df = documents.select(
        *document_key_cols(documents), prefixed_text.cast("binary").alias("text")
    )
    blocks = word_blocks.placed(
        word_blocks.pack_blocks(
            texts_df, partial(_words, model.joined_bytes(), max_word_bytes)
        )
    )

    num_partitions = LATTICE_TASKS_PER_PARTITION * get_shuffle_partitions(
        documents.sparkSession
    )
    lexicon_id = floor(word_blocks.source_partition_id() / TASKS_PER_LEXICON).alias(
        "lexicon"
    )
    lookups_df = (
        word_blocks.build_word_lookups(blocks)
        .select("*", lexicon_id)
        .repartition(num_partitions, "word", "lexicon")
    )
    words_df = lookups_df.groupBy("word", "lexicon").agg(
        collect_list("slot").alias("slots")
    )
    word_tokens_df = _best_paths(words_df, model).select(
        explode("slots").alias("slot"), "ids"
    )
    schema = "doc_id long, text_hash long, ids array<int>"
    return word_blocks.map_blocks_with_lookups(
        blocks, word_tokens_df, partial(_assemble_token_ids, model.id_type), schema
    )


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to an empty string. Control, null and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    # Use a single literal that Spark parses once. A Python UDF would double the workers of a task that also encodes.
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    decoded_pieces = transform(
        encoded_df["ids"], lambda token_id: get(surfaces, token_id.try_cast("int"))
    )
    text = make_valid_utf8(concat_ws("", decoded_pieces))
    return encoded_df.withColumn(
        "text", regexp_replace(text, r"\A ", "") if model.adds_prefix else text
    )


def _best_paths(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return each word's ``slots`` and the token ``ids`` on its minimum-cost path."""
    spark = words_df.sparkSession
    # The model file bounds this table's size. The empty piece keeps one row per word in the join to carry its slots.
    vocab_df = spark.createDataFrame(model.table()).filter("cost IS NOT NULL")
    vocab_df = vocab_df.unionByName(
        spark.range(1).select(lit(b"").alias("piece")), allowMissingColumns=True
    )
    max_piece_bytes = max(map(len, model.surfaces))

    start, size = col("start"), col("size")
    sizes = sequence(
        least(start, lit(1)), least(length("word") - start, lit(max_piece_bytes))
    )
    substrings_df = (
        words_df.withColumn("start", explode(sequence(lit(0), length("word") - 1)))
        .withColumn("size", explode(sizes))
        .withColumn("piece", substring("word", start + 1, size))
    )
    edges_df = substrings_df.join(broadcast(vocab_df), "piece").select(
        "word",
        "lexicon",
        when(size == 0, col("slots")).alias("slots"),
        when(
            size > 0, struct((start + size).alias("stop"), "start", "id", "cost")
        ).alias("edge"),
    )
    lattices_df = edges_df.groupBy("word", "lexicon").agg(
        first("slots", ignorenulls=True).alias("slots"),
        sort_array(collect_list("edge")).alias("edges"),
    )
    return lattices_df.select(
        "slots", _viterbi(col("edges"), model.is_bpe).alias("ids")
    )


def _viterbi(edges: Column, is_bpe: bool) -> Column:
    """Return the token ids on the minimum-cost path through the lattice. Edges must be sorted by end position."""

    def add_edge_cost(cost: Column, edge: Column) -> Column:
        if not is_bpe:
            return cost + edge.cost
        position = shiftleft(edge.start.cast("long"), POSITION_SHIFT)
        return sort_array(
            concat(cost, transform(edge.cost, lambda merge: merge + position))
        )

    def make_path(cost: Column, last_start: Column, ids: Column) -> Column:
        return struct(
            cost.alias("cost"), last_start.alias("last_start"), ids.alias("ids")
        )

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        prefix = best_paths[edge.start]
        candidate = make_path(
            add_edge_cost(prefix.cost, edge), edge.start, concat(prefix.ids, edge.id)
        )
        return array_append(
            F.slice(best_paths, 1, edge.stop),
            least(get(best_paths, edge.stop), candidate),
        )

    # Every merge list ends with a max int64 sentinel, so adding a merge always makes the list compare lower.
    initial_cost = array(lit((1 << 63) - 1)) if is_bpe else lit(0.0)
    return aggregate(
        edges,
        array(make_path(initial_cost, lit(0), lit(b""))),
        relax_edge,
        lambda best_paths: element_at(best_paths, -1).ids,
    )


def _words(joinable_pairs: np.ndarray, max_bytes: int, texts: pa.Array) -> Words:
    data, offsets = flat_bytes(texts)
    is_word_start = np.ones(len(data), bool)
    is_word_start[1:] = ~joinable_pairs.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_word_start[offsets[offsets < len(data)]] = True
    starts, lengths = runs_from_mask(is_word_start)
    is_oversized = lengths > max_bytes
    split_counts = (lengths[is_oversized] - 1) // max_bytes
    split_points = (
        starts[is_oversized].repeat(split_counts)
        + concat_ranges(1, split_counts) * max_bytes
    )
    for _ in range(3):
        split_points -= data[split_points] & 0xC0 == 0x80
    is_word_start[split_points] = True
    return split_at_mask(data, offsets, is_word_start)


def _assemble_token_ids(
    id_type: np.dtype, block: word_blocks.Block, lookup_results: pa.Table
) -> Iterator[pa.RecordBatch]:
    word_token_ids = lookup_results["ids"].combine_chunks()
    for rows, codes, offsets in block.slices():
        data, byte_offsets = flat_bytes(word_token_ids.take(codes))
        ids = pa.ListArray.from_arrays(
            byte_offsets[offsets] // id_type.itemsize,
            data.view(id_type).astype(np.int32),
        )
        yield rows.drop_columns("n_words").append_column("ids", ids)
