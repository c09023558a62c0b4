"""Join every word in a corpus to a lookup table without shuffling one row per occurrence.

Documents are packed into blocks of bounded size, each dictionary-encoded with its own vocabulary.
Only a block's distinct words become rows. Each row has a ``slot`` that encodes the block id and
vocabulary index, and routes the lookup result back to its block. Nothing is broadcast, and even the
most frequent word produces at most one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright, xxhash64

from gridcast.llm.arrays import lengths_to_offsets, chunk_by_size
from gridcast.llm.memory import release_unused, with_memory_release
from gridcast.llm.texts import EncodedTexts, Splitter, iter_bundles, dictionary_encode
from gridcast.operators.balance import get_shuffle_partitions

_CODE_BITS, _SERIAL_BITS = 24, 16
_WORDS_PER_SLICE = 1 << 17


class Block(NamedTuple):
    """Dictionary-encoded documents, with word counts in ``n_words`` and word codes concatenated in document order."""

    number: int
    rows: pa.RecordBatch
    vocabulary: pa.Array
    codes: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        return (self.number << _CODE_BITS) + np.arange(len(self.vocabulary))

    def slices(self) -> Iterator[EncodedTexts]:
        lengths = self.rows["n_words"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        for row_slice in chunk_by_size(lengths, _WORDS_PER_SLICE):
            codes = self.codes[offsets[row_slice.start] : offsets[row_slice.stop]]
            yield EncodedTexts(
                self.rows[row_slice], codes, lengths_to_offsets(lengths[row_slice])
            )


def pack_blocks(df: DataFrame, splitter: Splitter) -> DataFrame:
    """Pack rows with a binary ``text`` column into compressed blocks, preserving their other columns.

    Each partition is sorted first so that a retried task produces identical blocks.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << _SERIAL_BITS
        for index, bundle in enumerate(iter_bundles(batches)):
            yield _serialize_block(
                first_block_id + index, *dictionary_encode(bundle, splitter)
            )

    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    return sorted_df.mapInArrow(
        with_memory_release(pack_partition),
        "block long, rows binary, vocabulary binary, codes array<binary>",
    )


def placed(df: DataFrame) -> DataFrame:
    """Repartition by block, so ``build_word_lookups`` and ``map_blocks_with_lookups`` can share one shuffle."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "block")


def map_blocks(
    blocks_df: DataFrame, map_fn: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            map_fn(_deserialize_block(batch, row_index))
            for batch in batches
            for row_index in range(len(batch))
        )

    return blocks_df.mapInArrow(with_memory_release(map_partition), schema)


def build_word_lookups(blocks_df: DataFrame) -> DataFrame:
    """Return one (``slot``, ``word``) row for each distinct word in each block."""
    return map_blocks(
        blocks_df,
        lambda block: pa.record_batch({"slot": block.slots, "word": block.vocabulary}),
        "slot long, word binary",
    )


def source_partition_id() -> Column:
    """Extract the input partition id from ``slot``."""
    return shiftright("slot", _CODE_BITS + _SERIAL_BITS)


def map_blocks_with_lookups(
    blocks_df: DataFrame,
    lookups_df: DataFrame,
    map_fn: Callable[[Block, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its lookup results, one per ``slot``, in vocabulary order."""

    def process_block(serialized_block: pa.Table, lookups: pa.Table) -> pa.Table:
        block = _deserialize_block(serialized_block, 0)
        lookups = lookups.sort_by("slot")
        if not np.array_equal(lookups["slot"].to_numpy(), block.slots):
            raise ValueError(
                "a block's words don't have one answer each; did the input change while it was read?"
            )
        result = pa.Table.from_batches(list(map_fn(block, lookups)))
        del block, lookups
        release_unused()
        return result

    partitioned_df = placed(
        lookups_df.withColumn("block", shiftright("slot", _CODE_BITS))
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(partitioned_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _serialize_block(
    block_id: int, vocabulary: pa.Array, parts: list[EncodedTexts]
) -> pa.RecordBatch:
    # Sort by frequency so common words get short codes, breaking ties by value so rare words prefix-compress well.
    counts = np.zeros(len(vocabulary), np.int64)
    for part in parts:
        np.add.at(counts, part.codes, 1)
    order = pc.sort_indices(vocabulary).to_numpy()
    order = order[np.argsort(-counts[order], kind="stable")]
    code_mapping = np.argsort(order).astype(np.int32)
    batches = [
        part.rows.append_column("n_words", pa.array(np.diff(part.offsets)))
        for part in parts
    ]
    return pa.record_batch(
        {
            "block": [block_id],
            "rows": [_compress_table(pa.Table.from_batches(batches), "PLAIN")],
            "vocabulary": [
                _compress_table(
                    pa.table({"word": vocabulary.take(order)}), "DELTA_BYTE_ARRAY"
                )
            ],
            "codes": [
                list(
                    _encode_varint_planes(
                        np.concatenate([code_mapping[part.codes] for part in parts])
                    )
                )
            ],
        }
    )


def _compress_table(table: pa.Table, encoding: str) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encoding
    )
    return sink.getvalue().to_pybytes()


def _encode_varint_planes(codes: np.ndarray) -> Iterator[bytes]:
    """Yield compressed varint byte planes, lowest seven bits first. The high bit is the continuation flag."""
    while len(codes):
        has_more = codes > 127
        yield zstandard.compress(
            codes.astype(np.uint8) | has_more * np.uint8(128), level=1
        )
        codes = codes[has_more] >> 7


def _deserialize_block(blocks: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    rows, vocabulary = (
        pq.ParquetFile(pa.BufferReader(blocks[name][row_index].as_buffer()))
        .read(use_threads=False)
        .combine_chunks()
        for name in ("rows", "vocabulary")
    )
    codes = np.zeros(0, np.int32)
    for plane in reversed(blocks["codes"][row_index].as_py()):
        high_bits = codes
        codes = np.frombuffer(zstandard.decompress(plane), np.uint8).astype(np.int32)
        codes[codes > 127] += (high_bits - 1) << 7
    return Block(
        blocks["block"][row_index].as_py(),
        rows.to_batches()[0],
        vocabulary["word"].combine_chunks(),
        codes,
    )
