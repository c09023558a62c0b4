"""Tokenize full texts using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType
from tokenizers import Tokenizer

from gridcast.llm.arrays import chunk_by_size
from gridcast.llm.memory import with_memory_release
from gridcast.llm.texts import (
    Words,
    binary_array,
    iter_bundles,
    dictionary_encode,
    split_at_mask,
    flat_bytes,
    is_space,
)

_BYTES_PER_CALL = 1 << 12
_MAX_CACHE_BYTES = 16 << 20
_ID_LIST = pa.list_(pa.uint32())


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file that is read on the driver and broadcast to the executors.

    With ``by_word``, each distinct word in a bundle is encoded once, including leading whitespace and
    excluding a trailing period or comma. This matches full-text encoding for tokenizers that already split at
    those boundaries, such as word-level and byte-level BPE. Disable it if tokens can span those boundaries.
    """

    path: str
    by_word: bool = True

    @property
    def version(self) -> str:
        return Path(self.path).stem

    def id_type(self, eos_id: int | None = None) -> np.dtype:
        """Return little-endian uint16 if it can hold every token id, otherwise uint32."""
        max_id = max(*Tokenizer.from_file(self.path).get_vocab().values(), eos_id or 0)
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def with_tokens(
    df: DataFrame,
    tokenizer: TokenizerFile,
    id_type: np.dtype | None = None,
    eos_id: int | None = None,
) -> DataFrame:
    """Replace the binary ``text`` column with ``n_tokens`` and, if ``id_type`` is set, ``ids`` packed as bytes."""
    definition = Path(tokenizer.path).read_text(encoding="utf-8")
    # Workers reuse their copy of a broadcast value across tasks, so the encoder cached in it is reused too.
    broadcast_state = df.sparkSession.sparkContext.broadcast({"definition": definition})
    splitter = _split_on_whitespace if tokenizer.by_word else _split_as_single_words

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "lexicon" not in worker_state:
            worker_state["lexicon"] = _CachedWordEncoder(worker_state["definition"])
        for bundle in iter_bundles(batches):
            vocabulary, parts = dictionary_encode(bundle, splitter)
            vocabulary_ids = worker_state["lexicon"].ids_of(vocabulary)
            for batch, codes, offsets in parts:
                id_lists = vocabulary_ids.take(codes)
                ids = id_lists.values.to_numpy()
                id_offsets = id_lists.offsets.to_numpy()[offsets].astype(np.int64)
                if eos_id is not None:
                    ids = np.insert(ids, id_offsets[1:], eos_id)
                    id_offsets = id_offsets + np.arange(len(id_offsets))
                batch = batch.append_column("n_tokens", pa.array(np.diff(id_offsets)))
                if id_type is not None:
                    packed_ids = binary_array(
                        ids.astype(id_type).view(np.uint8),
                        id_offsets * id_type.itemsize,
                    )
                    batch = batch.append_column("ids", packed_ids)
                yield batch

    schema = StructType([field for field in df.schema if field.name != "text"]).add(
        "n_tokens", LongType()
    )
    return df.mapInArrow(
        with_memory_release(tokenize_batches),
        schema if id_type is None else schema.add("ids", BinaryType()),
    )


class _CachedWordEncoder:
    """Word encoder with a size-limited cache. Nothing is evicted, since frequent words tend to appear early."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoder = Tokenizer.from_str(definition)
        self._encoder.no_truncation()
        self._encoder.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be distinct."""
        input_indices = pc.index_in(self._words, words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encoded(new_words)
        ids = pa.concat_arrays([self._ids.filter(input_indices.is_valid()), new_ids])
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded(self, words: pa.Array) -> pa.ListArray:
        def encode_chunk(chunk: slice) -> pa.Array:
            texts = [
                word.decode(errors="replace")
                for word in words[chunk].to_numpy(zero_copy_only=False)
            ]
            encodings = self._encoder.encode_batch_fast(texts, add_special_tokens=False)
            return pa.array([encoding.ids for encoding in encodings], _ID_LIST)

        chunks = chunk_by_size(np.diff(flat_bytes(words)[1]), _BYTES_PER_CALL)
        return pa.chunked_array(map(encode_chunk, chunks), _ID_LIST).combine_chunks()


def _split_on_whitespace(texts: pa.Array) -> Words:
    """Split before ASCII whitespace that follows a known non-space, and between a letter and a period or comma."""
    data, offsets = flat_bytes(texts)
    is_non_space = (data > ord(" ")) & (data <= ord("~"))
    # There are no whitespace characters from U+00C0 to U+07FF.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_word_start = is_space(data)
    is_word_start[1:] &= is_non_space[:-1]
    is_word_start[1:] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return split_at_mask(data, offsets, is_word_start)


def _split_as_single_words(texts: pa.Array) -> Words:
    return Words(texts.cast(pa.binary()), np.arange(len(texts) + 1))
