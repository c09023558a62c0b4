"""Texts inside a task: Arrow columns of UTF-8 bytes, split into words without a loop over rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridcast.llm.arrays import lengths_to_offsets, chunk_by_size

# Scratch arrays are several times the size of their text, so text is worked on in slices of this size.
SLICE_BYTES = 1 << 19
# This much text shares one vocabulary.
BUNDLE_BYTES = 32 << 20
_ROW_BYTES = 32


class Words(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray


class EncodedTexts(NamedTuple):
    """Rows whose words are given as positions in a vocabulary."""

    rows: pa.RecordBatch
    codes: np.ndarray
    offsets: np.ndarray


Splitter = Callable[[pa.Array], Words]


def slices(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes in the given columns, or one longer row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        for portion in chunk_by_size(sizes + _ROW_BYTES, limit):
            yield batch[portion]


def iter_bundles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Slices of the rows in consecutive bundles of bounded size. Use up each before taking the next."""
    passed = 0

    def bundle_of(rows: pa.RecordBatch) -> int:
        nonlocal passed
        passed += rows.nbytes
        return passed // BUNDLE_BYTES

    return (bundle for _, bundle in groupby(slices(batches, "text"), bundle_of))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end and uncopied, and the offsets of the texts in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: the blank, or one from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_on_whitespace(texts: pa.Array) -> Words:
    """The runs of bytes between ASCII white space."""
    data, offsets = flat_bytes(texts)
    inside = ~is_space(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    return Words(
        binary_array(data[inside], lengths_to_offsets(lasts - starts + 1)),
        np.searchsorted(starts, offsets),
    )


def split_at_mask(data: np.ndarray, offsets: np.ndarray, opens: np.ndarray) -> Words:
    """Cut texts into words that begin at the marked bytes. No byte is lost."""
    borders = np.append(opens, True)
    borders[offsets] = True
    starts = np.flatnonzero(borders)
    return Words(binary_array(data, starts), np.searchsorted(starts, offsets))


def dictionary_encode(
    bundle: Iterable[pa.RecordBatch], split: Splitter
) -> tuple[pa.Array, list[EncodedTexts]]:
    """The distinct words of a bundle, and its slices with codes in the place of the column ``text``."""
    # Taking the other columns copies them, so that they don't keep the texts' buffer alive.
    parts = [
        (rows.drop_columns("text").take(np.arange(len(rows))), split(rows["text"]))
        for rows in bundle
    ]
    encoded = pa.chunked_array(
        [words.values for _, words in parts], pa.binary()
    ).dictionary_encode()
    vocabulary = (
        encoded.chunk(0).dictionary if encoded.num_chunks else pa.array([], pa.binary())
    )
    codes = (chunk.indices.to_numpy() for chunk in encoded.chunks if len(chunk))
    return vocabulary, [
        EncodedTexts(
            rows,
            next(codes) if len(words.values) else np.zeros(0, np.int32),
            words.offsets,
        )
        for rows, words in parts
    ]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up one value per word; a text without words gets 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def ascii_lower(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case."""
    data, offsets = flat_bytes(texts)
    return binary_array(data + (data - np.uint8(65) < 26) * np.uint8(32), offsets)
