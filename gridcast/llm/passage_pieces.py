"""Executor-side steps of duplicate passage detection.

A *window* is a substring of the minimum passage length. A *piece* contains up to ``width`` consecutive
windows that share a substring, the *core*. The core's position depends only on the window's content, so
identical windows always belong to pieces with identical cores, and the core's hash can be the shuffle key.
A key with too many pieces for one suffix array is a *hot key* and is encoded as its bitwise complement.

Each ``PIECE_SCHEMA`` row represents ``windows`` consecutive windows beginning at ``start``. Rows with a
``text`` are unresolved; rows with a null ``text`` are confirmed duplicates of earlier windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_runs,
    runs_from_mask,
    mix64,
)
from gridcast.llm.suffix_arrays import build_suffix_arrays
from gridcast.llm.texts import SLICE_BYTES, binary_array, flat_bytes, slices

KEY_SCHEMA = "key long, owner long"
PIECE_SCHEMA = (
    "key long, doc_id long, text_hash long, start long, windows long, text binary"
)
MAX_PIECES_PER_KEY = 16

_ANCHOR_BYTES = 8
_CACHED_BYTES = 1 << 16
_COMBINED_BYTES = 8 << 20

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PassageSplitter:
    """Splits texts into pieces of at most ``width`` windows of ``length`` bytes, and finds duplicate windows."""

    length: int
    width: int

    def keys(self, fragments: Batches) -> Batches:
        """Yield each piece's key. Occurrences over the per-key limit within one batch are flagged as hot immediately."""
        for batch in fragments:
            keys, owners = [], []
            for chunk in slices([batch], "text"):
                row_idx, _, _, chunk_keys = self._cut(*flat_bytes(chunk["text"]))
                keys.append(chunk_keys)
                owners.append(chunk["owner"].to_numpy()[row_idx])
                if sum(map(len, keys)) * 8 > _COMBINED_BYTES:
                    yield _to_key_batch(np.concatenate(keys), np.concatenate(owners))
                    keys, owners = [], []
            if keys:
                yield _to_key_batch(np.concatenate(keys), np.concatenate(owners))

    def pieces(self, fragments: Batches) -> Batches:
        """Yield the pieces whose key is in their fragment's ``wanted`` list, deduplicating hot-key pieces map-side."""
        hot_batches, buffered_bytes = [], 0
        for chunk in slices(fragments, "text"):
            for pieces in self._wanted_pieces(chunk):
                yield pieces.filter(pc.greater_equal(pieces["key"], 0))
                hot_batches.append(pieces.filter(pc.less(pieces["key"], 0)))
                buffered_bytes += hot_batches[-1].nbytes
                if buffered_bytes > _COMBINED_BYTES:
                    yield from _split_duplicate_pieces(pa.concat_batches(hot_batches))
                    hot_batches, buffered_bytes = [], 0
        if hot_batches:
            yield from _split_duplicate_pieces(pa.concat_batches(hot_batches))

    def judge(self, sorted_pieces: Batches) -> Batches:
        """Yield confirmed duplicates and unresolved hot-key pieces. The input must be sorted by key."""
        carryover = []
        for batch in sorted_pieces:
            is_unresolved = pc.is_valid(batch["text"])
            yield batch.filter(pc.invert(is_unresolved))
            pieces = pa.concat_batches([*carryover, batch.filter(is_unresolved)])
            num_hot = int(np.searchsorted(pieces["key"].to_numpy(), 0))
            duplicates, first_occurrences = _split_duplicate_pieces(pieces[:num_hot])
            yield duplicates
            pieces = pa.concat_batches([first_occurrences, pieces[num_hot:]])
            last_key_start = int(
                np.searchsorted(pieces["key"].to_numpy(), batch["key"][-1].as_py())
            )
            yield from self._settle(pieces[:last_key_start])
            carryover = [pieces[last_key_start:]]
        for pieces in carryover:
            yield from self._settle(pieces)

    def _settle(self, pieces: pa.RecordBatch) -> Batches:
        num_hot = int(np.searchsorted(pieces["key"].to_numpy(), 0))
        if self.width > 1:
            yield pieces[:num_hot]
        if num_hot < len(pieces):
            yield self._later_windows(pieces[num_hot:])

    def _later_windows(self, pieces: pa.RecordBatch) -> pa.RecordBatch:
        """Return all but the first occurrence of each window, using per-key suffix arrays to make duplicates adjacent."""
        data, offsets = flat_bytes(pieces["text"])
        lengths = np.diff(offsets)
        suffixes = build_suffix_arrays(
            data, np.add.reduceat(lengths, find_runs(pieces["key"].to_numpy())[0])
        )
        byte_to_piece = np.arange(len(pieces)).repeat(lengths)
        suffixes = suffixes[
            suffixes + self.length <= offsets[byte_to_piece[suffixes] + 1]
        ]

        prefixes = (
            sliding_window_view(data, self.length)[suffixes]
            .view(f"S{self.length}")
            .ravel()
        )
        run_starts, run_lengths = find_runs(prefixes)
        positions = (_global_positions(pieces) - offsets[:-1])[
            byte_to_piece[suffixes]
        ] + suffixes
        duplicate_starts = np.sort(
            suffixes[
                positions
                > np.minimum.reduceat(positions, run_starts).repeat(run_lengths)
            ]
        )

        run_starts, window_counts = find_runs(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        piece_idx = byte_to_piece[duplicate_starts[run_starts]]
        return _to_repeat_batch(
            pieces,
            piece_idx,
            duplicate_starts[run_starts] - offsets[piece_idx],
            window_counts,
        )

    def _wanted_pieces(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flat_bytes(batch["text"])
        row_idx, starts, window_counts, keys = self._cut(data, offsets)
        requested_keys = batch["wanted"].flatten()
        is_regular, is_hot = (
            pc.is_in(values, requested_keys).to_numpy(zero_copy_only=False)
            for values in (keys, ~keys)
        )
        keys, lengths = np.where(is_hot, ~keys, keys), window_counts + self.length - 1
        selected = np.flatnonzero(is_regular | is_hot)
        for chunk in chunk_by_size(lengths[selected], SLICE_BYTES):
            idx = selected[chunk]
            yield pa.record_batch(
                {
                    "key": keys[idx],
                    "doc_id": batch["doc_id"].take(row_idx[idx]),
                    "text_hash": batch["text_hash"].take(row_idx[idx]),
                    "start": (batch["start"].to_numpy() - offsets[:-1])[row_idx[idx]]
                    + starts[idx],
                    "windows": window_counts[idx],
                    "text": binary_array(
                        data[concat_ranges(starts[idx], lengths[idx])],
                        lengths_to_offsets(lengths[idx]),
                    ),
                }
            )

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each piece's row index, first window, window count and key. Texts must be at least one window long."""
        ngrams = np.ndarray(len(data) - _ANCHOR_BYTES + 1, "<u8", data, strides=(1,))
        anchor_positions = _minimizer_positions(ngrams, self.length - _ANCHOR_BYTES + 1)
        row_stops = offsets[1:] - self.length + 1
        is_run_start = np.ones(len(anchor_positions), bool)
        is_run_start[1:] = anchor_positions[1:] != anchor_positions[:-1]
        is_run_start[offsets[:-1]] = is_run_start[row_stops[:-1]] = True
        run_starts, run_lengths = runs_from_mask(is_run_start)
        row_idx = np.searchsorted(offsets, run_starts, "right") - 1
        in_bounds = run_starts < row_stops[row_idx]
        row_idx = row_idx[in_bounds]
        first = run_starts[in_bounds]
        last = (run_starts + run_lengths - 1)[in_bounds]

        # A window's core starts at the first of its bytes that precedes the anchor by a multiple of ``width``.
        anchors = anchor_positions[first].astype(np.int64)
        max_steps = (anchors - first) // self.width
        min_steps = (anchors - last) // self.width
        piece_counts = max_steps - min_steps + 1
        core_starts = (
            anchors.repeat(piece_counts)
            + concat_ranges(-max_steps, piece_counts) * self.width
        )
        first = np.maximum(first.repeat(piece_counts), core_starts - self.width + 1)
        last = np.minimum(last.repeat(piece_counts), core_starts)

        keys = np.zeros(len(core_starts), np.uint64)
        last_offset = self.length - self.width + 1 - _ANCHOR_BYTES
        for offset in (*range(0, last_offset, _ANCHOR_BYTES), last_offset):
            keys = mix64(keys + ngrams[core_starts + offset])
        return (
            row_idx.repeat(piece_counts),
            first,
            last - first + 1,
            (keys >> np.uint64(16)).astype(np.int64),
        )


def _minimizer_positions(values: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``span`` values."""
    positions = np.empty(len(values) - span + 1, np.uint32)
    for start in range(0, len(positions), _CACHED_BYTES):
        sort_keys = values[start : start + _CACHED_BYTES + span - 1] * GOLDEN_RATIO_64
        sort_keys &= np.uint64(0xFFFFFFFF00000000)
        sort_keys |= np.arange(start, start + len(sort_keys), dtype=np.uint64)
        covered = 1
        while step := min(covered, span - covered):
            sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
            covered = covered + step
        positions[start : start + len(sort_keys)] = sort_keys
    return positions


def _to_key_batch(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    order = keys.argsort()
    sorted_keys = keys[order]
    hot_threshold = MAX_PIECES_PER_KEY + 1
    overflow_idx = order[hot_threshold:][
        sorted_keys[hot_threshold:] == sorted_keys[:-hot_threshold]
    ]
    keys[overflow_idx] = ~keys[overflow_idx]
    return pa.record_batch({"key": keys, "owner": owners})


def _global_positions(pieces: pa.RecordBatch) -> np.ndarray:
    """Return integer positions that sort pieces by document and start. Adjacent bytes have consecutive positions."""
    columns = (
        pieces["text_hash"],
        pc.fill_null(pieces["doc_id"], 0),
        pc.is_null(pieces["doc_id"]),
    )
    columns = [column.to_numpy(zero_copy_only=False) for column in columns]
    order = np.lexsort(columns)
    run_starts, run_lengths = find_runs(*(column[order] for column in columns))
    doc_ranks = np.empty(len(pieces), np.int64)
    doc_ranks[order] = run_starts.repeat(run_lengths)
    return (doc_ranks << 32) + pieces["start"].to_numpy()


def _split_duplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate whole pieces. Return the duplicate ranges, and the first occurrences in input order."""
    positions = _global_positions(pieces)
    window_counts = pieces["windows"].to_numpy()
    codes = pieces["text"].dictionary_encode().indices.to_numpy()
    order = positions.argsort()
    first_idx = order[np.unique(codes[order], return_index=True)[1]]
    duplicate_idx = order[(positions > positions[first_idx[codes]])[order]]
    run_starts, _ = find_runs(
        positions[duplicate_idx] - lengths_to_offsets(window_counts[duplicate_idx])[:-1]
    )
    duplicates = _to_repeat_batch(
        pieces,
        duplicate_idx[run_starts],
        0,
        np.add.reduceat(window_counts[duplicate_idx], run_starts),
    )
    return duplicates, pieces.take(np.sort(first_idx))


def _to_repeat_batch(
    pieces: pa.RecordBatch,
    piece_idx: np.ndarray,
    start_offsets: np.ndarray | int,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    starts = pieces["start"].to_numpy()[piece_idx] + start_offsets
    return pa.record_batch(
        {
            "key": np.zeros(len(piece_idx), np.int64),
            "doc_id": pieces["doc_id"].take(piece_idx),
            "text_hash": pieces["text_hash"].take(piece_idx),
            "start": starts,
            "windows": window_counts,
            "text": pa.nulls(len(piece_idx), pa.binary()),
        }
    )
