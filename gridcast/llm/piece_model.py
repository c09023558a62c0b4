"""Load a SentencePiece model file as a table of pieces with additive path costs.

In a unigram model, a piece's cost is its negated score. BPE scores are merge ranks and cannot be
summed, so a piece's cost is instead the list of merges that form it. Greedy BPE always applies the
lowest available merge, so it yields the path whose sorted merge list is lexicographically smallest.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_TRIMS_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNKNOWN_PENALTY = 10.0

# A merge is bit-packed into one integer: rank, then byte position, then its order in a cascade of merges.
POSITION_SHIFT = 26
_RANK_SHIFT = 42
_STEP_SHIFT = 20


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``surfaces`` maps each token id to its bytes, which are empty for control ids."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_prefix: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. It must be lossless, with byte fallback and no text normalization."""
        model = _parse_fields(Path(path).read_bytes())
        trainer, normalizer = (
            _parse_last_values(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [_parse_last_values(piece) for piece in model[_PIECES]]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        is_lossy = (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIMS_SPACES, True)
            or kinds.count(_BYTE) != 256
        )
        if (
            is_lossy
            or model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or _USER_DEFINED in kinds
        ):
            raise ValueError(
                f"{path} is not a lossless unigram or BPE model without user-defined pieces"
            )
        return cls(
            [_surface(piece[_TEXT], kind) for piece, kind in zip(pieces, kinds)],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            kinds,
            model_type == _BPE,
            bool(normalizer.get(_ADDS_PREFIX, True)),
        )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.surfaces) <= 1 << 16 else "<u4")

    def table(self) -> pa.Table:
        """Return the vocabulary as ``piece``, ``id`` (``id_type`` bytes) and ``cost``, including all single bytes."""
        piece_to_id = {**self._ids_of(_BYTE), **self._ids_of(_NORMAL)}
        cost_fn = self._merges if self.is_bpe else self._surprise
        return pa.table(
            {
                "piece": list(piece_to_id),
                "id": [
                    token_id.to_bytes(self.id_type.itemsize, "little")
                    for token_id in piece_to_id.values()
                ],
                "cost": pa.array(
                    map(cost_fn, piece_to_id.values()),
                    pa.list_(pa.int64()) if self.is_bpe else pa.float64(),
                ),
            }
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that can be adjacent within a piece or UTF-8 character."""
        joinable_pairs = np.zeros((256, 256), bool)
        joinable_pairs[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in self._ids_of(_NORMAL) for pair in pairwise(piece)
        }:
            joinable_pairs[pair] = True
        return joinable_pairs

    def _ids_of(self, kind: int) -> dict[bytes, int]:
        return {
            surface: token_id
            for token_id, surface in enumerate(self.surfaces)
            if self.kinds[token_id] == kind
        }

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(self.scores), reverse=True), 1)
        }
        return {
            piece: score_to_rank[self.scores[token_id]]
            for piece, token_id in self._ids_of(_NORMAL).items()
        }

    def _surprise(self, token_id: int) -> float:
        if self.kinds[token_id] == _NORMAL:
            return -self.scores[token_id]
        is_continuation_byte = 0x80 <= self.surfaces[token_id][0] < 0xC0
        return 0.0 if is_continuation_byte else _UNKNOWN_PENALTY - min(self.scores)

    def _merges(self, token_id: int) -> list[int] | None:
        """Return the merges that build a piece from its bytes, or None if the piece is unreachable."""
        if self.kinds[token_id] == _BYTE:
            return []
        piece = self.surfaces[token_id]
        boundaries = [
            0,
            *accumulate(len(character.encode()) for character in piece.decode()),
        ]
        # Merge bytes into in-vocabulary characters first, at rank 0.
        merges = [
            a << POSITION_SHIFT
            for a, b in pairwise(boundaries)
            if b - a > 1 and piece[a:b] in self._ranks
        ]
        prev_index = 0
        while len(boundaries) > 2:
            spans = enumerate(zip(boundaries, boundaries[2:]))
            candidates = [
                (self._ranks[piece[a:b]], index)
                for index, (a, b) in spans
                if piece[a:b] in self._ranks
            ]
            if not candidates:
                return None
            rank, index = min(candidates)
            merge = (rank << _RANK_SHIFT) + (boundaries[index] << POSITION_SHIFT)
            if merges and merge <= merges[-1]:
                # This merge depends on the previous one, so sort it directly after: by rank, then left to right.
                merge = (
                    (((merges[-1] >> _STEP_SHIFT) + 1) << _STEP_SHIFT)
                    + 2 * rank
                    + (index == prev_index)
                )
            merges.append(merge)
            prev_index = index
            del boundaries[index + 1]
        return merges


def _surface(text: bytes, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return text.replace("▁".encode(), b" ") if kind == _NORMAL else b""


def _parse_last_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        size, offset = (
            _read_varint(message, offset)
            if tag & 7 in (0, 2)
            else (4 if tag & 7 == 5 else 8, offset)
        )
        value, offset = (
            (size, offset)
            if tag & 7 == 0
            else (message[offset : offset + size], offset + size)
        )
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value + (message[offset] - 0x80 << shift)
        shift = shift + 7
        offset = offset + 1
    return value + (message[offset] << shift), offset + 1
