"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and their exact similarity.

The similarity is the probability Jaccard index of Moulton and Jiang (2018). For weights x and y it
is the sum, over the shared shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). It
is scale-invariant and reduces to the standard Jaccard index when no shingle repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from gridcast.llm.texts import ascii_lower, flat_bytes, split_on_whitespace

_MAX_DRAWS_AT_ONCE = 32
_SHINGLES_PER_PRODUCT = 2048


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, in ascending hash order within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def text_of_each(self) -> np.ndarray:
        return np.arange(self.texts).repeat(np.diff(self.offsets))

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.shingles[text_slice], self.weights[text_slice]


def shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count ASCII-lowercased shingles of ``shingle_size`` words. A shorter text, even if blank, yields one shingle."""
    words = split_on_whitespace(ascii_lower(texts))
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = _hash_words(words.values)
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[step : step + len(rolling_hashes)]
        )

    counts = np.maximum(lengths - shingle_size + 1, 1)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    run_starts, weights = find_runs(shingles, np.arange(len(texts)).repeat(counts))
    return ShingleBags(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingles per text.

    Two signatures match at each position with probability equal to the texts' similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
    random register, which keeps the earliest. Sampling stops for a shingle once its arrival time
    exceeds all of its text's registers, so a long text needs little more than one draw per shingle.
    """
    min_times = np.full(bags.texts * size, np.inf)
    min_shingles = np.zeros(bags.texts * size, np.uint64)
    shingles = bags.shingles
    weights = bags.weights
    text_indices = bags.text_of_each()
    last_arrival = np.zeros(len(shingles))
    total_draws = 0
    while len(shingles):
        num_draws = min(1 + total_draws // 4, _MAX_DRAWS_AT_ONCE)
        random_bits = mix64(
            shingles
            + GOLDEN_RATIO_64
            * np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)[
                :, None
            ]
        )
        times = (
            last_arrival
            - np.log(
                ((random_bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
            ).cumsum(axis=0)
            / weights
        )
        registers = text_indices * size + (
            (random_bits & np.uint64(0xFFFFFFFF)).view(np.int64) * size >> 32
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_min = min_times[registers] == times
        min_shingles[registers[is_min]] = np.broadcast_to(shingles, is_min.shape)[
            is_min
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_arrival = times[-1, active]
        total_draws += num_draws
    return min_shingles.reshape(-1, size)


def band_keys(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive registers into one key per text. Different bands never share a key."""
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(registers), num_bands)
    )
    for row in np.moveaxis(registers.reshape(len(registers), num_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_RATIO_64 + row)
    return keys.view(np.int64)


def similarity(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard index of two bags.

    With shingles sorted by x / y, each maximum is the x term after i and the y term before it.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left[1].sum() - x.cumsum()
    y_prefix_sum = right[1].sum() - y.sum() + y.cumsum()
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of left and right texts.

    If shared shingles make up fractions p and q of the two texts' weights, the bound is 1 / (1/p + 1/q - 1).
    It is exact when no shingle repeats.
    """
    shared_shingles = np.intersect1d(left.shingles, right.shingles)
    p, q = np.zeros((2, left.texts, right.texts))
    for left_weights, right_weights in zip(
        _weight_shares(left, shared_shingles), _weight_shares(right, shared_shingles)
    ):
        p += left_weights @ np.sign(right_weights).T
        q += np.sign(left_weights) @ right_weights.T
    return p * q / np.maximum(p + q - p * q, np.finfo(float).tiny)


def _weight_shares(
    bags: ShingleBags, shared_shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's normalized weights for the given shingles, as matrices with a bounded number of columns."""
    text_indices = bags.text_of_each()
    normalized_weights = (
        bags.weights / np.bincount(text_indices, bags.weights)[text_indices]
    )
    order = np.argsort(bags.shingles)
    starts, stops = (
        np.searchsorted(bags.shingles[order], shared_shingles, side)
        for side in ("left", "right")
    )
    for chunk_start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_PRODUCT)
        counts = stops[chunk] - starts[chunk]
        entries = order[concat_ranges(starts[chunk], counts)]
        matrix = np.zeros((bags.texts, len(counts)))
        matrix[text_indices[entries], np.arange(len(counts)).repeat(counts)] = (
            normalized_weights[entries]
        )
        yield matrix


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-empty words eight bytes at a time."""
    data, offsets = flat_bytes(words)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = (lengths.repeat(chunk_counts) - chunk_offsets).view(np.uint64)
    values = uint64_windows[offsets[:-1].repeat(chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return mix64(
        np.add.reduceat(
            mix64(values + remaining_bytes * GOLDEN_RATIO_64),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    )
