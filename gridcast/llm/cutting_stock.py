"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

All functions operate on a histogram with at most one entry per size, regardless of the item count.
A *pattern* gives the number of items of each size packed into one bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Stop once no plan could reduce the bin count by more than this fraction.
OPTIMALITY_GAP = 1e-3
_EPSILON = 1e-9
_ROUNDS_PER_SIZE = 20


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best unbounded knapsack value and its pattern for every capacity up to ``capacity``.

    ``sizes`` must be sorted in ascending order.
    """
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for cap, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        candidates = values[cap - sizes[:n_feasible]] + prices[:n_feasible]
        if n_feasible and candidates[best := candidates.argmax()] > 0:
            values[cap], patterns[cap] = candidates[best], patterns[cap - sizes[best]]
            patterns[cap, best] += 1
    return values, patterns


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = OPTIMALITY_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method with one basic pattern per size. Each round computes the dual
    prices, then solves a knapsack to generate the best candidate pattern containing each size.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    bins = inverse @ demand
    for _ in range(_ROUNDS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        values, patterns = solve_knapsack(sizes, prices, capacity)
        lower_bound = max(sizes @ demand / capacity, bins.sum() / values[-1])
        if bins.sum() <= lower_bound * (1 + gap):
            break
        candidates = patterns[capacity - sizes] + np.eye(len(sizes))
        for _ in sizes:
            profits = candidates @ prices - 1
            if profits[entering := profits.argmax()] <= (values[-1] - 1) / 4:
                break
            direction = inverse @ candidates[entering]
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[
                ((bins[eligible] + _EPSILON) / direction[eligible]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = bins[leaving] / direction[leaving]
            nonzero = np.flatnonzero(np.abs(direction) > _EPSILON)
            inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
            bins = np.maximum(bins - step * direction, 0)
            prices = prices - profits[entering] * pivot_row
            basis[leaving], inverse[leaving], bins[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
    return basis.astype(np.int64), bins


def build_integer_plan(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer bin counts that pack every item exactly once.

    The LP solution is rounded down, then rounded up where enough items remain, largest fractional
    part first. The few leftover items are packed greedily into additional bins, largest item first.
    """
    patterns, bins = solve_lp_relaxation(sizes, demand, capacity)
    remaining = demand.copy()
    floors = np.floor(bins + _EPSILON)
    rounded_up = [
        (patterns[i], 1)
        for i in np.argsort(floors - bins, kind="stable")
        if bins[i] > floors[i]
    ]
    for pattern, target_count in [*zip(patterns, floors), *rounded_up]:
        if count := int(min(target_count, _max_pattern_repeats(remaining, pattern))):
            remaining -= count * pattern
            yield pattern, count
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = capacity
        for size_idx in np.flatnonzero(remaining)[::-1]:
            pattern[size_idx] = min(
                remaining[size_idx], free_capacity // sizes[size_idx]
            )
            free_capacity -= pattern[size_idx] * sizes[size_idx]
        count = _max_pattern_repeats(remaining, pattern)
        remaining -= count * pattern
        yield pattern, count


def _max_pattern_repeats(item_counts: np.ndarray, pattern: np.ndarray) -> int:
    return int((item_counts[pattern > 0] // pattern[pattern > 0]).min())
