"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The algorithm processes a text's groups sequentially. To amortize Python loop overhead, it is
vectorized across many short texts: each step processes the next group of every text in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridcast.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_runs,
    runs_from_mask,
)

# Large enough to amortize NumPy's per-call overhead, and small enough for the working arrays to stay in cache.
PARALLEL_BATCH_BYTES = 1 << 17


class _FinalizedGroups(NamedTuple):
    """Groups whose Lyndon prefix is complete. Each member is ``repeats`` copies of it, followed by suffix ``rest``."""

    heads: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. Each group occupies the suffix array range from its ``head`` to ``end[head]``.

    A group's members are appended to ``roster`` once, in text order. Deletion is lazy: reads skip stale entries.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        # Each suffix gets one initial entry plus one per promotion, and each promotion consumes one of its children.
        self.roster = np.empty(2 * size, np.int64)
        self.listed = 0
        self.head, self.end, self.head_below, self.first_entry, self.entries = np.empty(
            (5, size + 1), np.int64
        )
        sorted_keys = np.sort((symbols << 32) + np.arange(size))
        heads, sizes = find_runs(sorted_keys >> 32)
        self._found(sorted_keys & 0xFFFFFFFF, heads, heads, sizes)

    def members(self, heads: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order within each group."""
        entry_counts = self.entries[heads]
        candidates = self.roster[concat_ranges(self.first_entry[heads], entry_counts)]
        return candidates.compress(self.head[candidates] == heads.repeat(entry_counts))

    def promote(self, suffixes: np.ndarray, child_counts: np.ndarray) -> None:
        """Move suffixes, given in text order, into new groups just above their old ones, by ascending child count."""
        sort_keys = (self.head[suffixes] << 32) + child_counts
        order = sort_keys.argsort(kind="stable")
        sort_keys = sort_keys[order]
        run_starts, sizes = find_runs(sort_keys)
        old_heads = sort_keys[run_starts] >> 32
        first_subgroups, subgroup_counts = find_runs(old_heads)
        last_sibling_ends = (run_starts + sizes)[
            first_subgroups + subgroup_counts - 1
        ].repeat(subgroup_counts)
        new_heads = self.end[old_heads] - (last_sibling_ends - run_starts)

        # If all members of a group are promoted, the lowest new group reuses its head.
        partial_splits = first_subgroups.compress(
            new_heads[first_subgroups] > old_heads[first_subgroups]
        )
        self._span(old_heads[partial_splits], new_heads[partial_splits])
        self._found(suffixes[order], run_starts, new_heads, sizes)

    def _found(
        self,
        suffixes: np.ndarray,
        run_starts: np.ndarray,
        heads: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Create one group for each run of suffixes."""
        self.roster[self.listed : self.listed + len(suffixes)] = suffixes
        self.first_entry[heads], self.entries[heads] = self.listed + run_starts, sizes
        self.listed += len(suffixes)
        self.head[suffixes] = heads.repeat(sizes)
        self._span(heads, heads + sizes)

    def _span(self, heads: np.ndarray, ends: np.ndarray) -> None:
        self.end[heads], self.head_below[ends] = ends, heads


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each text concatenated in ``data``, with entries as positions in ``data``."""
    offsets = lengths_to_offsets(lengths)
    suffixes = np.empty(len(data), np.int64)
    # Batch texts of similar length, since they take a similar number of steps.
    length_order = lengths.argsort()
    for batch in chunk_by_size(lengths[length_order], PARALLEL_BATCH_BYTES):
        text_indices = length_order[batch]
        positions = concat_ranges(offsets[text_indices], lengths[text_indices])
        suffixes[positions[_ranks(data[positions], lengths[text_indices])]] = positions
    return suffixes


def _ranks(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each suffix's index in the per-text suffix arrays, concatenated in the same order as the texts."""
    text_ids = np.arange(1, len(lengths) + 1)
    byte_text_ids = text_ids.repeat(lengths)
    # Insert a sentinel, smaller than any byte, before the first text and after every text.
    byte_positions = np.arange(len(data)) + byte_text_ids
    sentinel_positions = np.cumsum(lengths + 1)
    symbols = np.zeros(len(data) + len(lengths) + 1, np.int64)
    symbols[byte_positions], symbols[sentinel_positions] = (
        byte_text_ids * 257 + data + 1,
        text_ids * 257,
    )
    lower_bounds = sentinel_positions - lengths + 1
    finalized_groups = list(
        _finalize_groups_descending(
            _SuffixGroups(symbols), lower_bounds + lengths, lower_bounds
        )
    )

    # Group members share a Lyndon prefix, and the suffix after its repeats is in a lower, already ranked group.
    rank = np.empty(len(symbols), np.int64)
    rank[sentinel_positions] = lower_bounds - 1
    for heads, sizes, members, repeats, rest in reversed(finalized_groups):
        order = (((heads.repeat(sizes) + repeats) << 32) + rank[rest]).argsort(
            kind="stable"
        )
        rank[members[order]] = concat_ranges(heads, sizes)
    return rank[byte_positions] - byte_text_ids - 1


def _finalize_groups_descending(
    groups: _SuffixGroups, upper_bounds: np.ndarray, lower_bounds: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Finalize each text's groups, from the one ending at ``upper_bounds`` to the one starting at ``lower_bounds``.

    Finalizing a group appends its prefix to that of each member's previous smaller suffix. Pending suffixes
    form a doubly linked list in text order, so that suffix is the predecessor of a run of members.
    """
    prev_link = np.arange(-1, len(groups.head) - 1)
    next_link = np.arange(1, len(groups.head) + 1)
    while (is_active := upper_bounds > lower_bounds).any():
        upper_bounds = upper_bounds[is_active]
        lower_bounds = lower_bounds[is_active]
        heads = groups.head_below[upper_bounds]
        members = groups.members(heads)

        predecessors = prev_link[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, child_counts = runs_from_mask(is_run_start)
        run_ends = run_starts + child_counts
        previous_smaller = predecessors[run_starts]
        rest = next_link[members[run_ends - 1]]
        next_link[previous_smaller], prev_link[rest] = rest, previous_smaller
        groups.promote(previous_smaller, child_counts)

        repeats = run_ends.repeat(child_counts) - np.arange(len(members))
        yield _FinalizedGroups(
            heads, upper_bounds - heads, members, repeats, rest.repeat(child_counts)
        )
        upper_bounds = heads
