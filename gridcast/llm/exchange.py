"""Exchange clustering (Kneser and Ney, 1993) on a square matrix of bigram counts."""

from __future__ import annotations

import numpy as np


def class_bigrams(
    bigrams: np.ndarray, class_ids: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    one_hot = np.eye(n_classes)[class_ids]
    return one_hot.T @ bigrams @ one_hot


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign each unit a class, greedily maximizing the likelihood of a class bigram model.

    Class 0 is reserved for unit 0. The other units are assigned round-robin by frequency, then moved
    one at a time to the class with the highest likelihood gain, until convergence or the sweep limit.
    """
    frequency = bigrams.sum(axis=0)
    units = 1 + np.argsort(-frequency[1:], kind="stable")
    class_ids = np.zeros(len(bigrams), np.int64)
    class_ids[units] = 1 + np.arange(len(units)) % (n_classes - 1)
    class_counts = class_bigrams(bigrams, class_ids, n_classes)

    for _ in range(sweeps):
        old_class_ids = class_ids.copy()
        for unit in units[frequency[units] > 0]:
            old_class = class_ids[unit]
            self_loops = bigrams[unit, unit]
            outgoing, incoming = (
                np.bincount(class_ids, counts, n_classes)
                for counts in (bigrams[unit], bigrams[:, unit])
            )
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            class_ids[unit] = move_to_best_class(
                class_counts, old_class, outgoing, incoming, self_loops
            )
        if np.array_equal(old_class_ids, class_ids):
            break
    return class_ids


def move_to_best_class(
    class_counts: np.ndarray,
    old_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Move a unit from ``old_class`` to its best class and return it, updating the class bigram counts in place.

    ``self_loops`` counts how often the unit follows itself. ``outgoing`` and ``incoming`` count its
    other successors and predecessors by class.
    """
    _add_unit_counts(class_counts, old_class, -outgoing, -incoming, -self_loops)
    gains = _log_likelihood_gains(class_counts, outgoing, incoming, self_loops)
    best_class = 1 + int(gains[1:].argmax())
    new_class = best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
    _add_unit_counts(class_counts, new_class, outgoing, incoming, self_loops)
    return new_class


def _add_unit_counts(
    class_counts: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    class_counts[class_id] += outgoing
    class_counts[:, class_id] += incoming
    class_counts[class_id, class_id] += self_loops


def _log_likelihood_gains(
    class_counts: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a unit with these neighbour counts to each class."""
    diagonal = class_counts.diagonal()
    return (
        _n_log_n_delta(class_counts[:, outgoing > 0], outgoing[outgoing > 0]).sum(
            axis=1
        )
        + _n_log_n_delta(class_counts[incoming > 0], incoming[incoming > 0, None]).sum(
            axis=0
        )
        + _n_log_n_delta(diagonal, outgoing + incoming + self_loops)
        - _n_log_n_delta(diagonal, outgoing)
        - _n_log_n_delta(diagonal, incoming)
        - _n_log_n_delta(
            class_counts.sum(axis=1) + incoming, outgoing.sum() + self_loops
        )
        - _n_log_n_delta(
            class_counts.sum(axis=0) + outgoing, incoming.sum() + self_loops
        )
    )


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when ``increment`` is added to ``counts``."""
    updated = counts + increment
    return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
