"""A small byte-level CNN: embeddings, convolution filters of several widths, max pooling and softmax."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.02
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. A window spans ``stride`` filter positions plus the overlap the widest filter needs."""

    stride: int = 64
    dimensions: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16

    @property
    def window(self) -> int:
        return self.stride + max(self.widths) - 1

    def taps(self) -> np.ndarray:
        """Return a mask over the widest filter's inputs that limits each filter to its own width."""
        tap_positions = np.arange(max(self.widths)).repeat(self.dimensions)
        return tap_positions[:, None] < np.repeat(self.widths, self.filters_per_width)


class Network(NamedTuple):
    """The network weights. Input windows are passed as a byte matrix with one column per window."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._head(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only through each filter's argmax."""
        ngrams, inputs, feature_maps = self._convolve(windows)
        batch_idx = np.arange(len(labels))
        max_positions = feature_maps.argmax(axis=0)
        features, d_logits = self._head(feature_maps.max(axis=0))
        d_logits[batch_idx, labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.output.T) * (features > 0)

        max_idx = max_positions, batch_idx[:, None]
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embeddings.shape[1]
        )
        d_embeddings = np.stack(
            [np.bincount(ngrams[max_idx].ravel(), grad, 256) for grad in d_inputs.T],
            axis=1,
        )
        d_filters = np.einsum("wfi,wf->if", inputs[max_idx], d_pooled)
        return Network(
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter outputs for each position and window."""
        ngrams = np.lib.stride_tricks.sliding_window_view(
            windows, len(self.filters) // self.embeddings.shape[1], axis=0
        )
        inputs = self.embeddings.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        return (
            ngrams,
            inputs,
            (inputs.reshape(-1, len(self.filters)) @ self.filters).reshape(
                *ngrams.shape[:2], -1
            ),
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, arch: Architecture
) -> np.ndarray:
    """Extract one window per start offset, zero-padded from its stop offset onwards."""
    positions = starts + np.arange(arch.window)[:, None]
    return data.take(positions, mode="clip") * (positions < stops)


def init_network(
    arch: Architecture, num_classes: int, rng: np.random.Generator
) -> Network:
    filter_mask = arch.taps()
    params = (
        rng.normal(0, 0.3, (256, arch.dimensions)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(filter_mask.shape[1]),
        rng.normal(
            0, filter_mask.shape[1] ** -0.5, (filter_mask.shape[1], num_classes)
        ),
        np.zeros(num_classes),
    )
    return Network(*(param.astype(np.float32) for param in params))


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    arch: Architecture,
    steps: int,
    batch_size: int,
    seed: int,
) -> Network:
    """Train with Adam on random windows of non-empty texts. Half are truncated to mimic a text's last window."""
    rng = np.random.default_rng(seed)
    filter_mask = arch.taps()
    network = init_network(arch, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=batch_size)
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - arch.stride, offsets[rows]) + 1,
        )
        stops = np.minimum(
            starts + rng.integers(arch.stride // 8, 2 * arch.stride, batch_size) + 1,
            offsets[rows + 1],
        )
        gradients = network.gradients(
            extract_windows(data, starts, stops, arch), labels[rows]
        )
        gradients.filters[~filter_mask] = 0
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
