"""Training and inference for a small convolutional network that classifies byte windows.

The network consists of a byte embedding, convolution filters of several widths, max-over-time
pooling and a softmax output layer (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Windows per inference batch, small enough for the activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 48


@dataclass(frozen=True)
class NetworkSettings:
    window_bytes: int = 96
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 1200
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork(NamedTuple):
    """Network weights. Narrow filters are zero-padded so one matrix product applies all widths."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each byte window."""
        batches = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        pooled = [self._convolve(batch)[1].max(axis=0) for batch in batches]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradient of the mean cross-entropy loss for each weight array."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        window_ids = np.arange(len(windows))
        hidden, logits_grad = self._classify(activations.max(axis=0))
        logits_grad[window_ids, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = (logits_grad @ self.output.T) * (hidden > 0)
        embedding_size = self.embedding.shape[1]
        byte_positions = max_positions[:, :, None] + np.arange(
            len(self.filters) // embedding_size
        )
        embedding_offsets = (
            windows[window_ids[:, None, None], byte_positions].astype(np.int64)[
                ..., None
            ]
            * embedding_size
        )
        embedding_grad = np.bincount(
            (embedding_offsets + np.arange(embedding_size)).ravel(),
            (pooled_grad[:, :, None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return ByteNetwork(
            embedding=embedding_grad.reshape(self.embedding.shape),
            filters=np.einsum(
                "wfp,wf->pf", patches[max_positions, window_ids[:, None]], pooled_grad
            ),
            filter_bias=pooled_grad.sum(axis=0),
            output=hidden.T @ logits_grad,
            output_bias=logits_grad.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and filter activations, indexed by position and window."""
        embedding_size, (patch_size, num_filters) = (
            self.embedding.shape[1],
            self.filters.shape,
        )
        embedded = self.embedding.take(windows, axis=0).reshape(
            -1, windows.shape[1] * embedding_size
        )
        patches = (
            sliding_window_view(embedded, patch_size, axis=1)[:, ::embedding_size]
            .swapaxes(0, 1)
            .copy()
        )
        activations = patches.reshape(-1, patch_size) @ self.filters
        return patches, activations.reshape(*patches.shape[:2], num_filters)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> ByteNetwork:
    """Train with Adam, truncating a third of each batch so the model also learns short texts."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * settings.embedding_size)[:, None]
        < widths * settings.embedding_size
    )
    initial_weights = (
        rng.normal(0, 0.5, (256, settings.embedding_size)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), labels.max() + 1)),
        np.zeros(labels.max() + 1),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(windows), size=settings.batch_windows)
        lengths = rng.integers(2, settings.window_bytes // 2, settings.batch_windows)
        lengths[settings.batch_windows // 3 :] = settings.window_bytes
        batch = windows[batch_indices] * (
            np.arange(settings.window_bytes) < lengths[:, None]
        )
        gradients = network.gradients(batch, labels[batch_indices])
        gradients.filters[~filter_mask] = 0
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network
