"""A convolutional network that classifies fixed-length windows of bytes.

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer (Kim, "Convolutional Neural Networks for Sentence Classification",
2014).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BATCH_WINDOWS = 128
LEARNING_RATE = 0.02
LABEL_SMOOTHING = 0.002
ADAM_DECAYS = 0.9, 0.999


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is (taps, embedding, filters); narrow ones are zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Apply all filters in one matrix product, returning (positions, windows, filters)."""
        taps, embedding_size, num_filters = self.filters.shape
        patches = self.embedding.take(
            sliding_window_view(windows.T, taps, axis=0), axis=0
        )
        responses = patches.reshape(-1, taps * embedding_size) @ self.filters.reshape(
            -1, num_filters
        )
        return responses.reshape(-1, len(windows), num_filters)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log probabilities with one row per ``uint8`` window and one column per class."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled[batch] = self._responses(windows[batch]).max(axis=0)
        features = np.maximum(pooled + self.filter_bias, 0)
        return log_softmax(features @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy against per-row target probabilities."""
        responses = self._responses(windows)
        max_positions = responses.argmax(axis=0)
        features = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        probs = np.exp(log_softmax(features @ self.output + self.output_bias))
        grad_logits = (probs - targets) / len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        # Only the bytes at a filter's max position get a gradient, so accumulate it by byte value.
        taps, _, num_filters = self.filters.shape
        grad_bytes = np.empty((taps, 256, num_filters), self.filters.dtype)
        for tap in range(taps):
            byte_values = np.take_along_axis(
                windows, max_positions + tap, axis=1
            ).astype(np.int64)
            indices = (byte_values * num_filters + np.arange(num_filters)).ravel()
            grad_bytes[tap] = np.bincount(
                indices, grad_pooled.ravel(), 256 * num_filters
            ).reshape(256, num_filters)
        return ByteNetwork(
            embedding=(grad_bytes @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            filters=self.embedding.T @ grad_bytes,
            filter_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filter_widths: Sequence[int],
    embedding_size: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam, using one filter per entry of ``filter_widths``. Labels are zero-based."""
    rng = np.random.default_rng(seed)
    num_classes = labels.max() + 1
    num_filters = len(filter_widths)
    taps = max(filter_widths)
    filter_mask = (np.arange(taps)[:, None] < np.asarray(filter_widths))[:, None, :]

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = ByteNetwork(
        embedding=init_weights(0.3, 256, embedding_size),
        filters=init_weights(embedding_size**-0.5, taps, embedding_size, num_filters)
        * filter_mask,
        filter_bias=np.zeros(num_filters, np.float32),
        output=init_weights(num_filters**-0.5, num_filters, num_classes),
        output_bias=np.zeros(num_classes, np.float32),
    )
    targets = (
        np.eye(num_classes) * (1 - LABEL_SMOOTHING) + LABEL_SMOOTHING / num_classes
    ).astype("f4")
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in ADAM_DECAYS
    )
    beta1, beta2 = ADAM_DECAYS
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=BATCH_WINDOWS)
        gradients = network.gradients(windows[batch], targets[labels[batch]])
        gradients = gradients._replace(filters=gradients.filters * filter_mask)
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
            weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network
