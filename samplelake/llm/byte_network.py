"""A small convolutional classifier of fixed-length byte windows, in NumPy.

The network consists of a byte embedding, convolutions of several widths, global max pooling and a softmax output
layer (Kim, "Convolutional neural networks for sentence classification", 2014).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (1, 2, 3, 5)

# Filters are applied at STRIDE positions per window. WINDOW just fits the widest filter at the last position.
STRIDE = 124
WINDOW = STRIDE + max(FILTER_WIDTHS) - 1

# Padding token for window positions past the end of the text.
PAD = 256

_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """Network weights. Filters are stored as columns of one matrix, zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``WINDOW`` tokens."""
        return self._classify(self._convolve(windows)[2].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean cross-entropy loss. They flow only through each filter's argmax."""
        ngrams, patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        max_idx = feature_maps.argmax(axis=0), rows[:, None]
        grad_embedded = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        tokens = ngrams[max_idx].ravel()
        return ByteNetwork(
            np.stack(
                [np.bincount(tokens, column, PAD + 1) for column in grad_embedded.T],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches[max_idx], grad_pooled)
            * _filter_width_mask(self.filters.shape[1]),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token n-grams, their embeddings and the feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1).transpose(
            1, 0, 2
        )
        patches = self.embedding.take(ngrams, axis=0).reshape(STRIDE, len(windows), -1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return ngrams, patches, feature_maps.reshape(STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    n_steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on class-balanced batches, randomly truncating about a quarter of the windows."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = _init_network(
        rng, filters_per_width * len(FILTER_WIDTHS), len(class_counts)
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (n_steps, _BATCH_WINDOWS),
        p=1 / class_counts[labels] / len(class_counts),
    )
    for step, batch in enumerate(batches, 1):
        lengths = rng.integers(8, 4 * WINDOW, (len(batch), 1))
        gradients = network.gradients(
            np.where(np.arange(WINDOW) < lengths, windows[batch], PAD), labels[batch]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(
    rng: np.random.Generator, n_filters: int, n_classes: int
) -> ByteNetwork:
    mask = _filter_width_mask(n_filters)
    weights = (
        rng.normal(0, 0.5, (PAD + 1, _EMBEDDING_SIZE)),
        rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(n_filters),
        rng.normal(0, 0.05, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in weights))


def _filter_width_mask(n_filters: int) -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that lie within each filter's width."""
    positions = np.arange(max(FILTER_WIDTHS)).repeat(_EMBEDDING_SIZE)
    return positions[:, None] < np.repeat(
        FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS)
    )
