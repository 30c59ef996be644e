"""A CNN classifier over fixed-length byte windows: embedding, multi-width convolution, max pooling and softmax."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wordtide.llm.arrays import concat_ranges, lengths_to_row_indices, get_text_buffers

EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Stride in bytes. Windows overlap so that every filter is applied at every position in a text.
WINDOW_STRIDE = 128
WINDOW_BYTES = WINDOW_STRIDE + MAX_FILTER_WIDTH - 1
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# All filters share one weight matrix. The mask keeps weights beyond each filter's width at zero.
WIDTH_MASK = (
    np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)
    < EMBEDDING_SIZE * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
BATCH_WINDOWS = 64


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded, ASCII-lowercased byte windows.

    Return the windows, the source text index of each, and their byte counts excluding overlap and padding.
    """
    data, offsets = get_text_buffers(texts)
    n_windows = (np.diff(offsets) + WINDOW_STRIDE - 1) // WINDOW_STRIDE
    text_indices = lengths_to_row_indices(n_windows)
    starts = offsets[text_indices] + WINDOW_STRIDE * concat_ranges(0, n_windows)
    lowercased = np.frombuffer(data.tobytes().lower() + bytes(WINDOW_BYTES), np.uint8)
    windows = sliding_window_view(lowercased, WINDOW_BYTES)[starts]
    remaining_bytes = offsets[text_indices + 1] - starts
    windows[np.arange(WINDOW_BYTES) >= remaining_bytes[:, None]] = PADDING_BYTE
    return windows, text_indices, np.minimum(remaining_bytes, WINDOW_STRIDE)


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filters)), self.filters.dtype)
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=2).T
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        patches = self._patches(windows)
        window_indices = np.arange(len(windows))[:, None]
        feature_maps = self._responses(patches)
        max_indices = feature_maps.argmax(axis=2).T
        hidden, grad_logits = self._classify(
            feature_maps[np.arange(len(self.filters)), window_indices, max_indices]
        )
        grad_logits[window_indices[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_SIZE
        )
        patch_bytes = windows[
            window_indices[:, :, None],
            max_indices[:, :, None] + np.arange(MAX_FILTER_WIDTH),
        ].ravel()
        return ByteNetwork(
            embedding=np.column_stack(
                [np.bincount(patch_bytes, column, 256) for column in grad_patches.T]
            ),
            filters=np.einsum(
                "wf,wfp->fp", grad_pooled, patches[window_indices, max_indices]
            )
            * WIDTH_MASK,
            filter_bias=grad_pooled.sum(axis=0),
            output=hidden.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the embeddings of the ``MAX_FILTER_WIDTH`` bytes starting at each position in each window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return np.ascontiguousarray(
            sliding_window_view(embedded, MAX_FILTER_WIDTH * EMBEDDING_SIZE, 1)[
                :, ::EMBEDDING_SIZE
            ]
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (filters, windows, positions)."""
        return (self.filters @ patches.reshape(-1, patches.shape[2]).T).reshape(
            len(self.filters), len(patches), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, n_steps: int, learning_rate: float = 0.02
) -> ByteNetwork:
    """Train a network on windows and zero-based class labels, using Adam with linear learning rate decay.

    Classes are sampled with equal probability. Training is deterministic given the same rows in the same order.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    initial_weights = ByteNetwork(
        embedding=rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        filters=rng.normal(0, 0.2, WIDTH_MASK.shape) * WIDTH_MASK,
        filter_bias=np.zeros(len(WIDTH_MASK)),
        output=rng.normal(0, 0.1, (len(WIDTH_MASK), len(class_counts))),
        output_bias=np.zeros(len(class_counts)),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(windows),
        (n_steps, BATCH_WINDOWS),
        p=1 / (len(class_counts) * class_counts[labels]),
    )
    for step, batch in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
