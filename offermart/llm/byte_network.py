"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Bytes are embedded, convolved and max-pooled within each
chunk, and a logistic head combines each filter's mean and maximum across chunks. Mean pooling
captures the text's overall character, while max pooling captures patterns found anywhere in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offermart.llm.arrays import sizes_to_offsets, concat_ranges

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16

_PADDING = 256
_CHUNK_BATCH_SIZE = 8


class ByteNetwork(NamedTuple):
    """The network's weights, or their gradients with the same shapes."""

    embedding: np.ndarray  # (byte values + padding, embedding_dim)
    filters: np.ndarray  # (filters, kernel width, embedding_dim)
    filter_bias: np.ndarray  # (filters,)
    head: np.ndarray  # (2, filters), for mean and max pooling
    head_bias: np.ndarray  # (1,)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, chunk_counts = _chunk_texts(texts)
        return self._verdict(self._features(self._peaks(chunks)[0], chunk_counts))

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> ByteNetwork:
        """Compute the mean log loss gradient, which flows only through max-pooled activations."""
        chunks, chunk_counts = _chunk_texts(texts)
        activations, positions = self._peaks(chunks)
        features = self._features(activations, chunk_counts)
        logit_grads = ((self._verdict(features) - labels) / len(labels)).astype(
            activations.dtype
        )

        text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        max_weights = (activations == features[text_ids, 1]).astype(activations.dtype)
        max_weights /= np.add.reduceat(
            max_weights, sizes_to_offsets(chunk_counts)[:-1]
        )[text_ids]
        local_grads = (
            self.head[0] / chunk_counts[text_ids, None].astype(activations.dtype)
            + self.head[1] * max_weights
        )
        conv_grads = logit_grads[text_ids, None] * local_grads * (activations > 0)

        window_indices = positions[:, :, None] + np.arange(self.filters.shape[1])
        window_bytes = chunks[np.arange(len(chunks))[:, None, None], window_indices]
        # Accumulate the gradient per filter, tap and byte value.
        taps = np.arange(window_bytes[0].size).reshape(window_bytes[0].shape)
        byte_grads = np.bincount(
            (taps * len(self.embedding) + window_bytes).ravel(),
            np.broadcast_to(conv_grads[:, :, None], window_bytes.shape).ravel(),
            taps.size * len(self.embedding),
        ).reshape(taps.size, -1)
        return ByteNetwork(
            embedding=byte_grads.T @ self.filters.reshape(taps.size, -1),
            filters=(byte_grads @ self.embedding).reshape(self.filters.shape),
            filter_bias=conv_grads.sum(axis=0),
            head=np.tensordot(logit_grads, features, 1),
            head_bias=logit_grads.sum(keepdims=True),
        )

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum ReLU activation and its position for each chunk and filter."""
        filters = self.filters.reshape(len(self.filters), -1)
        max_responses = np.empty((len(chunks), len(filters)), filters.dtype)
        positions = np.empty(max_responses.shape, np.int16)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            embedded = self.embedding.take(chunks[batch], axis=0)
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), filters.shape[1], 1
            )
            windows = np.ascontiguousarray(windows[:, :: embedded.shape[2]])
            responses = filters @ windows.transpose(0, 2, 1)
            positions[batch] = max_indices = responses.argmax(axis=2)
            max_responses[batch] = np.take_along_axis(
                responses, max_indices[:, :, None], 2
            )[:, :, 0]
        return np.maximum(max_responses + self.filter_bias, 0), positions

    @staticmethod
    def _features(activations: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        starts = sizes_to_offsets(chunk_counts)[:-1]
        means = (
            np.add.reduceat(activations, starts, dtype=np.float64)
            / chunk_counts[:, None]
        )
        return np.stack((means, np.maximum.reduceat(activations, starts)), axis=1)

    def _verdict(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.head).sum(axis=(1, 2)) + self.head_bias
        return np.exp(-np.logaddexp(0, -logits))


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    *,
    filters: int = 32,
    width: int = 5,
    embedding_dim: int = 8,
    steps: int = 300,
    batch_size: int = 24,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Fit all weights with Adam on whole texts.

    If either class is missing, training is skipped and the model predicts the smoothed label mean.
    """
    if not 0 < width <= CHUNK_OVERLAP + 1:
        raise ValueError(f"width must be from 1 to {CHUNK_OVERLAP + 1}")
    rng = np.random.default_rng(seed)
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    initial_weights = (
        rng.normal(0, 0.5, (_PADDING + 1, embedding_dim)),
        rng.normal(0, (width * embedding_dim) ** -0.5, (filters, width, embedding_dim)),
        np.zeros(filters),
        np.zeros((2, filters)),
        np.log([(num_positive + 1) / (num_negative + 1)]),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    if not num_positive or not num_negative:
        return network

    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch = rng.choice(len(texts), min(batch_size, len(texts)), replace=False)
        gradients = network.gradient([texts[n] for n in batch], labels[batch])
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per chunk, and the number of chunks per text.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    chunk_counts = 1 - (-last_starts // stride)
    starts = np.minimum(
        stride * concat_ranges(np.zeros_like(chunk_counts), chunk_counts),
        np.repeat(last_starts, chunk_counts),
    )
    data = np.frombuffer(b"".join((*texts, bytes(CHUNK_BYTES))), np.uint8)
    offsets = starts + np.repeat(sizes_to_offsets(sizes)[:-1], chunk_counts)
    chunks = sliding_window_view(data, CHUNK_BYTES)[offsets].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(sizes, chunk_counts)[:, None]] = _PADDING
    return chunks, chunk_counts
