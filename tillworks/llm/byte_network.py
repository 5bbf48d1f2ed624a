"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. A chunk passes through a convolution, max pooling and a
hidden layer to produce a logit, and the mean logit over all chunks gives the text's probability.
The cost is linear in the text length, and no part of the text is skipped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import (
    PAD_VALUE,
    sizes_to_offsets,
    to_padded_matrix,
    concat_ranges,
    to_byte_buffers,
    sigmoid,
)

CHUNK_BYTES = 256

_FILTER_WIDTH = 4
_FILTERS = 16
_HIDDEN_UNITS = 16
# Chunks overlap so that every convolution window lies entirely within one chunk.
_STRIDE = CHUNK_BYTES - _FILTER_WIDTH + 1
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


class ByteNetwork(NamedTuple):
    """Network weights. ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        chunks, offsets = split_into_chunks(texts)
        pooled = np.concatenate(
            [
                self._responses(chunks[start : start + _CHUNKS_PER_BATCH]).max(axis=0)
                for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
            ]
        )
        logits = self._hidden_units(pooled) @ self.output + self.output_bias
        return sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))

    def gradient(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean log loss. All texts must have the same chunk count."""
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self._responses(flat_chunks)
        pooled = activations.max(axis=0)
        hidden = self._hidden_units(pooled)
        logits = (
            (hidden @ self.output + self.output_bias)
            .reshape(chunks.shape[:2])
            .mean(axis=1)
        )

        grad_logits = np.repeat(sigmoid(logits) - labels, chunks.shape[1]) / len(
            flat_chunks
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        max_positions = (activations == pooled).argmax(axis=0)
        for offset, grad in enumerate(grad_filters):
            byte_values = np.take_along_axis(
                flat_chunks, max_positions + offset, axis=1
            )
            np.add.at(grad, (byte_values, np.arange(_FILTERS)), grad_pooled)
        output_grads = hidden.T @ grad_logits, grad_logits.sum(keepdims=True)
        return (
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *output_grads,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter.

        For one-hot bytes, the convolution reduces to a sum of row lookups.
        """
        byte_values = np.ascontiguousarray(chunks.T, np.intp)
        activations = self.filters[0].take(byte_values[:_STRIDE], axis=0)
        for offset in range(1, _FILTER_WIDTH):
            activations += self.filters[offset].take(
                byte_values[offset : offset + _STRIDE], axis=0
            )
        return activations

    def _hidden_units(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per chunk, and the offsets delimiting each text's rows.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk, including empty
    ones, are padded.
    """
    data, offsets = to_byte_buffers(texts)
    sizes = np.diff(offsets)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = 1 - (-last_starts // _STRIDE)
    rows = np.repeat(np.arange(len(sizes)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * _STRIDE, last_starts[rows]
    )
    return to_padded_matrix(
        data, offsets[rows] + starts, sizes[rows], CHUNK_BYTES
    ), sizes_to_offsets(counts)


def fit(
    chunks: np.ndarray,
    labels: np.ndarray,
    steps: int = 800,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on sampled chunks of each labelled text. With no data, all scores are 0.5."""
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        rng.normal(0, 0.05, (_FILTER_WIDTH, PAD_VALUE + 1, _FILTERS)).astype(
            np.float32
        ),
        rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS)),
        np.full(_HIDDEN_UNITS, 0.1),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return network
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        grads = network.gradient(chunks[batch_indices], labels[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network
