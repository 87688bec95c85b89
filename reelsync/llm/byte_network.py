"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over a chunk's byte embeddings and max-pooled.
A hidden layer maps these peak responses, and their dispersion across the chunk's spans, to hidden activations
(`traits`). The activations are mean- and max-pooled over all chunks to produce one probability, which therefore
reflects both the text as a whole and its worst passage.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelsync.llm.batches import concat_ranges, get_bytes_and_offsets, find_run_starts

FILTER_BYTES = 8
STRIDE = 2
SPANS = 2
WINDOWS_PER_SPAN = 24
HOP_BYTES = SPANS * WINDOWS_PER_SPAN * STRIDE
CHUNK_BYTES = HOP_BYTES + FILTER_BYTES - STRIDE
EMBEDDING_SIZE = 8
FILTERS = 32
TRAITS = 32
# Padding token for texts shorter than one chunk.
PADDING = 256
CHUNKS_AT_ONCE = 1024
# Sized so that the filter responses fit in the CPU cache.
CHUNKS_PER_CONVOLUTION = 48
LEAST_VARIETY = 1e-3
TYPICAL_VARIETY = 0.1
# Upweight dispersion, which is only one of many features. Otherwise, with few training examples, the model learns
# their vocabulary instead of their repetitiveness.
VARIETY_WEIGHT = 3


class Network(NamedTuple):
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    traits: np.ndarray
    trait_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(rng: np.random.Generator, log_odds: float) -> Network:
    """Initialize a network with random lower layers and an output layer that predicts `log_odds` for every text."""
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    weights = Network(
        embeddings=rng.normal(0, 0.3, (PADDING + 1, EMBEDDING_SIZE)),
        filters=rng.normal(0, fan_in**-0.5, (FILTERS, fan_in)),
        filter_bias=np.zeros(FILTERS),
        traits=rng.normal(0, FILTERS**-0.5, (FILTERS + 1, TRAITS)),
        trait_bias=np.zeros(TRAITS),
        output=np.zeros(2 * TRAITS),
        output_bias=np.array([log_odds]),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def predict_proba(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the predicted probability for each full text. Activation memory does not grow with text length."""
    pool = _PoolingState(len(texts))
    for text_ids, tokens in _iter_chunk_batches(texts):
        peaks = np.concatenate(
            [responses.max(axis=2) for responses in _convolve(network, tokens)]
        )
        pool.add(text_ids, _hidden_layer(network, _compute_features(network, peaks)))
    return _output_layer(network, pool.summary())


def compute_gradients(
    network: Network, texts: pa.Array, targets: np.ndarray
) -> Network:
    """Compute the gradient of the cross-entropy loss over full texts, weighting each class present equally.

    The forward pass caches each filter's argmax window. The backward pass accumulates gradients in batches of chunks.
    """
    pool, cache = _PoolingState(len(texts)), []
    for text_ids, tokens in _iter_chunk_batches(texts):
        max_pooled = (
            (responses.max(axis=2), responses.argmax(axis=2))
            for responses in _convolve(network, tokens)
        )
        peaks, peak_indices = map(np.concatenate, zip(*max_pooled))
        hidden = _hidden_layer(network, _compute_features(network, peaks))
        pool.add(text_ids, hidden)
        cache.append((peaks, peak_indices.astype(np.uint8), hidden))

    class_sizes = (targets == targets[:, None]).sum(axis=1)
    d_logits = (
        (_output_layer(network, pool.summary()) - targets)
        / class_sizes
        / len(np.unique(targets))
    )
    d_mean, d_max = np.hsplit(np.outer(d_logits, network.output), 2)
    grads = [np.zeros(weights.shape) for weights in network[:-2]]
    for (text_ids, tokens), (peaks, peak_indices, hidden) in zip(
        _iter_chunk_batches(texts), cache, strict=True
    ):
        d_hidden = (d_mean / pool.chunks)[text_ids] + (d_max / pool.ties)[text_ids] * (
            hidden == pool.maxima[text_ids]
        )
        for grad, batch_grad in zip(
            grads,
            _backward(network, tokens, peaks, peak_indices, d_hidden * (hidden > 0)),
        ):
            grad += batch_grad
    return Network(
        *grads,
        output=d_logits @ pool.summary(),
        output_bias=d_logits.sum(keepdims=True)
    )


class _PoolingState:
    """Running sum, maximum and count of chunks tied at the maximum, per text and hidden unit."""

    def __init__(self, num_texts: int):
        self.sums, self.maxima, self.ties = np.zeros((3, num_texts, TRAITS))
        self.chunks = np.zeros((num_texts, 1))

    def add(self, text_ids: np.ndarray, traits: np.ndarray) -> None:
        starts = find_run_starts(text_ids)
        unique_ids = text_ids[starts]
        previous_max = self.maxima[unique_ids]
        self.maxima[unique_ids] = np.maximum(
            previous_max, np.maximum.reduceat(traits, starts)
        )
        self.ties[unique_ids] *= self.maxima[unique_ids] == previous_max
        self.ties[unique_ids] += np.add.reduceat(
            traits == self.maxima[text_ids], starts, dtype=np.int64
        )
        self.sums[unique_ids] += np.add.reduceat(traits, starts)
        self.chunks[unique_ids, 0] += np.diff(starts, append=len(text_ids))

    def summary(self) -> np.ndarray:
        return np.hstack([self.sums / self.chunks, self.maxima])


def _backward(
    network: Network,
    tokens: np.ndarray,
    peaks: np.ndarray,
    peak_indices: np.ndarray,
    d_hidden: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return a chunk batch's gradients for the layers below the output. Filters get gradient only at their peaks."""
    features = _compute_features(network, peaks)
    d_features = d_hidden @ network.traits.T
    d_max_peak = d_features[:, :-1] * (features[:, :-1] > 0)
    d_dispersion = d_features[:, -1] * VARIETY_WEIGHT / _peak_dispersion(peaks)
    is_max_span = np.arange(SPANS)[:, None] == peaks.argmax(axis=1, keepdims=True)
    dispersion_jacobian = -np.diff(
        np.sign(np.diff(peaks, axis=1)), axis=1, prepend=0, append=0
    ) / ((SPANS - 1) * FILTERS)
    d_peaks = (
        d_max_peak[:, None] * is_max_span
        + d_dispersion[:, None, None] * dispersion_jacobian
    )

    # Sum the peak gradients by (filter, offset within the argmax window, token at that offset).
    all_windows = sliding_window_view(tokens, FILTER_BYTES, axis=1)[:, ::STRIDE]
    window_indices = peak_indices + np.arange(SPANS)[:, None] * WINDOWS_PER_SPAN
    peak_windows = all_windows[np.arange(len(tokens))[:, None, None], window_indices]
    bin_ids = (
        np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES) * (PADDING + 1)
        + peak_windows
    )
    d_per_token = np.bincount(
        bin_ids.ravel(),
        np.repeat(d_peaks, FILTER_BYTES),
        FILTERS * FILTER_BYTES * (PADDING + 1),
    )
    d_per_token = d_per_token.reshape(-1, PADDING + 1)
    d_embeddings = d_per_token.T @ network.filters.reshape(-1, EMBEDDING_SIZE)
    d_filters = (d_per_token @ network.embeddings).reshape(network.filters.shape)
    return (
        d_embeddings,
        d_filters,
        d_max_peak.sum(axis=0),
        features.T @ d_hidden,
        d_hidden.sum(axis=0),
    )


def _iter_chunk_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of chunks as (text indices, byte tokens). A text's last chunk is aligned to the end of the text."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.append(data, np.uint8(0))
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    chunk_counts = (last_start + HOP_BYTES - 1) // HOP_BYTES + 1
    text_ids = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, chunk_counts) * HOP_BYTES, last_start[text_ids]
    )
    for batch_start in range(0, len(text_ids), CHUNKS_AT_ONCE):
        batch = slice(batch_start, batch_start + CHUNKS_AT_ONCE)
        byte_indices = starts[batch, None] + np.arange(CHUNK_BYTES)
        in_bounds = byte_indices < offsets[text_ids[batch] + 1, None]
        yield text_ids[batch], np.where(
            in_bounds, data.take(byte_indices, mode="clip"), np.int64(PADDING)
        )


def _convolve(network: Network, tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield filter responses of shape (chunk, span, window, filter), one sub-batch of chunks at a time."""
    width = FILTER_BYTES * EMBEDDING_SIZE
    for start in range(0, len(tokens), CHUNKS_PER_CONVOLUTION):
        embedded = network.embeddings.take(
            tokens[start : start + CHUNKS_PER_CONVOLUTION], axis=0
        )
        windows = sliding_window_view(
            embedded.reshape(len(embedded), -1), width, axis=1
        )[:, :: STRIDE * EMBEDDING_SIZE]
        yield (windows.reshape(-1, width) @ network.filters.T).reshape(
            -1, SPANS, WINDOWS_PER_SPAN, FILTERS
        )


def _compute_features(network: Network, peaks: np.ndarray) -> np.ndarray:
    activations = np.maximum(peaks.max(axis=1) + network.filter_bias, 0)
    return np.column_stack(
        [
            activations,
            VARIETY_WEIGHT * np.log(_peak_dispersion(peaks) / TYPICAL_VARIETY),
        ]
    )


def _peak_dispersion(peaks: np.ndarray) -> np.ndarray:
    """Return the mean absolute difference in filter peaks between each chunk's spans. Near zero for repetitive text."""
    return (
        np.abs(np.diff(peaks, axis=1)).mean(axis=(1, 2), dtype=np.float64)
        + LEAST_VARIETY
    )


def _hidden_layer(network: Network, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ network.traits + network.trait_bias, 0)


def _output_layer(network: Network, pooled: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((pooled @ network.output + network.output_bias) / 2)
