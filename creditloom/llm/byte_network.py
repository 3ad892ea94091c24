"""A small byte-level convolutional text classifier, with forward and backward passes.

Bytes are embedded and convolved with a set of filters. Each text is split into chunks that overlap by the
filter width minus one, so every window belongs to exactly one chunk. Each filter is max-pooled per chunk.
A text's features are the maximum and the mean of each filter's pooled activations, which capture whether a
pattern occurs and in how much of the text. A logistic output layer combines them.

The filters are too narrow to detect repeated words, so each byte has two embeddings. The second is used
when the byte ends a *local repeat*: a short byte n-gram that also occurred shortly before.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from creditloom.llm.arrays import sizes_to_offsets, concat_ranges, unpack_binary

# Number of convolution windows that start in each chunk.
WINDOWS_PER_CHUNK = 128
ECHO_BYTES, ECHO_REACH = 8, 32

# Symbols 0-255 are plain bytes, 256-511 are bytes that end a local repeat, and 512 pads both ends of a text.
_PADDING_SYMBOL = 512
_CHUNKS_PER_BATCH = 32
_BYTES_AT_ONCE = 1 << 17


class Network(NamedTuple):
    """Model parameters: ``embeddings`` by symbol, ``filters`` by position and channel, and the output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_filters: int, width: int, channels: int, bias: float, seed: int
    ) -> "Network":
        """Initialise with random filters and zero output weights, so every text gets the logit ``bias``."""
        sample_normal = np.random.default_rng(seed).standard_normal
        params = (
            0.3 * sample_normal((_PADDING_SYMBOL + 1, channels)),
            sample_normal((width, channels, n_filters)) / np.sqrt(width * channels),
            np.zeros((2, n_filters)),
            np.full(1, bias),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def width(self) -> int:
        """The filter width in bytes."""
        return len(self.filters)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, offsets = self.chunked(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._combined(_pool_features(pooled, offsets))

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "Network":
        """Return the gradient of the mean cross-entropy, backpropagating only through each chunk's argmax window."""
        chunks, offsets = self.chunked(texts)
        chunk_counts = np.diff(offsets)
        max_indices = []
        pooled = []
        for activations in self._responses(chunks):
            max_indices.append(activations.argmax(axis=0))
            pooled.append(activations.max(axis=0))
        max_indices = np.concatenate(max_indices)
        pooled = np.concatenate(pooled)
        features = _pool_features(pooled, offsets)
        logit_grads = (self._combined(features) - labels) / len(labels)

        is_max = pooled == np.repeat(features[:, 0], chunk_counts, axis=0)
        tie_counts = np.repeat(
            np.add.reduceat(is_max, offsets[:-1], dtype=np.int32), chunk_counts, axis=0
        )
        chunk_weights = (
            self.weights[0] * is_max / tie_counts
            + self.weights[1] / np.repeat(chunk_counts, chunk_counts)[:, None]
        )
        pooled_grads = (
            np.repeat(logit_grads, chunk_counts)[:, None] * chunk_weights
        ).ravel()

        # Accumulate the gradient by filter position, symbol and filter.
        n_symbols = len(self.embeddings)
        n_filters = pooled.shape[1]
        symbol_grads = np.empty((self.width, n_symbols, n_filters), self.filters.dtype)
        for position in range(self.width):
            symbols = np.take_along_axis(chunks, max_indices + position, axis=1).astype(
                np.int64
            )
            flat_indices = (symbols * n_filters + np.arange(n_filters)).ravel()
            symbol_grads[position] = np.bincount(
                flat_indices, pooled_grads, n_symbols * n_filters
            ).reshape(n_symbols, n_filters)
        return Network(
            (symbol_grads @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embeddings.T @ symbol_grads,
            np.tensordot(logit_grads, features, 1),
            logit_grads.sum(keepdims=True),
        )

    def chunked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of symbols per chunk, and each text's row offsets. Every text has at least one chunk."""
        data, byte_offsets = unpack_binary(texts)
        lengths = np.diff(byte_offsets)
        overlap = self.width - 1
        chunk_offsets = sizes_to_offsets((lengths + overlap) // WINDOWS_PER_CHUNK + 1)
        symbols = np.full(
            chunk_offsets[-1] * WINDOWS_PER_CHUNK + overlap, _PADDING_SYMBOL, np.int16
        )
        shifts = chunk_offsets[:-1] * WINDOWS_PER_CHUNK + overlap - byte_offsets[:-1]
        for start in range(0, len(data), _BYTES_AT_ONCE):
            clipped_offsets = byte_offsets.clip(start, stop := start + _BYTES_AT_ONCE)
            symbols[
                concat_ranges(clipped_offsets[:-1] + shifts, np.diff(clipped_offsets))
            ] = _encode_symbols(data, byte_offsets, start, stop)
        return (
            sliding_window_view(symbols, WINDOWS_PER_CHUNK + overlap)[
                ::WINDOWS_PER_CHUNK
            ],
            chunk_offsets,
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (window, chunk, filter), in batches of chunks that fit in the CPU cache."""
        kernel = self.filters.reshape(-1, self.filters.shape[2])
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            embedded = self.embeddings.take(
                chunks[start : start + _CHUNKS_PER_BATCH], axis=0
            )
            flat = embedded.reshape(len(embedded), -1)
            channels = embedded.shape[2]
            windows = sliding_window_view(flat, len(kernel), axis=1)[
                :, ::channels
            ].transpose(1, 0, 2)
            yield (windows.reshape(-1, len(kernel)) @ kernel).reshape(
                WINDOWS_PER_CHUNK, len(embedded), -1
            )

    def _combined(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.weights).sum(axis=(1, 2)) + self.bias[0]
        return np.exp(-np.logaddexp(0, -logits))


def _pool_features(pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum and mean of each filter's per-chunk maxima, for each text."""
    maximum = np.maximum.reduceat(pooled, offsets[:-1])
    mean = (
        np.add.reduceat(pooled, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.stack([maximum, mean], axis=1)


def _encode_symbols(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Encode ``data[start:stop]`` as symbols. Detecting local repeats needs only a short lookback."""
    lookback_start = max(start - ECHO_REACH - ECHO_BYTES, 0)
    is_repeat = _find_local_repeats(
        data[lookback_start:stop], offsets.clip(lookback_start, stop) - lookback_start
    )
    return data[start:stop] + np.int16(256) * is_repeat[start - lookback_start :]


def _find_local_repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag the bytes that end a repeated n-gram of :data:`ECHO_BYTES` bytes.

    The previous occurrence must be in the same text and end at most :data:`ECHO_REACH` bytes earlier.
    """
    padded = np.concatenate([np.zeros(ECHO_BYTES - 1, np.uint8), data])
    ngrams = np.ndarray(len(data), f"<u{ECHO_BYTES}", padded, strides=(1,)).copy()
    match_distance = np.full(len(data), ECHO_REACH + 1, np.int8)
    for distance in range(ECHO_REACH, 0, -1):
        match_distance[distance:][ngrams[distance:] == ngrams[:-distance]] = distance
    max_lookback = concat_ranges(
        np.full(len(offsets) - 1, 1 - ECHO_BYTES), np.diff(offsets)
    )
    return match_distance <= np.minimum(max_lookback, ECHO_REACH)
