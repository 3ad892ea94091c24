"""Vectorised whitespace tokenization, with words stored as offsets into a shared buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from creditloom.llm.arrays import (
    CHUNK_SIZE,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    unpack_binary,
)

_SPACE_BYTE = ord(" ")
_ROLLING_HASH_BASE = 0x2545F4914F6CDD1D


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    ``data`` holds the texts, each followed by a space. Text ``t`` starts at byte ``text_bounds[t]``, and
    its first word has index ``word_bounds[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, offsets = unpack_binary(texts)
        self.data = np.insert(data, offsets[1:], _SPACE_BYTE)
        self.text_bounds = offsets + np.arange(len(offsets))
        self._blank = (self.data == _SPACE_BYTE) | (
            (self.data >= ord("\t")) & (self.data <= ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(self._blank, prepend=True))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.word_bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.word_bounds)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(
            self.word_bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def phrases(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the n-grams that begin at ``start_indices``, with words joined by single spaces."""
        keep_mask = ~self._blank
        keep_mask[self.ends] = True
        normalised = np.where(self._blank, np.uint8(_SPACE_BYTE), self.data)[
            keep_mask
        ].tobytes()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        starts = offsets[start_indices]
        stops = offsets[start_indices + length] - 1
        for chunk_start in range(0, len(start_indices), CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + CHUNK_SIZE)
            yield from map(
                normalised.__getitem__,
                map(slice, starts[chunk].tolist(), stops[chunk].tolist()),
            )

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Return a rolling hash of each n-gram in :meth:`windows`. Collisions are rare but possible."""
        starts = self.windows(length)
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self._word_hashes() * _powers(_ROLLING_HASH_BASE, num_words),
            out=prefix_sums[1:],
        )
        return (prefix_sums[starts + length] - prefix_sums[starts]) * _powers(
            pow(_ROLLING_HASH_BASE, -1, 2**64), num_words
        )[starts]

    def _word_hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).astype(np.uint64)
        hashes = (
            splitmix64(uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8)))
            + lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] = splitmix64(
            hashes[long_words] ^ uint64_view[self.ends[long_words] - 8]
        )
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
