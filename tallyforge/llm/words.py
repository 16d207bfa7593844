"""Vectorized whitespace tokenization, and 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values by repeatedly doubling the covered span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        span += step
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:] + span)
    return hashes


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace (space and bytes 9 to 13), with words indexed across the batch.

    Word ``w`` is ``data[starts[w]:stops[w]]``, and text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        self._edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word."""
        word_lengths = self.stops - self.starts
        chunk_counts = (word_lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = (
            np.repeat(word_lengths, chunk_counts) - chunk_offsets
        ).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining_bytes), sizes_to_offsets(chunk_counts)[:-1]
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index among them."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
