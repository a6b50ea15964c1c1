"""Vectorised word splitting for batches of UTF-8 texts, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    expand_ranges,
    flatten_binary,
    mix64,
    read_uint64_windows,
    segment_sum,
)

# Lookup tables that map word bytes to 1. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# An odd multiplier with evenly spread bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: word `i` is `data[starts[i]:ends[i]]`.

    `byte_bounds` holds the per-text offsets into `data`, and `bounds` the per-text word offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as a binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        indices = np.arange(len(self.starts)) if indices is None else indices
        return to_binary_array(self.data, offsets).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        uint64_windows = read_uint64_windows(self.data)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (uint64_windows[starts] >> unused_bits)
                + remaining.view(np.uint64) * _GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * expand_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sum(
            tail_hashes, sizes_to_bounds(tail_block_counts)
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `width` words, and per-text bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return expand_ranges(self.bounds[:-1], counts), sizes_to_bounds(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sliding window of `width` words, and per-text bounds."""
        window_starts, bounds = self.windows(width)
        rolling_hashes = hashes = self.hashes()
        for step in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * _GOLDEN_RATIO_64 + hashes[step:]
        return rolling_hashes[window_starts], bounds


def split_words(texts: pa.Array, table: bytes = NOT_SPACE, lower: bool = True) -> Words:
    """Split each text into maximal runs of word bytes, lowercasing A to Z if `lower` is set."""
    data, byte_bounds = flatten_binary(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(table), bool)
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    bounds = np.searchsorted(starts, byte_bounds)
    return Words(np.frombuffer(raw, np.uint8), byte_bounds, starts, ends, bounds)
