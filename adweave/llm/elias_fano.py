"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups.

Each value's low bits are stored verbatim. Its high part is stored as a single set bit at position
``high + index``. This takes about ``2 + log2(range / count)`` bits per value.
"""

from __future__ import annotations

import numpy as np

from adweave.llm.arrays import sizes_to_offsets, concat_ranges

_HEADER_WORDS = 3

# Lookup table of the set-bit positions in each byte value, least significant first.
_SELECT_IN_BYTE = np.array(
    [
        sorted(range(8), key=lambda bit_pos: not byte >> bit_pos & 1)
        for byte in range(256)
    ],
    np.uint8,
).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing ``values`` as 64-bit words readable by ``EliasFano``."""
    size = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(56, max(0, (max_value // max(size, 1)).bit_length() - 1))

    low_words = np.zeros(size * low_bits // 64 + 2, np.uint64)
    low_parts = values.astype(np.uint64) & np.uint64((1 << low_bits) - 1)
    bit_pos = np.arange(size) * low_bits
    word_idx = bit_pos >> 6
    shift = (bit_pos & 63).view(np.uint64)
    np.add.at(low_words, word_idx, low_parts << shift)
    np.add.at(low_words, word_idx + 1, low_parts >> 1 >> (63 - shift))

    high_bitmap = np.zeros(64 * ((size + (max_value >> low_bits)) // 64 + 1), bool)
    high_bitmap[(values >> low_bits) + np.arange(size)] = True
    header = np.array([size, max_value, low_bits], np.uint64)
    return np.concatenate(
        [header, low_words, np.packbits(high_bitmap, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """Reads encoded values in place, so ``words`` may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self.size, self._largest, self._low_bits = words[:_HEADER_WORDS].tolist()
        high_start = _HEADER_WORDS + self.size * self._low_bits // 64 + 2
        self._highs = words[high_start:]
        low_bytes = words[_HEADER_WORDS:high_start].view(np.uint8)
        self._from_byte = np.ndarray(len(low_bytes) - 7, "<i8", low_bytes, strides=(1,))
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``."""
        return (
            self._select(indices, ones=True) - indices
        ) << self._low_bits | self._low(indices)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Only values that share their high part with a target are decoded, and each only once.
        """
        target_highs = np.minimum(targets, self._largest) >> self._low_bits
        is_queried = np.zeros((self._largest >> self._low_bits) + 1, bool)
        is_queried[target_highs] = True
        buckets = np.flatnonzero(is_queried)
        # Values with the same high part form a bucket between two zero bits, sorted by low part.
        starts = (
            self._select(np.maximum(buckets - 1, 0), ones=False) - buckets + 1
        ) * (buckets > 0)
        sizes = self._select(buckets, ones=False) - buckets - starts
        values = np.repeat(buckets << self._low_bits, sizes) | self._low(
            concat_ranges(starts, sizes)
        )
        skipped_before = np.empty(len(is_queried), np.int64)
        skipped_before[buckets] = starts - sizes_to_offsets(sizes)[:-1]
        indices = np.searchsorted(values, targets)
        return (
            indices + skipped_before[target_highs],
            np.append(values, -1)[indices] == targets,
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        if not self._low_bits:
            return np.zeros_like(indices)
        bit_pos = indices * self._low_bits
        return (
            self._from_byte[bit_pos >> 3] >> (bit_pos & 7) & (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the 1 bits (0 bits if not ``ones``) with the given zero-based ``ranks``."""
        # With several ranks per word, one bitmap scan is cheaper than a binary search per rank.
        if len(ranks) > 2 * len(self._highs):
            words = self._highs if ones else ~self._highs
            is_set = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            return np.flatnonzero(is_set)[ranks]
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self._highs[word_idx] if ones else ~self._highs[word_idx]
        local_rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_pos = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            is_upper = (local_rank >= lower_popcount).view(np.uint8)
            shift = is_upper * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> shift).astype(half_dtype)
            local_rank -= lower_popcount * is_upper
            bit_pos += shift
        return 64 * word_idx + (
            bit_pos + _SELECT_IN_BYTE[8 * bits.astype(np.int64) + local_rank]
        )
