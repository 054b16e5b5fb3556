"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the last run's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Runs must be non-empty."""
    return np.add.reduceat(values, offsets[:-1])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of total size about ``limit``; any excess is less than the last item's size."""
    for start, end in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and its indices, in order. Keys must be small and non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(run_offsets(keys[order])):
        yield int(keys[order[start]]), order[start:end]


def combine_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative 32-bit integers as compact, order-preserving composite keys."""
    return major.astype(np.int64, copy=False) * (int(minor.max(initial=0)) + 1) + minor


def argsort_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit ``keys``, and the run offsets of the sorted keys.

    A plain sort is several times faster than an argsort, so when the key range leaves enough bits
    free, each index is packed into the low bits of its key and the packed values are sorted.
    """
    index_bits = len(keys).bit_length()
    if (
        not len(keys)
        or (int(keys.max()) - int(keys.min())).bit_length() + index_bits > 63
    ):
        order = np.argsort(keys)
        return order, run_offsets(keys[order])
    packed = keys - keys.min()
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, run_offsets(packed >> index_bits)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct 64-bit key, in key order, and each key's dense rank."""
    order, offsets = argsort_runs(keys)
    ranks = np.empty_like(order)
    ranks[order] = offsets_to_run_ids(offsets)
    return order[offsets[:-1]], ranks


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], run_sums(values[order], offsets)


def lookup_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each of ``query_keys`` in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 pseudorandom bits with the SplitMix64 output function."""
    bits = values.astype(np.uint64)
    bits += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        bits ^= bits >> shift
        bits *= np.uint64(factor)
    bits ^= bits >> 31
    return bits


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_arrays(*columns: np.ndarray) -> bytes:
    """Compress arrays of mostly small integers to little more than their entropy.

    Each shuffle row costs over ten bytes, so packing thousands of items into one row keeps
    per-token data smaller than the source text. Values are varint-encoded (7 bits per byte), and
    bytes at the same position are compressed together. Only 64-bit arrays may hold negative values.
    """
    parts = [np.array([len(columns), *map(len, columns)], "<i8").view(np.uint8)]
    for column in map(np.asarray, columns):
        remaining = column.view(f"u{column.itemsize}")
        while len(remaining):
            has_more = remaining > 127
            parts.append(
                remaining.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(128)
            )
            remaining = remaining.compress(has_more) >> 7
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, parts)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(part) + compressor.flush(flush_mode) for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decode the arrays encoded by ``pack_arrays``."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    sizes = np.frombuffer(data, "<i8", int.from_bytes(data[:8], "little"), 8)
    remaining = np.frombuffer(data, np.uint8)[8 * (len(sizes) + 1) :]

    def read_varints(size: int) -> np.ndarray:
        nonlocal remaining
        encoded, remaining = remaining[:size], remaining[size:]
        values = (encoded & 127).astype(np.int64)
        if len(continuation_indices := np.flatnonzero(encoded > 127)):
            values[continuation_indices] |= read_varints(len(continuation_indices)) << 7
        return values

    return [read_varints(size) for size in sizes]
