"""Apply vectorised functions to whole texts, in blocks that bound per-task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adweave.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    chunk_slices,
    splitmix64,
)
from adweave.llm.corpus import select_texts

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256

# Byte classes for ``Tokens.split``: dropped separator, part of a word, or single-byte token.
GAP, LETTER, MARK = range(3)

# Word hashing is vectorised, eight bytes at a time. The few longer words are hashed individually.
_LONG_WORD_BYTES = 32

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``block_bytes`` each. A text is never split, whatever its size."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, block_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks. The ``text`` column must not contain nulls."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep_columns: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute new columns by applying ``func`` to blocks of texts, returning one row per input row.

    Args:
        schema: DDL schema of the new columns.
        keep_columns: Columns of ``docs`` to pass through, unless a new column has the same name.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = docs.select(
        *[name for name in keep_columns if name not in added_schema.names]
    ).schema
    output_names = passthrough_schema.names + added_schema.names

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes):
            texts, *passthrough = block.columns
            yield pa.record_batch([*passthrough, *func(texts)], output_names)

    passthrough = [
        docs[name].alias(f"kept_{i}") for i, name in enumerate(passthrough_schema.names)
    ]
    return select_texts(docs, *passthrough).mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a signed 64-bit hash of every word in ``texts`` and the word offsets of each text.

    Text is ASCII-lowercased and split on ASCII whitespace.
    """
    data, text_offsets = to_byte_buffers(pc.ascii_lower(texts))
    is_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    is_continuation = _within_runs(is_word, text_offsets)
    starts = np.flatnonzero(is_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(is_word & ~is_continuation[1:]) + 1 - starts

    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = splitmix64(lengths)
    remaining = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        masks = _PREFIX_BYTE_MASKS.take(lengths[remaining] - byte_offset, mode="clip")
        chunks = uint64_windows[starts[remaining] + byte_offset] & masks
        hashes[remaining] = splitmix64(hashes[remaining] ^ chunks)
        remaining = np.flatnonzero(lengths > byte_offset + 8)
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes.view(np.int64), np.searchsorted(starts, text_offsets)


def _within_runs(mask: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Flag each byte boundary where both adjacent bytes are in ``mask`` and in the same text."""
    is_interior = np.zeros(len(mask) + 1, bool)
    is_interior[1:-1] = mask[1:] & mask[:-1]
    is_interior[text_offsets] = False
    return is_interior


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a block of texts, so each distinct token is processed once.

    Attributes:
        distinct: The distinct tokens, as bytes.
        codes: All tokens in order, as indices into ``distinct``.
        offsets: Text ``i`` has the tokens ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_classes: np.ndarray) -> Tokens:
        """Tokenise using ``byte_classes``, which maps each byte to ``GAP``, ``LETTER`` or ``MARK``."""
        data, text_offsets = to_byte_buffers(texts)
        classes = byte_classes.take(data)
        in_token = classes != GAP
        is_start = in_token & ~_within_runs(classes == LETTER, text_offsets)[:-1]
        offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
        return cls.cut(data[in_token], np.flatnonzero(is_start[in_token]), offsets)

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Split all of ``data`` into tokens beginning at ``starts`` and dictionary-encode them."""
        encoded = from_byte_buffers(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
