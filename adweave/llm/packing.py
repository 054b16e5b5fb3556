"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram tracks the number of open windows at each fill level. Each document is placed to
minimize the sum of the squared counts. This keeps windows open at many levels, so later documents
can find an exact fit. The algorithm is online: each task packs rows in order, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, octet_length, substr
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.llm.corpus import read_table, select_texts
from adweave.llm.texts import text_blocks
from adweave.llm.token_ids import ID_TYPE, TokenEncoder, read_tokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class SequenceLayout:
    """Configuration for sequence packing and padding.

    Attributes:
        window: Maximum sequence length in tokens. Shorter sequences are padded to this length
            with ``end_id``, unless their length is a power of two.
        end_id: Token ID appended to each document.
        max_open: Number of open windows that triggers a flush. Tasks also flush at end of input.
        min_gap: Smallest gap, in tokens, that a flush fills by splitting the least-filled windows.
            Set it to ``window`` to split only documents that are longer than a window.
    """

    window: int = 1_024
    end_id: int = 0
    max_open: int = 8_192
    min_gap: int = 8

    def padded_length(self, n_tokens: int) -> int:
        return n_tokens if n_tokens.bit_count() == 1 else self.window


class DocumentChunk(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> DocumentChunk:
        return DocumentChunk(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


Window = list[DocumentChunk]


class WindowPacker:
    """Online bin packer that holds one task's partially filled windows."""

    def __init__(self, layout: SequenceLayout) -> None:
        self._layout = layout
        self._at_level: list[list[Window]] = [[] for _ in range(layout.window)]
        self.counts = np.zeros(layout.window + 1, np.int64)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 means a new window. Ties are broken by the highest fill level.
        """
        candidate_counts = self.counts[: len(self.counts) - size]
        removal_cost = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, np.inf)
        insertion_cost = 1 + 2 * self.counts[size:]
        # Neither empty nor full windows are counted.
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(candidate_counts)
            - 1
            - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def add(self, document: DocumentChunk) -> Iterator[Window]:
        """Split a document into chunks of at most one window, pack them, and yield closed windows."""
        window_size = self._layout.window
        for start in range(0, document.doc_tokens, window_size):
            chunk = document.part(start, start + window_size)
            level = (
                self.best_level(len(chunk.ids)) if len(chunk.ids) < window_size else 0
            )
            window = [*self._take(level), chunk] if level else [chunk]
            level += len(chunk.ids)
            if level == window_size:
                yield window
            else:
                self._at_level[level].append(window)
                self.counts[level] += 1
        if self.counts.sum() >= self._layout.max_open:
            yield from self.finish()

    def finish(self) -> Iterator[Window]:
        """Flush all windows, fullest first, filling their gaps with chunks from the least filled."""
        levels = np.repeat(np.arange(len(self.counts)), self.counts)
        windows = [self._take(level) for level in levels]
        leftover_chunks: Window = []
        while windows:
            window = windows.pop()
            gap = self._layout.window - sum(len(chunk.ids) for chunk in window)
            while gap >= max(1, self._layout.min_gap) and (leftover_chunks or windows):
                leftover_chunks = leftover_chunks or windows.pop(0)
                chunk = leftover_chunks.pop()
                if len(chunk.ids) > gap:
                    leftover_chunks.append(chunk.part(gap))
                window.append(chunk.part(0, gap))
                gap -= len(window[-1].ids)
            yield window
        if leftover_chunks:
            yield leftover_chunks

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._at_level[level].pop(0)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    layout: SequenceLayout = SequenceLayout(),
) -> DataFrame:
    """Tokenize each full ``text`` and pack every token into exactly one sequence.

    A null or empty text yields only the end token. Rows are not deduplicated, a null ``doc_id`` is
    preserved, other columns are ignored, and empty input yields no sequences. Packing depends on
    the row order within each partition. Task retries are deterministic if ``docs`` is read from
    files or sorted; otherwise, write the sequences out before any shuffle.

    Args:
        tokenizer_file: Path to a ``tokenizers`` file on the machine that submits the job.

    Returns:
        One row per sequence: a unique ``sequence_id``, ``n_tokens`` excluding padding, the padded
        ``ids`` as little-endian uint32 values, and its chunks (``pieces``), each with ``doc_id``,
        ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = None, WindowPacker(layout)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        end_token = np.array([layout.end_id], ID_TYPE)
        for batch in text_blocks(batches):
            encoder = encoder or TokenEncoder(tokenizer_definition)
            token_ids, offsets = encoder.encode(batch["text"])
            closed_windows = []
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets)
            ):
                doc_token_ids = np.concatenate([token_ids[start:end], end_token])
                closed_windows += packer.add(
                    DocumentChunk(doc_id, len(doc_token_ids), 0, doc_token_ids)
                )
            yield _to_record_batch(closed_windows, sequence_ids, layout)
        yield _to_record_batch(list(packer.finish()), sequence_ids, layout)

    texts_df = select_texts(docs, col("doc_id").cast("long"))
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def _to_record_batch(
    windows: Sequence[Window], sequence_ids: Iterator[int], layout: SequenceLayout
) -> pa.RecordBatch:
    lengths, token_buffers, chunk_lists = [], [], []
    for window in windows:
        n_tokens, chunk_metadata = 0, []
        for chunk in window:
            chunk_metadata.append(
                (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, n_tokens)
            )
            n_tokens += len(chunk.ids)
        padding = np.full(
            layout.padded_length(n_tokens) - n_tokens, layout.end_id, ID_TYPE
        )
        lengths.append(n_tokens)
        token_buffers.append(b"".join([*(chunk.ids for chunk in window), padding]))
        chunk_lists.append(chunk_metadata)
    columns = [
        list(islice(sequence_ids, len(windows))),
        lengths,
        token_buffers,
        chunk_lists,
    ]
    return pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)


def explode_chunks(sequences_df: DataFrame) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its sequence's ID and ``padded_length``."""
    bytes_per_token = ID_TYPE.itemsize
    chunk_token_ids = substr(
        "ids", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    return sequences_df.select("sequence_id", "ids", inline("pieces")).select(
        *_PIECE_FIELDS,
        "sequence_id",
        (octet_length("ids") / bytes_per_token).cast("long").alias("padded_length"),
        chunk_token_ids.alias("ids"),
    )


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with checksums."""
    return explode_chunks(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )
