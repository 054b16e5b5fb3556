"""Join each trigram in a corpus to the model shard that scores it.

The trigrams from one block of texts to one shard are shuffled as a single compressed row (a
message). Each shard returns a partial sum per document, and these are aggregated by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from adweave.llm.arrays import (
    group_indices,
    pack_arrays,
    run_offsets,
    run_sums,
    sum_by_key,
    unpack_arrays,
)
from adweave.llm.corpus import select_texts
from adweave.llm.texts import text_blocks
from adweave.llm.vocabulary import END, UNKNOWN, Sharding, Vocabulary
from adweave.session import get_shuffle_partitions

MESSAGE_SCHEMA = "shard long, kind long, content binary"

# Message kind for trigram scoring requests. It sorts after the kinds that carry model data.
SCORE_REQUESTS = 9

# Sums are fixed-point integers in this unit, so they don't depend on summation order.
_LOG_UNIT = 2.0**-16

_NULL_ID = -(1 << 63)
_TRIGRAMS_PER_CHUNK = 1 << 19
_SUMS_PER_MERGE = 1 << 20

Message = tuple[int, int, bytes]
MessageGroups = Iterable[tuple[int, Iterator[bytes]]]


def to_message_batch(messages: Sequence[Message]) -> pa.RecordBatch:
    types = {"shard": pa.int64(), "kind": pa.int64(), "content": pa.binary()}
    return pa.record_batch(
        [[message[i] for message in messages] for i in range(3)], pa.schema(types)
    )


def map_shards(
    messages: DataFrame,
    func: Callable[[int, MessageGroups], Iterable[Message]],
    num_lanes: int = 1,
) -> DataFrame:
    """Call ``func`` with each shard id and its message payloads, grouped by kind.

    Payloads are streamed, so a shard may have any number. Each shard is salted across ``num_lanes``
    calls, using the ``lane`` column if present and the source partition id otherwise.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard, _), shard_rows in groupby(_rows_of(batches), itemgetter(0, 3)):
            by_kind = groupby(shard_rows, itemgetter(1))
            for message in func(
                shard, ((kind, map(itemgetter(2), rows)) for kind, rows in by_kind)
            ):
                yield to_message_batch([message])

    if "lane" not in messages.columns:
        messages = messages.withColumn("lane", spark_partition_id() % num_lanes)
    group_id = col("shard") * num_lanes + col("lane")
    partitioned = _repartition_round_robin(
        messages.select("shard", "kind", "content", "lane"), group_id
    )
    return partitioned.sortWithinPartitions("shard", "lane", "kind").mapInArrow(
        process_partition, MESSAGE_SCHEMA
    )


def _repartition_round_robin(df: DataFrame, group_id: Column) -> DataFrame:
    """Assign groups to partitions round-robin. Hashing so few large groups would cause skew."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(num_partitions, (group_id % num_partitions).cast("int"))


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def build_score_requests(
    docs: DataFrame, vocabulary: Vocabulary, sharding: Sharding
) -> DataFrame:
    """Pack trigrams and their ``doc_id`` into messages, skipping any with an UNKNOWN middle word."""
    broadcast_vocab = vocabulary.shared

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            first, middle, last, text_indices = _filter_known_context(
                *broadcast_vocab.value.trigrams(block["text"])
            )
            doc_ids, messages = block["doc_id"].to_numpy(), []
            for shard, indices in group_indices(sharding.shard_of(first, middle)):
                doc_offsets = run_offsets(text_indices[indices])
                middle_keys = middle[indices]
                id_deltas = np.diff(
                    doc_ids[text_indices[indices[doc_offsets[:-1]]]], prepend=0
                )
                word_keys = (
                    first[indices],
                    [middle_keys.min()],
                    middle_keys - middle_keys.min(),
                    last[indices],
                )
                messages.append(
                    (
                        shard,
                        SCORE_REQUESTS,
                        pack_arrays(id_deltas, np.diff(doc_offsets), *word_keys),
                    )
                )
            yield to_message_batch(messages)

    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return select_texts(docs, doc_id.alias("doc_id")).mapInArrow(
        build_requests, MESSAGE_SCHEMA
    )


def _filter_known_context(
    first: np.ndarray, middle: np.ndarray, *other_columns: np.ndarray
) -> list[np.ndarray]:
    has_context = middle != UNKNOWN
    return [column[has_context] for column in (first, middle, *other_columns)]


def sum_unigram_fallback_scores(
    keys: np.ndarray, offsets: np.ndarray, unigrams: np.ndarray
) -> pa.Array:
    """Sum each text's unigram scores for tokens after an UNKNOWN word, which need no shard lookup.

    Args:
        keys: The concatenated word keys of all texts. ``offsets`` marks where each text starts.
    """
    next_keys = np.append(keys[1:], END)
    unknown_indices = np.flatnonzero(keys == UNKNOWN)
    next_keys[offsets[1:] - 1] = END
    text_indices = np.searchsorted(offsets, unknown_indices, side="right") - 1
    log_probs = np.log10(unigrams[next_keys[unknown_indices]])
    return pa.array(
        np.bincount(text_indices, log_probs, len(offsets) - 1), pa.float64()
    )


def score_shard_requests(
    requests: Iterable[bytes],
    log10_probabilities: Callable[..., np.ndarray],
    num_reducers: int,
) -> Iterator[Message]:
    """Score one shard's requests and route each document's partial sum to a reducer."""
    for doc_ids, lengths, *word_keys in _batch_requests(requests):
        scaled_scores = np.rint(log10_probabilities(*word_keys) / -_LOG_UNIT).astype(
            np.int64
        )
        doc_ids, sums = sum_by_key(
            doc_ids, run_sums(scaled_scores, np.append(0, np.cumsum(lengths)))
        )
        # Route adjacent ids to the same reducer so they delta-encode compactly for the shuffle.
        for reducer, indices in group_indices(
            ((doc_ids >> 8) * 0x9E3779B1 >> 16) % num_reducers
        ):
            yield reducer, 0, pack_arrays(
                np.diff(doc_ids[indices], prepend=0), sums[indices]
            )


def _batch_requests(requests: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    pending, num_trigrams = [], 0
    for payload in requests:
        id_deltas, lengths, first, min_middle, middle, last = unpack_arrays(payload)
        pending.append(
            (np.cumsum(id_deltas), lengths, first, middle + min_middle, last)
        )
        num_trigrams += len(last)
        if num_trigrams >= _TRIGRAMS_PER_CHUNK:
            yield list(map(np.concatenate, zip(*pending)))
            pending, num_trigrams = [], 0
    if pending:
        yield list(map(np.concatenate, zip(*pending)))


def sum_document_scores(responses: DataFrame) -> DataFrame:
    """Partially aggregate responses into ``doc_id``, ``score`` rows that sum to each document's total."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, num_sums = [], 0
        for _, _, payload in _rows_of(batches):
            id_deltas, sums = unpack_arrays(payload)
            pending.append((np.cumsum(id_deltas), sums))
            num_sums += len(sums)
            if num_sums >= _SUMS_PER_MERGE:
                yield merge_partial_sums(pending)
                pending, num_sums = [], 0
        if pending:
            yield merge_partial_sums(pending)

    def merge_partial_sums(
        pending: Sequence[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        doc_ids, sums = sum_by_key(*map(np.concatenate, zip(*pending)))
        nullable_ids = pa.array(doc_ids, mask=doc_ids == _NULL_ID)
        return pa.record_batch({"doc_id": nullable_ids, "score": sums * -_LOG_UNIT})

    return _repartition_round_robin(responses, col("shard")).mapInArrow(
        aggregate_partition, "doc_id long, score double"
    )
