"""Vocabulary and trigram sharding for the trigram language model.

Each training word has its own key: a small id if it is in the vocabulary of most frequent words,
otherwise its 64-bit hash. The vocabulary only saves space; it doesn't affect any probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from adweave.llm.arrays import (
    sizes_to_offsets,
    offsets_to_run_ids,
    pack_arrays,
    sum_by_key,
    unpack_arrays,
)
from adweave.llm.corpus import approx_top_k, select_texts
from adweave.llm.texts import text_blocks, hash_words

# Reserved ids that precede the word ids. UNKNOWN represents any word that appears in no n-gram.
START, END, UNKNOWN = range(3)

# Two ids fit in one 64-bit integer.
ID_BITS = 31

# Maximum vocabulary size. The word counts are broadcast to every task (13 MB at this limit).
MAX_LISTED_WORDS = 1 << 20

_COUNTS_PER_MERGE = 1 << 20


def is_hash(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the word ``keys`` that are hashes rather than ids."""
    return keys >> ID_BITS != 0


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of every word in the texts of ``docs``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = counts = np.zeros(0, np.int64)
        for block in text_blocks(batches):
            block_hashes, block_counts = np.unique(
                hash_words(block["text"])[0], return_counts=True
            )
            hashes, counts = sum_by_key(
                np.append(hashes, block_hashes), np.append(counts, block_counts)
            )
            if len(hashes) > _COUNTS_PER_MERGE:
                yield pa.record_batch({"hash": hashes, "count": counts})
                hashes, counts = hashes[:0], counts[:0]
        yield pa.record_batch({"hash": hashes, "count": counts})

    partial_counts = select_texts(docs).mapInArrow(
        count_partition, "hash long, count long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in the training corpus.

    Attributes:
        hashes: Sorted hashes of the vocabulary words.
        counts: Frequency of each word, plus a trailing 0 for out-of-vocabulary (OOV) words.
        ids: Id of each word, assigned by descending frequency, plus a trailing OOV entry.
        id_counts: Frequency of each id. Every text contributes one START and one END, and all
            OOV tokens are counted under UNKNOWN.
        n_words: Number of distinct training words, including OOV words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    id_counts: np.ndarray
    n_words: int

    @classmethod
    def of_counts(
        cls, word_counts: DataFrame, n_texts: int, max_size: int = MAX_LISTED_WORDS
    ) -> Vocabulary:
        """Build a vocabulary from the materialized output of ``count_words``."""
        n_words, n_tokens = word_counts.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        top_words = (
            approx_top_k(word_counts, col("count"), max_size).toArrow().sort_by("hash")
        )
        counts = top_words["count"].to_numpy()
        frequency_order = np.argsort(-counts, kind="stable")
        ids = np.full(len(counts) + 1, UNKNOWN, np.int32)
        ids[frequency_order] = UNKNOWN + 1 + np.arange(len(frequency_order))
        id_counts = np.append(
            [n_texts, n_texts, n_tokens - counts.sum()], counts[frequency_order]
        )
        return cls(
            top_words["hash"].to_numpy(), np.append(counts, 0), ids, id_counts, n_words
        )

    @cached_property
    def shared(self) -> Broadcast[Vocabulary]:
        """A broadcast reused by all stages. Closure capture would leave a copy per stage on every disk."""
        return SparkContext.getOrCreate().broadcast(self)

    def __reduce__(self) -> tuple:
        """Serialize the counts in id order, where they form long runs that compress well."""
        return self._unpacked, (
            self.hashes,
            self.ids,
            pack_arrays(self.id_counts),
            self.n_words,
        )

    @classmethod
    def _unpacked(
        cls, hashes: np.ndarray, ids: np.ndarray, packed_counts: bytes, n_words: int
    ) -> Vocabulary:
        (id_counts,) = unpack_arrays(packed_counts)
        return cls(hashes, np.append(id_counts[ids[:-1]], 0), ids, id_counts, n_words)

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index into ``counts`` and ``ids``, or -1 (the last entry) if OOV."""
        bucket_offsets, sorted_hashes = self._index
        indices = bucket_offsets.take(self._slots(hashes))
        pending = np.flatnonzero(sorted_hashes.take(indices) < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[sorted_hashes.take(indices[pending]) < hashes[pending]]
        return np.where(
            (sorted_hashes.take(indices) == hashes) & (indices < len(self.hashes)),
            indices,
            -1,
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Bucket start offsets, and the sorted hashes with a sentinel that terminates every search."""
        bucket_sizes = np.bincount(
            self._slots(self.hashes), minlength=2 << len(self.hashes).bit_length()
        )
        return sizes_to_offsets(bucket_sizes).astype(np.int32), np.append(
            self.hashes, np.iinfo(np.int64).max
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Bucket hashes by their high bits. Hashes are uniform, so this approximates sorted position."""
        bits = len(self.hashes).bit_length()
        return (hashes >> 63 - bits) + (1 << bits)

    def keys(self, hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return each word's key. OOV words map to UNKNOWN if the vocabulary has all training words."""
        keys = self.ids.take(indices).astype(np.int64)
        if self.n_words > len(self.hashes):
            oov_positions = np.flatnonzero(indices < 0)
            oov_hashes = hashes[oov_positions]
            keys[oov_positions] = np.where(is_hash(oov_hashes), oov_hashes, ~oov_hashes)
        return keys

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the three keys and text index of the trigram ending at each word and END token."""
        hashes, offsets = hash_words(texts)
        last = np.insert(self.keys(hashes, self.entries(hashes)), offsets[1:], END)
        offsets += np.arange(len(offsets))
        middle = np.roll(last, 1)
        middle[offsets[:-1]] = START
        first = np.roll(middle, 1)
        first[offsets[:-1]] = START
        return first, middle, last, offsets_to_run_ids(offsets)


@dataclass(frozen=True)
class Sharding:
    """Partitions trigrams by middle word into shards of about ``shard_tokens`` training tokens.

    All counts needed for a trigram's probability, down to the bigram, share the middle word and
    are therefore co-located. A word too frequent for one shard is split across several by the
    preceding word, with its bigrams replicated to each. An out-of-vocabulary word is assigned to
    a single shard by its hash.

    Attributes:
        offsets: For each id, the cumulative training token count of all smaller ids.
    """

    offsets: np.ndarray
    shard_tokens: int

    @classmethod
    def of(cls, vocabulary: Vocabulary, shard_tokens: int) -> Sharding:
        return cls(sizes_to_offsets(vocabulary.id_counts), shard_tokens)

    def __reduce__(self) -> tuple:
        """Serialize the offsets as packed per-id counts."""
        return self._unpacked, (pack_arrays(np.diff(self.offsets)), self.shard_tokens)

    @classmethod
    def _unpacked(cls, packed_counts: bytes, shard_tokens: int) -> Sharding:
        return cls(sizes_to_offsets(*unpack_arrays(packed_counts)), shard_tokens)

    @property
    def n_ids(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_shards(self) -> int:
        return int(self.offsets[-1]) // self.shard_tokens + 1

    def shard_of(self, first: np.ndarray, middle: np.ndarray) -> np.ndarray:
        first_shards, shard_counts = self._extents_of(middle)
        salt = first.astype(np.uint32) * np.uint32(0x9E3779B1) >> 8
        return first_shards + salt % shard_counts

    def shards_of(self, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard (inclusive) of each middle word."""
        first_shards, shard_counts = [
            column.astype(np.int64) for column in self._extents_of(middle)
        ]
        return first_shards, first_shards + shard_counts - 1

    def _extents_of(self, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_shards, shard_counts = [
            column.take(middle, mode="clip") for column in self._extents
        ]
        first_oov_shard, n_oov_shards = [
            int(column[UNKNOWN]) for column in self._extents
        ]
        oov = np.flatnonzero(is_hash(middle))
        first_shards[oov], shard_counts[oov] = (
            first_oov_shard + middle[oov] % n_oov_shards,
            1,
        )
        return first_shards, shard_counts

    @cached_property
    def _extents(self) -> tuple[np.ndarray, np.ndarray]:
        """The first shard and shard count of each id."""
        boundaries = (self.offsets // self.shard_tokens).astype(np.uint32)
        return boundaries[:-1], np.maximum(np.diff(boundaries), 1)
