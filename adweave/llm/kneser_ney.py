"""Sharded trigram counts with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Trigrams (first, middle, last) are sorted by ``middle, first, last`` and bigrams by
``middle, last``, which groups them by context.

Out-of-vocabulary (OOV) words are keyed by hash, and no task holds all of their unigram
probabilities. A shard therefore scores an OOV last word without its gain, the ratio of its unigram
probability to an unseen word's. The gain is applied one token later, by the shard that has the word
in the middle position, so each text's total is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.arrays import (
    group_indices,
    offsets_to_run_ids,
    pack_arrays,
    combine_keys,
    lookup_sorted,
    factorize_keys,
    run_offsets,
    run_sums,
    argsort_runs,
    unpack_arrays,
)
from adweave.llm.corpus import store, select_texts
from adweave.llm.shards import (
    MESSAGE_SCHEMA,
    Message,
    MessageGroups,
    map_shards,
    to_message_batch,
)
from adweave.llm.texts import text_blocks
from adweave.llm.vocabulary import (
    ID_BITS,
    START,
    UNKNOWN,
    Sharding,
    Vocabulary,
    is_hash,
)

TRIGRAMS, BIGRAMS = 3, 2

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MAX_ID = (1 << ID_BITS) - 1
_KEYS_PER_MERGE = 1 << 21

# Trigram columns are ``middle, first, last, count``. Bigram columns are ``middle, last, count``,
# plus the continuation count of the last word if it is OOV.
Columns = list[np.ndarray]


def encode_ngram_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.astype(np.int64) << ID_BITS | word


def decode_ngram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys from ``encode_ngram_key`` into contexts and word ids."""
    return keys >> ID_BITS, keys & _MAX_ID


def _pack_counts(order: int, ngrams: Columns) -> bytes:
    """Serialize counts, delta-encoding each word whose preceding columns match the previous row."""
    deltas, same_prefix = [], True
    for words in ngrams[:order]:
        deltas.append(words - np.append(0, words[:-1]) * same_prefix)
        same_prefix = same_prefix & (deltas[-1] == 0)
    return pack_arrays(*deltas, *ngrams[order:])


def _unpack_counts(order: int, blob: bytes) -> Columns:
    ngrams = unpack_arrays(blob)
    row_indices = np.arange(len(ngrams[0]))
    same_prefix = np.ones(len(ngrams[0]), bool)
    for col_idx, deltas in enumerate(ngrams[:order]):
        prefix_sums = np.cumsum(deltas)
        ngrams[col_idx] = (
            prefix_sums
            - (prefix_sums - deltas)[np.maximum.accumulate(row_indices * ~same_prefix)]
        )
        same_prefix &= deltas == 0
    return ngrams


def _rank_words(words: np.ndarray) -> np.ndarray:
    """Map words to small integers that sort ids before hashes, preserving the order within each."""
    ranks = words.copy()
    oov_indices = np.flatnonzero(is_hash(words))
    oov_ranks = np.unique(words[oov_indices], return_inverse=True)[1]
    ranks[oov_indices] = 0
    ranks[oov_indices] = ranks.max(initial=0) + 1 + oov_ranks
    return ranks


def _sum_ngram_counts(order: int, ngrams: Columns) -> Columns:
    """Return the distinct n-grams in sorted order, with their counts summed."""
    keys = combine_keys(_rank_words(ngrams[0]), _rank_words(ngrams[1]))
    if order == TRIGRAMS:
        keys = combine_keys(factorize_keys(keys)[1], _rank_words(ngrams[2]))
    sort_indices, offsets = argsort_runs(keys)
    unique_indices = sort_indices[offsets[:-1]]
    sums = [run_sums(counts[sort_indices], offsets) for counts in ngrams[order:]]
    return [words[unique_indices] for words in ngrams[:order]] + sums


def _merge_counts(order: int, blobs: Iterable[bytes]) -> Columns:
    """Merge ``_pack_counts`` blobs incrementally, keeping little more than the distinct n-grams in memory."""
    partial_counts, pending_rows = [], 0

    def merge() -> None:
        ngrams = list(map(np.concatenate, zip(*partial_counts)))
        partial_counts.clear()
        partial_counts.append(_sum_ngram_counts(order, ngrams))

    for blob in blobs:
        partial_counts.append(_unpack_counts(order, blob))
        pending_rows += len(partial_counts[-1][0])
        if pending_rows > _KEYS_PER_MERGE:
            merge()
            pending_rows = 0
    if len(partial_counts) > 1:
        merge()
    return partial_counts[0] if partial_counts else [np.zeros(0, np.int64)] * 4


def _oov_bigrams(trigrams: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's OOV middle words, their continuation counts and their distinct predecessors."""
    is_oov = is_hash(trigrams[0])
    middle, first = _sum_ngram_counts(
        BIGRAMS, [words[is_oov] for words in trigrams[:2]]
    )
    offsets = run_offsets(middle)
    return middle[offsets[:-1]], np.diff(offsets), first


def count_trigrams(
    docs: DataFrame, vocabulary: Vocabulary, sharding: Sharding
) -> DataFrame:
    """Count the n-grams in ``docs``, returning a few ``TRIGRAMS`` and ``BIGRAMS`` messages per shard.

    Bigrams and unigrams use continuation counts: the number of distinct preceding words. If a word
    is split across shards, its bigrams are aggregated in its first shard and replicated from there.
    An OOV word's shard sends the word's count to the bigrams that end with it.
    """
    broadcast_vocab = vocabulary.shared

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            first, middle, last, _ = broadcast_vocab.value.trigrams(block["text"])
            messages = []
            for shard, indices in group_indices(sharding.shard_of(first, middle)):
                counts = _sum_ngram_counts(
                    TRIGRAMS,
                    [
                        middle[indices],
                        first[indices],
                        last[indices],
                        np.ones_like(indices),
                    ],
                )
                messages.append((shard, TRIGRAMS, _pack_counts(TRIGRAMS, counts)))
            yield to_message_batch(messages)

    def pack_by_shard_range(bigrams: Columns) -> Iterator[tuple[range, bytes]]:
        first_shard, last_shard = sharding.shards_of(bigrams[0])
        for _, indices in group_indices(first_shard + last_shard):
            payload = _pack_counts(BIGRAMS, [column[indices] for column in bigrams])
            yield range(first_shard[indices[0]], last_shard[indices[0]] + 1), payload

    def merge_trigrams(shard: int, message_groups: MessageGroups) -> Iterator[Message]:
        trigrams = _merge_counts(
            TRIGRAMS, (blob for _, blobs in message_groups for blob in blobs)
        )
        yield shard, TRIGRAMS, _pack_counts(TRIGRAMS, trigrams)
        (middle, _, last, _), (oov_words, counts, predecessors) = (
            trigrams,
            _oov_bigrams(trigrams),
        )
        suffixes = [middle, last, np.ones_like(last), np.zeros_like(last)]
        prefixes = [
            predecessors,
            oov_words.repeat(counts),
            np.zeros_like(predecessors),
            counts.repeat(counts),
        ]
        for bigrams in (suffixes, prefixes):
            for targets, payload in pack_by_shard_range(
                _sum_ngram_counts(BIGRAMS, bigrams)
            ):
                yield targets[0], BIGRAMS, payload

    def merge_bigrams(shard: int, message_groups: MessageGroups) -> Iterator[Message]:
        for kind, blobs in message_groups:
            if kind == TRIGRAMS:
                yield shard, kind, next(blobs)
                continue
            for targets, payload in pack_by_shard_range(_merge_counts(BIGRAMS, blobs)):
                yield from ((target, kind, payload) for target in targets)

    partial_counts = select_texts(docs).mapInArrow(count_partition, MESSAGE_SCHEMA)
    return map_shards(map_shards(partial_counts, merge_trigrams), merge_bigrams)


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        n = np.array(counts_of_counts, float)
        counts = np.arange(1, 4)
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.append(0, FALLBACK_DISCOUNTS)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts <= 4], minlength=5)[1:]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters shared by all shards: the discounts and each id's unigram probability.

    Attributes:
        n_bigrams: Number of distinct bigrams, equal to the sum of the words' continuation counts.
    """

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    word_discounts: np.ndarray
    n_bigrams: int
    unigrams: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, sharding: Sharding) -> Smoothing:
        """Estimate the parameters from the materialized output of ``count_trigrams``."""
        # Layout of ``totals``: count-of-counts histograms for trigrams, bigrams and OOV words; the
        # number of OOV words and the sum of their counts; and the count of each vocabulary id.
        split_points = [4, 8, 12, 14]
        size = split_points[-1] + sharding.n_ids

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(size, np.int64)
            trigram_hist, bigram_hist, oov_hist, oov_totals, vocab_counts = np.split(
                totals, split_points
            )
            for batch in batches:
                for shard, kind, blob in zip(*batch.columns):
                    ngrams = _unpack_counts(kind.as_py(), blob.as_py())
                    if kind.as_py() == TRIGRAMS:
                        oov_counts = _oov_bigrams(ngrams)[1]
                        trigram_hist += _counts_of_counts(ngrams[-1])
                        oov_hist += _counts_of_counts(oov_counts)
                        oov_totals += len(oov_counts), oov_counts.sum()
                        continue
                    middle, last, bigram_counts, _ = ngrams
                    is_first_replica = sharding.shards_of(middle)[0] == shard.as_py()
                    bigram_hist += _counts_of_counts(bigram_counts[is_first_replica])
                    np.add.at(vocab_counts, last[is_first_replica & ~is_hash(last)], 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
            )

        partial_totals = counts.mapInArrow(aggregate_partition, "cell long, count long")
        aggregated = (
            partial_totals.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        totals = np.zeros(size, np.int64)
        totals[aggregated["cell"].to_numpy()] = aggregated["count"].to_numpy()
        trigram_hist, bigram_hist, oov_hist, oov_totals, vocab_counts = np.split(
            totals, split_points
        )
        n_oov = oov_totals[0]
        n_bigrams = int(vocab_counts.sum() + oov_totals[1])

        discounts = estimate_discounts(_counts_of_counts(vocab_counts) + oov_hist)
        applied_discounts = discounts[np.minimum(vocab_counts, 3)]
        oov_n1, oov_n2 = oov_hist[:2]
        discount_mass = applied_discounts.sum() + discounts[1:] @ [
            oov_n1,
            oov_n2,
            n_oov - oov_n1 - oov_n2,
        ]
        unseen_prob = (discount_mass / n_bigrams if n_bigrams else 1) / (
            sharding.n_ids - 1 + n_oov
        )
        unigrams = (vocab_counts - applied_discounts) / max(1, n_bigrams) + unseen_prob
        unigrams[START] = 0
        higher_order_discounts = estimate_discounts(trigram_hist), estimate_discounts(
            bigram_hist
        )
        return cls(*higher_order_discounts, discounts, n_bigrams, unigrams)

    def gains(self, counts: np.ndarray) -> np.ndarray:
        """Return the log10 gains of words with the given continuation ``counts``."""
        discounted_counts = counts - self.word_discounts[np.minimum(counts, 3)]
        return np.log10(
            1 + discounted_counts / (self.n_bigrams * self.unigrams[UNKNOWN])
        )


@dataclass(frozen=True)
class ShardVocabulary:
    """Shard-local word ids: the vocabulary ids, followed by one id per entry in ``hashes``.

    Attributes:
        unigrams: Unigram probability of each vocabulary id.
        hashes: Sorted keys of the OOV words in the shard's n-grams.
    """

    unigrams: np.ndarray
    hashes: np.ndarray

    def ids(self, keys: np.ndarray) -> np.ndarray:
        ids = keys.copy()
        oov_indices = np.flatnonzero(is_hash(keys))
        unique_hashes, inverse = np.unique(keys[oov_indices], return_inverse=True)
        indices = lookup_sorted(self.hashes, unique_hashes)
        ids[oov_indices] = np.where(
            indices >= 0, len(self.unigrams) + indices, UNKNOWN
        )[inverse]
        return ids.astype(np.int32)

    def log_unigrams(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's log10 unigram probability, excluding the gain for OOV words."""
        return np.log10(self.unigrams[np.where(ids < len(self.unigrams), ids, UNKNOWN)])


@dataclass(frozen=True)
class LogProbTable:
    """Lookup table from sorted ``keys`` to log10 ``values``."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        indices = lookup_sorted(self.keys, keys)
        return np.where(indices >= 0, np.append(self.values, 0)[indices], default)


@dataclass(frozen=True)
class ShardModel:
    """Probabilities of a shard's observed n-grams and backoff weights of their contexts.

    A trigram's key combines its context's index in ``pair_backoffs`` with its last word id.
    """

    lexicon: ShardVocabulary
    bigrams: LogProbTable
    word_backoffs: LogProbTable
    trigrams: LogProbTable
    pair_backoffs: LogProbTable

    @classmethod
    def of_counts(
        cls, blobs: dict[int, list[bytes]], smoothing: Smoothing
    ) -> ShardModel:
        """Build a model from a shard's messages, keyed by kind. Without messages it has no n-grams."""
        middle, first, last, counts = _merge_counts(TRIGRAMS, blobs.get(TRIGRAMS, []))
        left, right, bigram_counts, right_counts = _merge_counts(
            BIGRAMS, blobs.get(BIGRAMS, [])
        )
        hashes = np.sort(
            np.concatenate([keys[is_hash(keys)] for keys in (middle, first, right)])
        )
        lexicon = ShardVocabulary(smoothing.unigrams, hashes[run_offsets(hashes)[:-1]])
        gains = np.zeros(len(lexicon.unigrams) + len(lexicon.hashes))
        oov_words, oov_counts, _ = _oov_bigrams([middle, first])
        gains[lexicon.ids(oov_words)] = smoothing.gains(oov_counts)
        middle, first, last = map(lexicon.ids, (middle, first, last))

        left, right = lexicon.ids(left), lexicon.ids(right)
        gains[right[right_counts > 0]] = smoothing.gains(right_counts[right_counts > 0])
        lower_order_probs = 10 ** (lexicon.log_unigrams(right) + gains[right])
        bigrams, word_backoffs = _interpolate(
            encode_ngram_key(left, right),
            bigram_counts,
            smoothing.bigram_discounts,
            lower_order_probs,
        )

        offsets = run_offsets(encode_ngram_key(middle, first))
        context_keys = encode_ngram_key(middle[offsets[:-1]], first[offsets[:-1]])
        lower_order_probs = 10 ** bigrams.get(encode_ngram_key(middle, last), 0)
        trigrams, backoffs = _interpolate(
            encode_ngram_key(offsets_to_run_ids(offsets), last),
            counts,
            smoothing.trigram_discounts,
            lower_order_probs,
        )

        word_backoffs.values[:] += gains[word_backoffs.keys]
        bigrams.values[:] += gains[left] - gains[right]
        trigrams.values[:] += gains[middle] - gains[last]
        return cls(
            lexicon,
            bigrams,
            word_backoffs,
            trigrams,
            LogProbTable(context_keys, backoffs.values),
        )

    def score(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's contribution to its text's log10 probability, given its word keys."""
        first, middle, last = map(self.lexicon.ids, (first, middle, last))
        unigram_scores = self.word_backoffs.get(middle, 0) + self.lexicon.log_unigrams(
            last
        )
        bigram_scores = self.bigrams.get(encode_ngram_key(middle, last), unigram_scores)
        context_ids = lookup_sorted(
            self.pair_backoffs.keys, encode_ngram_key(middle, first)
        )
        backoff_scores = (
            np.append(self.pair_backoffs.values, 0)[context_ids] + bigram_scores
        )
        return self.trigrams.get(encode_ngram_key(context_ids, last), backoff_scores)


def _interpolate(
    keys: np.ndarray,
    counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[LogProbTable, LogProbTable]:
    contexts = decode_ngram_keys(keys)[0]
    offsets = run_offsets(contexts)
    applied_discounts = discounts[np.minimum(counts, 3)]
    totals = run_sums(counts, offsets)
    backoffs = run_sums(applied_discounts, offsets) / totals
    context_ids = offsets_to_run_ids(offsets)
    probs = (counts - applied_discounts) / totals[context_ids] + backoffs[
        context_ids
    ] * lower_order_probs
    return LogProbTable(keys, np.log10(probs)), LogProbTable(
        contexts[offsets[:-1]], np.log10(backoffs)
    )


@dataclass(frozen=True)
class CountModel:
    """A trained model: materialized per-shard ``counts``, plus state small enough to send to every task."""

    vocabulary: Vocabulary
    sharding: Sharding
    smoothing: Smoothing
    counts: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        tokens_per_shard: int,
        folder: str | None = None,
    ) -> CountModel:
        """Train on every trigram in ``docs``. ``vocabulary`` must be built from the same documents."""
        sharding = Sharding.of(vocabulary, tokens_per_shard)
        counts = store(count_trigrams(docs, vocabulary, sharding), folder)
        return cls(vocabulary, sharding, Smoothing.of(counts, sharding), counts)
