"""Score documents with a corpus-wide trigram language model stored as Elias-Fano tries.

The model grows with the corpus, so it is sharded, with one file per shard in a shared directory.
Trigrams are shuffled by shard, and each task memory-maps only the shard files it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log10

from adweave.llm.arrays import offsets_to_run_ids
from adweave.llm.corpus import held_out, read_table, store
from adweave.llm.kneser_ney import CountModel, ShardModel
from adweave.llm.shards import (
    Message,
    MessageGroups,
    score_shard_requests,
    map_shards,
    sum_document_scores,
    build_score_requests,
    sum_unigram_fallback_scores,
)
from adweave.llm.texts import map_texts, hash_words
from adweave.llm.trie import Trie, build_trie
from adweave.llm.vocabulary import (
    END,
    MAX_LISTED_WORDS,
    Sharding,
    Vocabulary,
    count_words,
)
from adweave.session import get_shuffle_partitions
from adweave.sinks.folders import Location
from adweave.sinks.scratch import new_scratch_path, scratch_folder

_WORD_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, unlisted array<long>"
)


@dataclass(frozen=True)
class TrieModel:
    """A trained trigram model backed by sharded trie files.

    Attributes:
        unigrams: Unigram probability of each token ID.
        word_counts: Materialized counts of all words. ``vocabulary`` holds only the most frequent.
        folder: URI of the directory containing the trie files.
    """

    vocabulary: Vocabulary
    sharding: Sharding
    unigrams: np.ndarray
    word_counts: DataFrame
    folder: str


def fit_trie_model(
    docs: DataFrame,
    max_listed: int = MAX_LISTED_WORDS,
    shard_tokens: int = 1 << 20,
) -> TrieModel:
    """Count the words and trigrams in ``docs``, apply Kneser-Ney smoothing, and write the tries.

    No n-grams are pruned. Null texts are treated as empty and rows are not deduplicated. If
    ``docs`` is empty, every token has a probability of 1/2.

    Args:
        max_listed: Maximum number of words whose IDs and counts are broadcast. Other words are
            shuffled as hashes and joined to their counts. Every word keeps its own n-grams.
        shard_tokens: Tokens per shard. Building a shard takes about 150 bytes of memory per token.
    """
    spark = docs.sparkSession
    word_counts = store(count_words(docs))
    vocabulary = Vocabulary.of_counts(word_counts, docs.count(), max_listed)
    model_uri = Location(spark, new_scratch_path(spark)).make_folder().arrow_uri
    with scratch_folder(spark) as scratch_dir:
        count_model = CountModel.train(docs, vocabulary, shard_tokens, scratch_dir)
        smoothing = count_model.smoothing

        def write_shard(
            shard_id: int, message_groups: MessageGroups
        ) -> Iterator[Message]:
            counts = {kind: list(payloads) for kind, payloads in message_groups}
            _write_shard_file(
                model_uri, shard_id, build_trie(ShardModel.of_counts(counts, smoothing))
            )
            return iter(())

        # Write a file for empty shards too, so that a missing file is always an error.
        all_shards_df = spark.range(count_model.sharding.n_shards).select(
            "id", lit(0), lit(b"")
        )
        store(
            map_shards(count_model.counts.union(all_shards_df), write_shard),
            scratch_dir,
        )
    return TrieModel(
        vocabulary, count_model.sharding, smoothing.unigrams, word_counts, model_uri
    )


def _write_shard_file(model_uri: str, shard_id: int, content: bytes) -> None:
    """Write a shard to a temporary file and rename it, so readers never see a partial file.

    Task retries are idempotent because every attempt writes the same bytes.
    """
    fs, path = FileSystem.from_uri(model_uri)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{shard_id}.trie")


def _load_shard_file(model_uri: str, shard_id: int) -> pa.Buffer:
    """Memory-map a shard file on a mounted file system, or download it from remote storage."""
    fs, path = FileSystem.from_uri(model_uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(f"{path}/{shard_id}.trie") as file:
        return file.read_buffer()


def score_texts(docs: DataFrame, model: TrieModel) -> DataFrame:
    """Score each full ``text`` with the trigram model and an add-one smoothed unigram baseline.

    Texts are split on ASCII whitespace and A-Z is lowercased. An end token is appended to each
    text, so a null or empty text has exactly one token.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probabilities
        ``base_score`` (unigram) and ``score`` (trigram). Metrics are summed per ``doc_id``, with
        all null IDs treated as one document. Other input columns are ignored.
    """
    model_uri = model.folder
    unigrams = model.unigrams
    n_partitions = get_shuffle_partitions(docs.sparkSession)

    def score_shard(shard_id: int, message_groups: MessageGroups) -> Iterator[Message]:
        trie = Trie(_load_shard_file(model_uri, shard_id), unigrams)
        for _, requests in message_groups:
            yield from score_shard_requests(requests, trie.score, n_partitions)

    tasks_per_shard = -(-2 * n_partitions // model.sharding.n_shards)
    requests_df = build_score_requests(docs, model.vocabulary, model.sharding)
    partial_scores_df = sum_document_scores(
        map_shards(requests_df, score_shard, tasks_per_shard)
    )

    in_vocab_df = store(_score_in_vocab_words(docs, model.vocabulary, unigrams))
    for scores_df in (
        in_vocab_df.drop("unlisted"),
        _score_oov_words(in_vocab_df, model.word_counts),
    ):
        partial_scores_df = partial_scores_df.unionByName(
            scores_df, allowMissingColumns=True
        )
    metric_cols = ("n_tokens", "n_known", "base_score", "score")
    return partial_scores_df.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def count_training_tokens(vocabulary: Vocabulary) -> int:
    """Return the number of training tokens, including end tokens."""
    return int(vocabulary.id_counts[END:].sum())


def _score_in_vocab_words(
    docs: DataFrame, vocabulary: Vocabulary, unigrams: np.ndarray
) -> DataFrame:
    """Compute unigram scores per text, treating out-of-vocabulary (``unlisted``) words as unseen."""
    n_texts = vocabulary.id_counts[END]
    log_total = np.log10(
        count_training_tokens(vocabulary) + vocabulary.n_words + (n_texts > 0) + 1
    )
    broadcast_vocabulary = vocabulary.shared

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        vocabulary = broadcast_vocabulary.value
        hashes, offsets = hash_words(texts)
        vocab_indices = vocabulary.entries(hashes)
        text_indices = offsets_to_run_ids(offsets)
        oov_indices = np.flatnonzero(vocab_indices < 0)
        n_tokens = np.diff(offsets) + 1
        oov_offsets = np.searchsorted(oov_indices, offsets)
        log_count_sums = np.bincount(
            text_indices,
            np.log10(vocabulary.counts.take(vocab_indices) + 1),
            len(texts),
        )
        return [
            pa.array(n_tokens),
            pa.array(n_tokens - np.diff(oov_offsets) - (n_texts == 0)),
            pa.array(log_count_sums + np.log10(n_texts + 1) - n_tokens * log_total),
            sum_unigram_fallback_scores(
                vocabulary.keys(hashes, vocab_indices), offsets, unigrams
            ),
            pa.ListArray.from_arrays(oov_offsets, hashes[oov_indices]),
        ]

    return map_texts(docs, score_batch, _WORD_SCORES_SCHEMA)


def _score_oov_words(in_vocab_df: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return score corrections for out-of-vocabulary words that were seen in training."""
    oov_df = in_vocab_df.select("doc_id", explode("unlisted").alias("hash")).join(
        word_counts, "hash"
    )
    return oov_df.select(
        "doc_id",
        lit(1).alias("n_known"),
        log10(col("count") + 1).alias("base_score"),
    )


def lm_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 6/7 of the documents and use it to score all of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_trie_model(docs.filter(~held_out(7)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(count_training_tokens(model.vocabulary)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
