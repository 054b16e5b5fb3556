"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector is the element-wise product
(binding) of its letter vectors, each rotated by its distance from the end of the n-gram. A text's
profile is the sum (bundling) of its n-gram vectors, and a language's prototype bundles the n-grams
of all its training texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode

from adweave.llm.arrays import (
    group_indices,
    sizes_to_offsets,
    offsets_to_run_ids,
    splitmix64,
)
from adweave.llm.corpus import held_out, read_table, select_texts
from adweave.llm.texts import map_texts, text_blocks

UNDETERMINED = "und"

# Prototypes are sent to every task, so a ``lang`` column with more distinct values is rejected.
MAX_LANGUAGES = 2_000

_BLOCK_BYTES = 1 << 20
_NGRAMS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as profiles. Letter vectors are derived from hashes, so any script is supported.

    Attributes:
        dimensions: Vector size, a multiple of 64. Unrelated profiles have a cosine similarity of
            about ``1 / sqrt(dimensions)``.
        gram_letters: N-gram length. Case is ignored, and a run of non-letters is one separator.
    """

    dimensions: int = 2_048
    gram_letters: int = 3

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's profile and n-gram count. ``group_ids`` assigns each text to a group."""
        letters, alphabet, text_ids = self._letters(texts)
        end_positions, ngram_ids = self._grams(letters, len(alphabet))
        ngram_groups = group_ids[text_ids[end_positions]]
        n_groups = group_ids.max() + 1
        end_by_ngram = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
        end_by_ngram[ngram_ids] = end_positions

        profiles = np.zeros((n_groups, self.dimensions))
        for chunk_id, indices in group_indices(ngram_ids // _NGRAMS_PER_CHUNK):
            start = chunk_id * _NGRAMS_PER_CHUNK
            ngram_ends = end_by_ngram[start : start + _NGRAMS_PER_CHUNK]
            flat_indices = (
                ngram_groups[indices] * len(ngram_ends) + ngram_ids[indices] - start
            )
            counts = np.bincount(
                flat_indices, minlength=n_groups * len(ngram_ends)
            ).reshape(n_groups, -1)
            ngram_code_points = [
                alphabet[letters[ngram_ends - lag]] for lag in range(self.gram_letters)
            ]
            profiles += counts.astype(np.float32) @ self._bound(ngram_code_points)
        return profiles, np.bincount(ngram_groups, minlength=n_groups)

    def letter_signs(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of sign bits per letter: 1 where its vector is -1 and 0 where it is +1."""
        seeds = (code_points.astype(np.int64)[:, None] << 32) + np.arange(
            self.dimensions // 64
        )
        return np.unpackbits(splitmix64(seeds).view(np.uint8), axis=1)

    def _bound(self, ngram_code_points: Sequence[np.ndarray]) -> np.ndarray:
        """Build n-gram vectors from one array of code points per position, last letter first."""
        signs = np.zeros((len(ngram_code_points[0]), self.dimensions // 8), np.uint8)
        for lag, code_points in enumerate(ngram_code_points):
            unique_points, inverse = np.unique(code_points, return_inverse=True)
            signs ^= np.packbits(
                np.roll(self.letter_signs(unique_points), lag, axis=1), axis=1
            )[inverse]
        return (1 - 2 * np.unpackbits(signs, axis=1).view(np.int8)).astype(np.float32)

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the letters as alphabet indices (0 is the separator), the alphabet, and each letter's text id."""
        padding = " " * (self.gram_letters - 1)
        padded = [padding + text + padding for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
        unique_points = np.flatnonzero(np.bincount(code_points))
        alphabet = np.array(
            [0, *(p for p in unique_points if unicodedata.category(chr(p))[0] == "L")]
        )
        alphabet_index = np.zeros(code_points.max(initial=0) + 1, np.int32)
        alphabet_index[alphabet] = np.arange(len(alphabet))
        letters = alphabet_index[code_points]

        offsets = sizes_to_offsets([len(text) for text in padded])
        keep_mask = letters > 0
        keep_mask[1:] |= letters[:-1] > 0
        for pad_idx in range(len(padding)):
            keep_mask[offsets[:-1] + pad_idx] = True
        return letters[keep_mask], alphabet, offsets_to_run_ids(offsets)[keep_mask]

    def _grams(
        self, letters: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and ids. N-grams end at each letter and at the separator after a word."""
        end_positions = np.flatnonzero((letters > 0) | (np.roll(letters, 1) > 0))
        ngram_ids = letters[end_positions]
        for lag in range(1, self.gram_letters):
            extended_keys = (
                ngram_ids.astype(np.int64) * alphabet_size
                + letters[end_positions - lag]
            )
            ngram_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        return end_positions, ngram_ids


@dataclass(frozen=True)
class Prototypes:
    """The mean n-gram vector of each language, with ``languages`` in alphabetical order."""

    encoder: NgramEncoder
    languages: Sequence[str]
    vectors: np.ndarray

    def classify(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ``lang_pred``, ``score`` and ``fit`` columns described in ``identify_languages``."""
        profiles, ngram_counts = self.encoder.bundle(texts, np.arange(len(texts)))
        predictions = np.full(len(texts), len(self.languages))
        score, fit = np.zeros((2, len(texts)))
        if self.languages:
            nonempty = np.flatnonzero(ngram_counts)
            norms = np.linalg.norm(self.vectors, axis=1)
            projections = profiles[nonempty] @ self.vectors.T / norms
            predictions[nonempty] = projections.argmax(axis=1)
            score[nonempty] = np.clip(
                projections.max(axis=1) / np.linalg.norm(profiles[nonempty], axis=1),
                0,
                1,
            )
            # The expected cosine depends on the probability that two n-grams of the language are equal.
            collision_prob = norms[predictions[nonempty]] ** 2 / self.encoder.dimensions
            expected = np.sqrt(
                ngram_counts[nonempty]
                * collision_prob
                / (1 + (ngram_counts[nonempty] - 1) * collision_prob)
            )
            fit[nonempty] = score[nonempty] / expected
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            *map(pa.array, (score, fit)),
        ]


def fit_prototypes(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> Prototypes:
    """Fit one prototype per ``lang`` in ``docs``, ignoring rows with a null ``lang`` or no letters.

    Each task pre-aggregates its own texts, so a dominant language does not become a hot key.
    Duplicate rows are counted each time, and an empty table yields no languages.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches, _BLOCK_BYTES):
            languages = block["lang"].dictionary_encode()
            sums = np.column_stack(
                encoder.bundle(block["text"], languages.indices.to_numpy())
            )
            for language, row in zip(languages.dictionary.to_pylist(), sums):
                totals[language] = totals.get(language, 0) + row
        if totals:
            yield pa.record_batch({"lang": list(totals), "sums": list(totals.values())})

    labelled_docs = select_texts(docs, col("lang").cast("string")).filter(
        isnotnull("lang")
    )
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        labelled_docs.mapInArrow(aggregate_partition, "lang string, sums array<double>")
        .select("lang", posexplode("sums").alias("place", "sum"))
        .groupBy("lang", "place")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    sums = totals["sum"].to_numpy().reshape(-1, encoder.dimensions + 1)
    nonempty = np.flatnonzero(sums[:, -1])
    means = sums[nonempty, :-1] / sums[nonempty, -1:]
    return Prototypes(encoder, [languages[idx] for idx in nonempty], means)


def identify_languages(
    docs: DataFrame, prototypes: Prototypes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Classify each document's full ``text`` against the prototypes, without a shuffle.

    Returns:
        One row per row of ``docs``, including duplicates, with only the ``keep`` columns from the
        input, plus:

        - ``lang_pred``: the nearest language, with ties broken alphabetically. It is ``und``, with
          ``score`` and ``fit`` 0, if the text is null or has no letters, or there are no prototypes.
        - ``score``: the cosine similarity to that language, or 0 if it is negative.
        - ``fit``: the score divided by the expected score for this text length and language. It is
          near 1 for both short and long texts, and low for unknown languages and gibberish.
    """
    schema = "lang_pred string, score double, fit double"
    return map_texts(docs, prototypes.classify, schema, keep, _BLOCK_BYTES)


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using prototypes trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_prototypes(docs.filter(~held_out(4))))
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "fit"
    )
