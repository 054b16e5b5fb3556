"""One shard of a trigram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

The root's children are the middle words. Each has two sets of children: its successors and its
predecessors. Each predecessor's children are the words that follow that pair, labelled by their
rank among the middle word's successors, which is far smaller than their id.

Each level stores its pointers and labels as Elias-Fano sequences. Its log values are uniformly
quantized to one byte (256 codes), so the error is at most 1/510 of the level's range.

The file ends with the hashes of the shard's unlisted words, whose positions determine their ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from adweave.llm.arrays import (
    sizes_to_offsets,
    offsets_to_run_ids,
    combine_keys,
    factorize_keys,
    run_offsets,
)
from adweave.llm.elias_fano import EliasFano, encode
from adweave.llm.kneser_ney import (
    ShardVocabulary,
    ShardModel,
    encode_ngram_key,
    decode_ngram_keys,
)

_NUM_QUANTIZATION_CODES = 256
_SECTIONS_PER_LEVEL = 4


def build_trie(model: ShardModel) -> bytes:
    """Serialize ``model`` as a trie file: a header of section offsets followed by the sections."""
    words = model.word_backoffs.keys
    middle, last = decode_ngram_keys(model.bigrams.keys)
    bigram_parents = np.searchsorted(words, middle)
    ranks = np.arange(len(last)) - run_offsets(middle)[bigram_parents]
    pair_middle, first = decode_ngram_keys(model.pair_backoffs.keys)
    trigram_parents, trigram_last = decode_ngram_keys(model.trigrams.keys)
    suffix_indices = np.searchsorted(
        model.bigrams.keys, encode_ngram_key(pair_middle[trigram_parents], trigram_last)
    )

    sections = [
        *_encode_level(1, np.zeros_like(words), words, model.word_backoffs.values),
        *_encode_level(len(words), bigram_parents, last, model.bigrams.values),
        *_encode_level(
            len(words),
            np.searchsorted(words, pair_middle),
            first,
            model.pair_backoffs.values,
        ),
        *_encode_level(
            len(first), trigram_parents, ranks[suffix_indices], model.trigrams.values
        ),
        model.lexicon.hashes,
    ]
    padded_sections = [
        section.tobytes() + bytes(-section.nbytes % 8) for section in sections
    ]
    offsets = sizes_to_offsets(list(map(len, padded_sections))) + 8 * (
        len(padded_sections) + 1
    )
    return b"".join([offsets.astype("<i8").tobytes(), *padded_sections])


def _encode_level(
    num_parents: int, parents: np.ndarray, labels: np.ndarray, log_values: np.ndarray
) -> Iterator[np.ndarray]:
    """Encode nodes sorted by parent and label, offsetting labels past the previous sibling group."""
    pointers = sizes_to_offsets(np.bincount(parents, minlength=num_parents))
    label_spans = np.append(labels + 1, 0)[pointers[1:] - 1] * (np.diff(pointers) > 0)
    yield encode(pointers)
    yield encode(np.append(0, sizes_to_offsets(label_spans)[parents] + labels + 1))

    min_log, max_log = (
        (log_values.min(), log_values.max()) if len(log_values) else (0.0, 0.0)
    )
    yield np.linspace(min_log, max_log, _NUM_QUANTIZATION_CODES)
    yield np.rint(
        (log_values - min_log)
        / ((max_log - min_log) / (_NUM_QUANTIZATION_CODES - 1) or 1)
    ).astype(np.uint8)


class _Level:
    def __init__(self, sections: Sequence[np.ndarray]) -> None:
        self._pointers, self._labels = [
            EliasFano(section.view(np.uint64)) for section in sections[:2]
        ]
        self._scale = sections[2].view(np.float64)
        self._codes = sections[3]

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node (-1 if missing) and its sibling rank for each parent and label.

        Lookups are deduplicated and sorted to improve memory locality.
        """
        unique_indices, inverse = factorize_keys(combine_keys(parents, labels))
        parents = parents[unique_indices].astype(np.int64)
        labels = labels[unique_indices]
        parent_offsets = run_offsets(parents)
        distinct_parents = parents[parent_offsets[:-1]]
        parent_indices = offsets_to_run_ids(parent_offsets)
        start = self._pointers.at(distinct_parents)
        end = self._pointers.at(distinct_parents + 1)
        positions, is_match = self._labels.successors(
            self._labels.at(start)[parent_indices] + labels + 1
        )
        nodes = np.where(
            is_match & (positions <= end[parent_indices]), positions - 1, -1
        )
        return nodes[inverse], (nodes - start[parent_indices])[inverse]

    def logs(self, nodes: np.ndarray) -> np.ndarray:
        return self._scale[self._codes[nodes]]


class Trie:
    """Zero-copy reader for ``build_trie`` output, so ``content`` may be memory-mapped."""

    def __init__(self, content: bytes, unigrams: np.ndarray) -> None:
        data = np.frombuffer(content, np.uint8)
        offsets = data[: data[:8].view("<i8")[0]].view("<i8")
        *sections, hashes = [data[start:end] for start, end in pairwise(offsets)]
        self._words, self._bigrams, self._pairs, self._trigrams = [
            _Level(sections[i : i + _SECTIONS_PER_LEVEL])
            for i in range(0, len(sections), _SECTIONS_PER_LEVEL)
        ]
        self._lexicon = ShardVocabulary(unigrams, hashes.view(np.int64))

    def score(
        self, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's contribution to its text's log10 probability, given its word keys."""
        first, middle, last = map(self._lexicon.ids, (first, middle, last))
        log_probs = self._lexicon.log_unigrams(last)
        word_nodes = self._word_nodes(middle)
        matched_rows = np.flatnonzero(word_nodes >= 0)
        word_nodes = word_nodes[matched_rows]

        bigram_nodes, ranks = self._bigrams.find(word_nodes, last[matched_rows])
        backoff_log_probs = self._words.logs(word_nodes) + log_probs[matched_rows]
        bigram_log_probs = np.where(
            bigram_nodes >= 0, self._bigrams.logs(bigram_nodes), backoff_log_probs
        )
        pair_nodes, _ = self._pairs.find(word_nodes, first[matched_rows])
        log_probs[matched_rows] = bigram_log_probs + self._pairs.logs(pair_nodes) * (
            pair_nodes >= 0
        )

        candidates = np.flatnonzero((bigram_nodes >= 0) & (pair_nodes >= 0))
        trigram_nodes, _ = self._trigrams.find(
            pair_nodes[candidates], ranks[candidates]
        )
        log_probs[matched_rows[candidates[trigram_nodes >= 0]]] = self._trigrams.logs(
            trigram_nodes[trigram_nodes >= 0]
        )
        return log_probs

    def _word_nodes(self, ids: np.ndarray) -> np.ndarray:
        """Return the root's child for each id, or -1. Ids are small enough to deduplicate without sorting."""
        nodes = np.bincount(ids)
        distinct_ids = np.flatnonzero(nodes)
        nodes[distinct_ids] = self._words.find(
            np.zeros_like(distinct_ids), distinct_ids
        )[0]
        return nodes[ids]
