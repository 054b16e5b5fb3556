"""Toxicity scoring with a weighted finite-state grammar of insults and threats.

A lexicon maps words to classes and weights, and ``abuse_grammar`` reweights them by clause context:
targeted insults score higher, and negated or reported ones lower. Each clause contributes an
independent probability that the text is toxic. Additional insults are learned from labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from adweave.llm.abuse_grammar import (
    CLAUSE_DELIMITERS,
    INSULT,
    QUOTE,
    SEED_WORDS,
    STOP,
    THREAT,
    VIOLENCE,
    WORD,
    build_clause_grammar,
)
from adweave.llm.arrays import offsets_to_run_ids, run_offsets
from adweave.llm.corpus import (
    held_out,
    approx_top_k,
    labelled_sample,
    read_table,
    store,
)
from adweave.llm.fingerprints import sketch
from adweave.llm.texts import GAP, LETTER, MARK, Tokens, map_texts, text_blocks
from adweave.llm.transducers import Transducer
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import scratch_folder

THRESHOLD = 0.3

# A lexicon entry ending in this wildcard matches every word with that prefix.
STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 8)

# In the seed model, one untargeted insult scores below the threshold and two score above it.
_SEED_PROBABILITY = 0.22

_MAX_LEARNED_ENTRIES = 50_000

# Thresholds on the toxic share of texts containing a word. An insult must reach the first. Below
# the second (smoothed with one extra clean text), it may have benign uses and gets the seed weight.
_MIN_TOXIC_SHARE = 0.6
_HIGH_CONFIDENCE_SHARE = 0.95

# Minimum log-likelihood gain, rarely reached by chance even across 100,000 candidate words.
_MIN_GAIN = 11.0

# Shingle hashes per sketch. An example is a near duplicate if most occur in earlier examples.
_HASHES_PER_EXAMPLE = 16

_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "’": "'",
    "[。！？…]": ".",
    r"[^\pL\pN\pM\x00-\x7f]": " ",
}


def _classify_byte(byte: int) -> int:
    if chr(byte) in CLAUSE_DELIMITERS + '"':
        return MARK
    return LETTER if byte > 127 or chr(byte).isalnum() or chr(byte) == "'" else GAP


_BYTE_KINDS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def _tokenise(texts: pa.Array) -> tuple[Tokens, pa.Array]:
    """Return the tokens and their distinct values, the latter normalised for lexicon lookup."""
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    tokens = Tokens.split(texts, _BYTE_KINDS)
    return tokens, pc.ascii_trim(pc.utf8_lower(tokens.distinct.cast(pa.string())), "'")


def _lookup_entries(words: pa.Array, entries: pa.Array) -> np.ndarray:
    """Return each word's index in ``entries``, falling back to its longest matching stem, then -1."""
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_WILDCARD, ""
        )
        for length in reversed(_STEM_LENGTHS)
    ]
    return pc.coalesce(
        *[pc.index_in(form, entries) for form in (words, *stems)], -1
    ).to_numpy()


def _probability_to_weight(probability: float) -> float:
    return -math.log1p(-probability)


def build_seed_lexicon() -> dict[str, tuple[int, float]]:
    """Map each built-in seed word to its class and weight."""
    lexicon = {'"': (QUOTE, 1.0), **dict.fromkeys(CLAUSE_DELIMITERS, (STOP, 1.0))}
    for word_class, words in SEED_WORDS.items():
        weight = (
            _probability_to_weight(_SEED_PROBABILITY) if word_class == INSULT else 1.0
        )
        lexicon |= dict.fromkeys(words.split(), (word_class, weight))
    return lexicon


@dataclass(frozen=True)
class ToxicityModel:
    """A ``lexicon`` of lower-case words and stems, and the ``grammar`` over their classes."""

    lexicon: Mapping[str, tuple[int, float]] = field(default_factory=build_seed_lexicon)
    grammar: Transducer = field(default_factory=build_clause_grammar)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the output columns described in ``score_toxicity``."""
        tokens, words = _tokenise(texts)
        entry_indices = _lookup_entries(
            words, pa.array(self.lexicon.keys(), pa.string())
        )
        classes, weights = [
            np.take(column, entry_indices)
            for column in zip(*self.lexicon.values(), (WORD, 1))
        ]

        # Text boundaries also end clauses. Clauses without an insult or violent verb can't match.
        symbols = np.insert(classes[tokens.codes], tokens.offsets[1:], STOP)
        word_weights = np.insert(weights[tokens.codes], tokens.offsets[1:], 1)
        text_ids = offsets_to_run_ids(tokens.offsets + np.arange(len(tokens.offsets)))
        clause_ids = np.cumsum(symbols == STOP) - (symbols == STOP)
        candidate_clauses = clause_ids[(symbols == INSULT) | (symbols == VIOLENCE)]
        candidate_indices = np.flatnonzero(
            np.isin(clause_ids, candidate_clauses, kind="table")
        )

        output_symbols, arc_weights = self.grammar.run(symbols[candidate_indices])
        clause_offsets = run_offsets(clause_ids[candidate_indices])
        clause_scores = np.bincount(
            offsets_to_run_ids(clause_offsets),
            arc_weights * word_weights[candidate_indices],
        )
        clause_text_ids = text_ids[candidate_indices[clause_offsets[:-1]]]
        return [
            pa.array(
                1 - np.exp(-np.bincount(clause_text_ids, clause_scores, len(texts)))
            ),
            pa.array(
                np.bincount(clause_text_ids[clause_scores > 0], minlength=len(texts))
            ),
            pa.array(
                np.bincount(
                    text_ids[candidate_indices[output_symbols == THREAT]],
                    minlength=len(texts),
                )
            ),
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each document's full ``text`` without a shuffle.

    Returns:
        One row per input row, including duplicates, with only ``keep_columns``, a ``score`` from
        0 to 1, and the counts of matched clauses (``n_clauses``) and threats (``n_threats``). All
        three are 0 for a null or empty text. Scores are not normalised by text length.
    """
    return map_texts(
        docs, model.score, "score double, n_clauses long, n_threats long", keep_columns
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Learn insults from at most ``max_examples`` of the ``labels`` (``doc_id``, ``toxic``).

    A word is an insult if it occurs mostly in toxic texts and the association is significant. Words
    too rare to test individually are pooled by stem. Null labels are ignored and near duplicates
    count once. Returns the seed model unless there are both toxic and clean examples.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    model = ToxicityModel()
    seed_insults = [
        word for word, (word_class, _) in model.lexicon.items() if word_class == INSULT
    ]
    with scratch_folder(docs.sparkSession) as scratch_dir:
        examples = _drop_near_duplicates(
            labelled_sample(docs, valid_labels, max_examples), scratch_dir
        )
        base_rate = examples.agg(avg(col("is_toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return model
        doc_freqs = store(_count_document_frequencies(examples), scratch_dir)
        is_indicator = _is_toxic_indicator(base_rate)
        is_insult = is_indicator | col("entry").isin(seed_insults)
        candidates = doc_freqs.filter(is_insult).union(
            _aggregate_by_stem(doc_freqs.filter(~is_insult)).filter(is_indicator)
        )
        entries = approx_top_k(
            store(candidates, scratch_dir), col("toxic") + 1, _MAX_LEARNED_ENTRIES
        ).collect()

    lexicon = dict(model.lexicon)
    for entry, toxic_count, clean_count in _prune_redundant_stems(entries):
        if entry in seed_insults or entry not in lexicon:
            toxic_share = toxic_count / (toxic_count + clean_count + 1)
            lexicon[entry] = INSULT, _probability_to_weight(
                toxic_share
                if toxic_share >= _HIGH_CONFIDENCE_SHARE
                else _SEED_PROBABILITY
            )
    return replace(model, lexicon=lexicon)


def _drop_near_duplicates(examples: DataFrame, scratch_dir: str) -> DataFrame:
    """Drop near duplicates so rare words in a widely copied toxic text aren't learned as insults."""
    hash_columns = {
        "key": xxhash64("text", "is_toxic"),
        "sketch": sketch("text", _HASHES_PER_EXAMPLE),
    }
    keyed_examples = store(examples.withColumns(hash_columns), scratch_dir)
    hashes = keyed_examples.select("key", "is_toxic", explode("sketch").alias("hash"))
    min_keys = hashes.groupBy("is_toxic", "hash").agg(F.min("key").alias("first"))
    overlap_ratio = avg((col("key") != col("first")).cast("int")).alias("share")
    overlaps = (
        lookup_join(hashes, min_keys, ["is_toxic", "hash"])
        .groupBy("key")
        .agg(overlap_ratio)
    )
    # Safe to broadcast: there is at most one row per example, and the sample size is bounded.
    return keyed_examples.join(
        broadcast(store(overlaps.filter("share > 0.5"), scratch_dir)),
        "key",
        "left_anti",
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each word (``entry``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens, words = _tokenise(block["text"])
            encoded, is_toxic = words.dictionary_encode(), block["is_toxic"].to_numpy(
                False
            )
            vocab_size = len(encoded.dictionary)
            pair_keys = np.sort(
                offsets_to_run_ids(tokens.offsets) * vocab_size
                + encoded.indices.take(tokens.codes)
            )
            text_ids, word_ids = np.divmod(
                pair_keys[run_offsets(pair_keys)[:-1]], vocab_size
            )
            counts = [
                np.bincount(word_ids[is_toxic[text_ids] == label], None, vocab_size)
                for label in (1, 0)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["entry", "toxic", "clean"]
            )

    texts = examples.select("text", "is_toxic")
    return _sum_by_entry(
        texts.mapInArrow(count_partition, "entry string, toxic long, clean long")
    )


def _aggregate_by_stem(doc_freqs: DataFrame) -> DataFrame:
    exploded = doc_freqs.withColumn("length", explode(lit(list(_STEM_LENGTHS))))
    stem = concat(left("entry", "length"), lit(STEM_WILDCARD))
    return _sum_by_entry(
        exploded.filter(F.length("entry") >= col("length")).withColumn("entry", stem)
    )


def _sum_by_entry(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entry").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )


def _is_toxic_indicator(base_rate: float) -> Column:
    toxic_count = col("toxic")
    clean_count = col("clean")
    toxic_share = toxic_count / (toxic_count + clean_count)
    clean_term = zeroifnull(clean_count * log((1 - toxic_share) / (1 - base_rate)))
    gain = toxic_count * log(toxic_share / base_rate) + clean_term
    return (toxic_share >= max(_MIN_TOXIC_SHARE, base_rate)) & (gain >= _MIN_GAIN)


def _prune_redundant_stems(entries: Sequence[Row]) -> list[Row]:
    """Drop stems that add little coverage over a longer stem, as they only risk false positives."""
    longer_stem_counts: dict[str, int] = {}
    for entry, toxic_count, _ in entries:
        for length in range(len(entry) - 1) if entry.endswith(STEM_WILDCARD) else ():
            shorter_stem = entry[:length] + STEM_WILDCARD
            longer_stem_counts[shorter_stem] = max(
                toxic_count, longer_stem_counts.get(shorter_stem, 0)
            )
    return [
        row
        for row in entries
        if 2 * row.toxic >= 3 * longer_stem_counts.get(row.entry, 0)
    ]


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with insults learned from three quarters of the labels."""
    docs, labels = [
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(4)))).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
        "n_threats",
    )
