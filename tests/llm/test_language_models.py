"""Tests for the sharded trigram models against a dictionary-based Kneser-Ney reference."""

import math
import pickle
from collections import Counter, defaultdict

import pytest

from adweave.llm.corpus import read_table
from adweave.llm.lm_scoring import fit_trie_model, lm_scoring_query, score_texts
from adweave.llm.lm_scoring_sql import ADD_ONE_UNIGRAM_SCORES
from tests.compare import assert_rows
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    run_corpus_sql,
    documents,
    generate_text,
    tokenize_words,
)

# Simulate a hot key: every third word is the same, making it too frequent for a single shard.
TRAINING_TEXTS = [generate_text(n, 60).replace(" ta", " hot ta") for n in range(40)] + [
    "",
    "one two",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:3],
    generate_text(77, 3_000),
    "hot hot hot unseen",
    *EDGE_CASE_TEXTS,
]


class ReferenceNgramModel:
    """Kneser-Ney trigram model with no vocabulary cutoff. Out-of-vocabulary words map to None."""

    def __init__(self, texts):
        self.seen = Counter(word for text in texts for word in tokenize_words(text))
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = self.estimated_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimated_discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def trigrams(self, text):
        words = [word if word in self.seen else None for word in tokenize_words(text)]
        padded = ["START", "START", *words, "END"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.seen) + 2)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers[ngram[:-1]]
        if not followers:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.trigrams(text))

    def words_seen(self, min_count):
        return sum(count >= min_count for count in self.seen.values())


def create_quality_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, quality int")


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(TRAINING_TEXTS)
    for context in [("START", "START"), ("hot", "ta"), ("hot", "hot"), (None, None)]:
        total = sum(
            model.probability((*context, word)) for word in [*model.seen, None, "END"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("min_count", "shard_tokens"), [(1, 1 << 20), (3, 100), (9_999, 300)]
)
def test_trie_scores_match_kneser_ney_within_quantization_error(
    spark, min_count, shard_tokens
):
    train_texts = [*TRAINING_TEXTS, TRAINING_TEXTS[0], None]
    reference = ReferenceNgramModel(train_texts)
    n_frequent = reference.words_seen(min_count)
    model = fit_trie_model(
        documents(spark, train_texts), max_listed=n_frequent, shard_tokens=shard_tokens
    )

    results = collect_sorted_rows(
        score_texts(
            documents(spark, SCORING_TEXTS, [*range(len(SCORING_TEXTS) - 1), None]),
            model,
        )
    )

    counts = reference.seen + Counter({"END": len(train_texts)})
    for text, row in zip(SCORING_TEXTS, results, strict=True):
        token_counts = [counts[token] for token in [*tokenize_words(text), "END"]]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(unigram_score),
        )
        assert row.score == pytest.approx(
            reference.score(text), abs=0.01 + 0.003 * len(token_counts)
        )


def generate_vocabulary_texts(vocab_size):
    """Return training texts with ``vocab_size`` distinct words, and test texts (one reversed)."""
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 50))
        for start in range(0, vocab_size, 50)
    ]
    return texts, [*texts[::40], " ".join(reversed(texts[-1].split()))]


def test_trie_model_retains_all_ngrams_for_large_vocabulary(spark):
    train_texts, test_texts = generate_vocabulary_texts(80_000)
    reference = ReferenceNgramModel(train_texts)

    results = collect_sorted_rows(
        score_texts(
            documents(spark, test_texts), fit_trie_model(documents(spark, train_texts))
        )
    )

    assert [row.score for row in results] == pytest.approx(
        list(map(reference.score, test_texts)), abs=0.16
    )


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, sample_dir):
    scores_df = spark.createDataFrame(lm_scoring_query(spark, sample_dir).toArrow())
    assert_rows(
        scores_df.drop("score"), run_corpus_sql(sample_dir, ADD_ONE_UNIGRAM_SCORES)
    )
    held_out_pdf = scores_df.filter("held_out").toPandas()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9
