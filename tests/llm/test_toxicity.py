"""Tests for the abuse grammar and learned toxicity lexicon. Insults and threats are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adweave.llm import abuse_grammar as grammar
from adweave.llm.corpus import read_table
from adweave.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    build_seed_lexicon,
    toxicity_query,
)
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    documents,
    generate_text,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE A MORON",
    "I will kill you",
    "Stupid. Pathetic.",
    'She said "hello" and you are a loser',
    "That is not true. You fool!",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I won't hurt you",
    "He said “you are an idiot” in court.",
    "The witness testified that they would kill him",
    "Take out the trash.",
    "Kill the process before it stops you",
    "Thank you. Garbage collection is done.",
]


def score_texts(texts, model=ToxicityModel()):
    return model.score(pa.array(texts))[0].to_numpy()


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


@pytest.mark.parametrize("text", TOXIC_TEXTS + NON_TOXIC_TEXTS)
def test_toxicity_depends_on_clause_context(text):
    assert (score_texts([text])[0] >= THRESHOLD) == (text in TOXIC_TEXTS)


def test_clause_state_does_not_leak_between_texts():
    texts = ["he said", "you idiot", "not", "idiot", "you", "idiot", "kill", "you"]
    assert score_texts(texts).tolist() == [score_texts([text])[0] for text in texts]


def test_composed_grammar_matches_sequential_stages():
    symbols = random.Random(0).choices(range(8), [9, 1, 1, 1, 1, 2, 2, 2], k=5_000)
    stages = [
        grammar.reported_speech_rule,
        grammar.negation_rule,
        grammar.target,
        grammar.threat_rule,
    ]
    stages.append(grammar.insult_rule)
    expected = list(symbols)
    expected_weights = np.ones(len(symbols))
    for rule, state in zip(stages, ["direct", 0, 0, 0, 0]):
        for i, symbol in enumerate(expected):
            state, expected[i], weight = rule(state, symbol)
            expected_weights[i] *= weight

    actual, weights = grammar.build_clause_grammar().run(symbols)

    assert actual.tolist() == expected and np.allclose(weights, expected_weights)


def test_fit_learns_insults_but_not_benign_words_from_near_duplicates(spark):
    clean = [generate_text(n) for n in range(600)]
    toxic = [
        f"{generate_text(n)} {['zorblax', 'grumpf'][n % 2]}" for n in range(600, 650)
    ]
    toxic += [f"{generate_text(n + 600)} blergh{n}" for n in range(100, 1_000, 25)]
    toxic += [f"{generate_text(n)} snarfle" for n in range(660, 670)]
    toxic += [
        f"zorblax lantern meadow quartz {generate_text(650)} {n}" for n in range(26)
    ]
    docs = documents(spark, [*clean, *toxic, *EDGE_CASE_TEXTS])

    model = fit_toxicity(
        docs, labels(spark, [0] * len(clean) + [1] * len(toxic) + [1, 0, None])
    )

    single_score, repeated_score = score_texts(["snarfle", "snarfle snarfle"], model)
    assert single_score < THRESHOLD <= repeated_score
    assert score_texts(["a Zorblax", "grumpf!", "blerghs"], model).min() >= THRESHOLD
    benign_texts = ["lantern meadow quartz", generate_text(999), "no grumpf", "bleriot"]
    assert score_texts(benign_texts, model).max() < THRESHOLD


@pytest.mark.parametrize("values", [[], [0] * 4, [1] * 4, [None] * 4])
def test_single_class_or_missing_labels_fall_back_to_seed_lexicon(spark, values):
    docs = documents(spark, [f"zorblax {n}" for n in range(len(values))])
    assert fit_toxicity(docs, labels(spark, values)).lexicon == build_seed_lexicon()


def test_scores_edge_case_and_long_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 1_000_000 + "I will stab you"]
    docs = documents(spark, texts, ids=[0, 1, 2, 3, 4, 5, 6, 7, 7, 8, None])
    *edge_case_rows, threat_row = collect_sorted_rows(
        score_toxicity(docs, ToxicityModel())
    )

    assert [row[1:] for row in edge_case_rows] == [(0, 0, 0)] * len(EDGE_CASE_TEXTS)
    assert threat_row.score > THRESHOLD and threat_row[2:] == (1, 1)
    assert score_toxicity(documents(spark, []), ToxicityModel()).isEmpty()


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample_dir):
    scored_df = toxicity_query(spark, large_sample_dir).filter("held_out")
    pdf = scored_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert pdf[pdf.toxic == 1].predicted.mean() >= 0.9
    assert pdf[pdf.predicted == 1].toxic.mean() >= 0.95
