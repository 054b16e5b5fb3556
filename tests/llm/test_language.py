"""Tests for language identification against a NumPy reference and held-out documents."""

import re

import numpy as np
import pyarrow as pa
import pytest

from adweave.llm.corpus import read_table
from adweave.llm.language import (
    NgramEncoder,
    fit_prototypes,
    identify_languages,
    language_id_query,
)
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    documents,
    generate_text,
)

SYLLABLES = {
    "aa": "ta ne ri so ku mal",
    "bb": "sch ung keit ö pf ei",
    "cc": "да не ко ст ра ли",
}


@pytest.fixture(scope="module")
def prototypes(spark):
    texts = [
        generate_text(n, 400, syllables)
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    langs = [*SYLLABLES, "aa's twin", None, "no letters"]
    return fit_prototypes(
        documents(spark, [*texts, texts[0], "qqq", "123"], langs=langs)
    )


def compute_reference_profile(encoder, text):
    n = encoder.gram_letters
    words = re.findall(r"[^\W\d_]+", text.lower())
    letters = "\0" * (n - 1) + "".join(word + "\0" for word in words)
    vectors = 1 - 2 * encoder.letter_signs(np.array(list(map(ord, letters)))).astype(
        int
    )
    ngram_vectors = [
        np.prod([np.roll(vectors[end - shift], shift) for shift in range(n)], axis=0)
        for end in range(n - 1, len(letters))
    ]
    return sum(ngram_vectors, np.zeros(encoder.dimensions))


@pytest.mark.parametrize(
    "encoder", [NgramEncoder(128, 2), NgramEncoder(), NgramEncoder(64, 5)]
)
def test_ngram_profiles_match_reference(encoder):
    texts = ["", "a", "Ab, ba!  Öl 12 書", "?", generate_text(0, 900)]
    profiles, _ = encoder.bundle(pa.array(texts), np.arange(len(texts)))
    assert (
        profiles == [compute_reference_profile(encoder, text) for text in texts]
    ).all()


def test_identifies_languages_and_picks_first_on_tie(spark, prototypes):
    texts = [
        generate_text(9, n_words, syllables)
        for n_words in (6, 900)
        for syllables in SYLLABLES.values()
    ]
    docs_df = documents(spark, [*texts, "λόγος " * 99])
    *known, unknown = collect_sorted_rows(identify_languages(docs_df, prototypes))

    assert prototypes.languages == ["aa", "aa's twin", "bb", "cc"]
    assert [row.lang_pred for row in known] == [*SYLLABLES] * 2
    assert min(row.fit for row in known) > 0.6 and unknown.fit < 0.1


def test_prediction_uses_full_text(spark, prototypes):
    text = (
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 2_000, SYLLABLES["bb"]) * 100
    )
    assert (
        identify_languages(documents(spark, [text]), prototypes).first().lang_pred
        == "bb"
    )


def test_returns_predictions_for_edge_case_and_duplicate_rows(spark, prototypes):
    docs_df = documents(spark, EDGE_CASE_TEXTS, ids=[0, 1, 2, 3, 4, 5, 6, 7, 7, None])
    results = collect_sorted_rows(
        identify_languages(docs_df, prototypes, keep=["doc_id", "score", "kept"])
    )

    assert [row.doc_id for row in results if row.lang_pred == "und"] == [0, 1, 2, 5]
    assert all(0 <= row.score <= 1 and row.kept == "clash" for row in results)
    assert results[7] == results[8] and len(results) == len(EDGE_CASE_TEXTS)


def test_language_is_undetermined_without_training_data(spark):
    untrained = fit_prototypes(documents(spark, []))
    assert identify_languages(documents(spark, ["text"]), untrained).collect() == [
        (0, "und", 0, 0)
    ]
    assert identify_languages(documents(spark, []), untrained).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = language_id_query(spark, sample_dir).filter("held_out")
    pdf = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(pdf) > 200 and (pdf.lang_pred == pdf.lang).mean() >= 0.99
