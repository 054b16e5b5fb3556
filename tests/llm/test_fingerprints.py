"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from adweave.llm import fingerprints
from adweave.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_shingles,
    estimate_jaccard,
    sketch,
)
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    documents,
    generate_text,
    tokenize_words,
)


def get_shingles(text):
    words = tokenize_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_sketch_metrics(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    a, b = col("a"), col("b")
    sketches_df = pairs_df.select("n", sketch("a").alias("a"), sketch("b").alias("b"))
    return collect_sorted_rows(
        sketches_df.select(
            "n",
            estimate_jaccard(a, b),
            estimate_containment(a, b),
            estimate_distinct_shingles(a),
        )
    )


def compute_exact_metrics(left, right):
    a, b = get_shingles(left), get_shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_metrics_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40),
        generate_text(0, 60),
        generate_text(0, 60).upper(),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert [row[1:] for row in compute_sketch_metrics(spark, pairs)] == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_metrics_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (
            generate_text(n, 5_000),
            generate_text(99 * n, 1_000 * n) + " " + generate_text(n, 1_000 * (6 - n)),
        )
        for n in range(1, 7)
    ]
    for pair, (_, jaccard, containment, n_distinct) in zip(
        pairs, compute_sketch_metrics(spark, pairs)
    ):
        expected = compute_exact_metrics(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.13)
        assert n_distinct == pytest.approx(expected[2], rel=0.25)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(0, 3_000).split()
    # Chunks overlap by four words so that every shingle is fully contained in one chunk.
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3_000, 100)]
    texts = [" ".join(words), None, *chunks * 2]
    sources = ["whole", "empty", *[None] * 60]
    sketches_df = documents(spark, texts, sources=sources).withColumn(
        "sketch", sketch("text")
    )

    merged = dict(fingerprints.merge_sketches_by_key(sketches_df, ["source"]).collect())

    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == fingerprints.SKETCH_SIZE
    )
    assert merged["empty"] == []


def test_sketch_to_hex_round_trip(spark):
    df = documents(spark, [None, generate_text(0)]).select(
        sketch("text").alias("sketch")
    )
    for hashes, hex_str in df.select(
        "sketch", fingerprints.sketch_to_hex(col("sketch"))
    ).collect():
        assert [
            int(hex_str[i : i + 16], 16) for i in range(0, len(hex_str), 16)
        ] == hashes


def test_merge_sketches_handles_empty_input(spark):
    sketches_df = documents(spark, []).withColumn("sketch", sketch("text"))
    assert fingerprints.merge_sketches_by_key(sketches_df, ["source"]).isEmpty()
