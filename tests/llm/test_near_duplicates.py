"""Tests for near-duplicate text and vector detection against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adweave.llm.binary_codes import fit_quantizer, learn_rotation, l2_normalize
from adweave.llm.buckets import assign_tiles
from adweave.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from adweave.llm.simhash import (
    find_near_duplicates,
    group_by_hamming_distance,
    unary_counts,
)
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def build_hamming_adjacency(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def compute_reference_simhash(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def test_simhash_fingerprints_and_components_match_reference(spark):
    long_text = generate_text(0, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " more",
        generate_text(1, 3_000),
    ]
    expected = list(map(compute_reference_simhash, texts))
    components = label_connected_components(build_hamming_adjacency(expected, 3))

    docs_df = documents(
        spark, [*texts, texts[-1], long_text], ids=[*range(len(texts)), 13, None]
    )
    *results, duplicate_row, null_id_row = collect_sorted_rows(
        find_near_duplicates(docs_df)
    )

    assert [row.fingerprint % 2**64 for row in results] == expected
    assert [row.component_id for row in results] == components
    assert components[:3] == [0] * 3 and components[-4:] == [10, 10, 10, 13]
    assert duplicate_row == results[-1] and null_id_row[2:] == (10, False)


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(3, 5), (6, 512)])
def test_grid_join_components_match_brute_force(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    values += [
        flip_bits(value, max_distance + n % 3 - 1) for n, value in enumerate(values)
    ]
    values += [flip_bits(values[5], rng.randint(0, 5)) for _ in range(200)]
    rows = enumerate(np.array(values, np.uint64).view(np.int64).tolist())

    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    results = collect_sorted_rows(
        group_by_hamming_distance(fingerprints_df, max_distance, tile_rows)
    )

    assert [row.component_id for row in results] == label_connected_components(
        build_hamming_adjacency(values, max_distance)
    )


def test_unary_counts_give_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 1_000), np.uint64)
    counts = (
        np.unpackbits(np.stack([left, right]).view(np.uint8))
        .reshape(2, -1, 32, 2)
        .sum(3, int)
    )
    manhattan = np.abs(counts[0] - counts[1]).sum(axis=1)

    assert (
        np.bitwise_count(unary_counts(left) ^ unary_counts(right)) == manhattan
    ).all()
    assert (manhattan <= np.bitwise_count(left ^ right)).all()


def test_skewed_bucket_is_split_into_bounded_tiles(spark, tmp_path):
    members_df = spark.range(3_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("bucket"),
        col("id").alias("vertex"),
        lit(False).alias("is_visitor"),
    )
    sizes_df = (
        assign_tiles(members_df, str(tmp_path), tile_rows=100)
        .groupBy("bucket", "tile")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 260


@pytest.mark.parametrize("offset", [0.0, 1.0], ids=["all directions", "one cone"])
def test_vector_search_has_high_recall_and_no_false_positives_near_threshold(
    spark, offset
):
    rng = np.random.default_rng(0)
    centers = l2_normalize(rng.normal(size=(700, 64)) + offset)
    neighbors = l2_normalize(centers + rng.normal(scale=0.058, size=centers.shape))
    unit_vectors = np.vstack([centers, neighbors])
    adjacency = unit_vectors @ unit_vectors.T >= 0.9

    results = collect_sorted_rows(
        find_near_duplicate_vectors(vectors(spark, enumerate(unit_vectors.tolist())))
    )

    degrees = np.array([row.n_links for row in results])
    exact_degrees = adjacency.sum(axis=1) - 1
    components = label_connected_components(adjacency)
    assert 700 < exact_degrees.sum() < 1_300
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum()
    assert all(
        components[row.component_id] == components[row.vec_id] for row in results
    )


def test_counts_each_edge_once_in_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 32))
    points[:200] = points[0] + rng.normal(scale=0.1, size=(200, 32))
    points[200:230] = points[1]
    unit_vectors = l2_normalize(points)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9

    config = SearchConfig(max_sample=300, tile_rows=40)
    results = collect_sorted_rows(
        find_near_duplicate_vectors(vectors(spark, enumerate(points.tolist())), config)
    )

    assert [row.n_links for row in results] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in results] == label_connected_components(
        adjacency
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    matching_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [2.0, 2.1]),
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors),
        (12, [-1.0, -1.0]),
        (13, [1.0, 1.0, 0.0]),
    ]

    results = collect_sorted_rows(
        find_near_duplicate_vectors(vectors(spark, unmatched_rows + matching_rows))
    )

    assert results[:14] == [(n, 0, n, True) for n in range(14)]
    assert results[14:] == [(n, 3, 20, n == 20) for n, _ in matching_rows]


def test_near_duplicate_detection_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    assert find_near_duplicate_vectors(vectors(spark, [])).isEmpty()


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    unit_vectors = l2_normalize(points + 0.5)
    quantizer = fit_quantizer(unit_vectors, 8, 0.9, 0.99)

    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()
    assert (
        np.abs(
            ((unit_vectors - quantizer.centre) @ quantizer.planes > 0).mean(axis=0)
            - 0.5
        ).max()
        < 0.1
    )
