"""Tests for executor-side helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm.arrays import pack_arrays, chunk_slices, factorize_keys, unpack_arrays
from adweave.llm.buckets import union_roots
from adweave.llm.corpus import bounded_sample
from adweave.llm.elias_fano import EliasFano, encode
from adweave.llm.texts import hash_words
from tests.llm.build import tokenize_words

TEXT_FRAGMENTS = [*"aAb  \t\n\x0b\r\x00\x1cÉé書\u00a0", "a" * 7, "b" * 30]

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=4))
def test_pack_arrays_round_trip(columns):
    unpacked = unpack_arrays(
        pack_arrays(*[np.array(column, np.int64) for column in columns])
    )
    assert [column.tolist() for column in unpacked] == columns


@property_test_settings
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=2))
def test_hash_words_splits_on_ascii_whitespace_without_hash_collisions(texts):
    hashes, offsets = hash_words(pa.array(texts)[1:])
    words = [word for text in texts[1:] for word in tokenize_words(text)]

    assert np.diff(offsets).tolist() == [
        len(tokenize_words(text)) for text in texts[1:]
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_chunk_slices_covers_all_items_without_splitting_any():
    slices = list(chunk_slices(np.array([4, 4, 4, 50, 1, 0]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert not list(chunk_slices(np.array([], np.int64), 10))


@property_test_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=300),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_supports_random_access_and_successor_queries(
    numbers, extra_queries
):
    values = np.array(sorted(numbers), np.int64)
    queries = np.concatenate([values, values + 1, np.array(extra_queries, np.int64)])
    encoded = EliasFano(encode(values))

    indexes, is_equal = encoded.successors(queries)

    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indexes.tolist() == np.searchsorted(values, queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2**11, 100_000))
    words = encode(values)
    assert 64 * len(words) / len(values) < 10 + 2.01
    assert (EliasFano(words).at(np.arange(len(values))) == values).all()


def test_union_roots_merges_shuffled_chain_into_one_component():
    chain = np.random.default_rng(0).permutation(1_000)
    roots = np.arange(1_001)
    union_roots(roots, chain[:500], chain[1:501])
    union_roots(roots, chain[500:-1], chain[501:])
    assert roots.tolist() == [0] * 1_000 + [1_000]


def test_bounded_sample_respects_limit_and_keeps_all_rows_of_small_input(spark):
    df = spark.range(20_000)
    assert 950 <= bounded_sample(df, "id", 1_000).count() <= 1_000
    assert bounded_sample(df, "id", 20_000).count() == 20_000


@property_test_settings
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_factorize_keys_assigns_dense_ranks_across_int64_range(values):
    keys = np.array(values, np.int64)
    distinct = sorted(set(values))
    unique_indexes, ranks = factorize_keys(keys)
    assert keys[unique_indexes].tolist() == distinct
    assert ranks.tolist() == [distinct.index(value) for value in values]


def test_elias_fano_batch_lookup_reads_each_value_at_most_once(monkeypatch):
    values = np.append(np.arange(0, 3_000, 3), 1 << 40)
    queries = np.arange(3_000)
    encoded, accessed = EliasFano(encode(values)), []
    original_low = encoded._low
    monkeypatch.setattr(
        encoded,
        "_low",
        lambda indexes: accessed.extend(indexes) or original_low(indexes),
    )

    indexes, is_equal = encoded.successors(queries)

    assert indexes.tolist() == np.searchsorted(values, queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()
    assert len(accessed) == len(set(accessed))
