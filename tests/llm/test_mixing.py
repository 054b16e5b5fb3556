"""Tests for source mixing: blocks meet deadlines, so sources stay within a block of their share."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm.mixing import (
    SourceWeights,
    document_sizes,
    earliest_deadline_first,
    compute_unimax_weights,
    mix,
    count_scheduled_blocks,
    shares_to_slot_counts,
)
from tests.llm.build import EDGE_CASE_TEXTS, documents, with_conflicting_columns

WEIGHTS = SourceWeights({"hot": 0.5, None: 0.3, "unwanted": 0, "absent": 0}, others=0.2)
SOURCES = ["hot"] * 6 + [None, None, "a", "b", "unwanted"]


def create_sized_docs_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def corpus(spark):
    return create_sized_docs_df(
        spark, [(n, SOURCES[n % 11], 1 + n * n % 37) for n in range(1_100)]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=9).filter(any))
def test_every_schedule_prefix_is_within_one_block_of_target_weights(slot_counts):
    scheduled = Counter()
    for n_slots, (source, block) in enumerate(
        earliest_deadline_first(slot_counts), start=1
    ):
        assert block == scheduled[source]
        scheduled[source] += 1
        for i, count in enumerate(slot_counts):
            assert abs(scheduled[i] - Fraction(n_slots * count, sum(slot_counts))) < 1


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 5)), min_size=1, max_size=8),
    st.integers(1, 50),
)
def test_batched_stream_schedule_matches_per_source_schedule(streams, batch_size):
    slot_counts, member_counts = zip(*streams)
    expected = earliest_deadline_first(
        [count for count, size in streams for _ in range(size)]
    )
    actual, scheduled = [], [0] * len(streams)
    for start in range(0, len(expected), batch_size):
        slots = range(start, min(start + batch_size, len(expected)))
        for stream, stream_block in earliest_deadline_first(
            slot_counts, member_counts, scheduled, slots
        ):
            block, member = divmod(stream_block, member_counts[stream])
            actual.append((sum(member_counts[:stream]) + member, block))
        scheduled = count_scheduled_blocks(slot_counts, member_counts, scheduled, slots)
    assert actual == expected


def test_slot_counts_reduce_simple_ratios_and_round_up_tiny_weights():
    assert shares_to_slot_counts(
        SourceWeights({"a": 1 / 3, "b": 1 / 6}, 0.5).shares()
    ) == [2, 1, 3]
    assert shares_to_slot_counts(SourceWeights({"a": 1, "b": 1e-9}).shares()) == [
        100_000,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="weights must"):
        SourceWeights({"a": -1, "b": 2})


def test_every_mix_prefix_tracks_target_weights(corpus):
    mixed_pdf = mix(corpus, WEIGHTS, block_size=50).toPandas()
    selected_pdf = mixed_pdf[mixed_pdf.selected].sort_values("position")

    assert mixed_pdf.groupby("doc_id").length.sum().to_dict() == {
        r[0]: r[2] for r in corpus.collect()
    }
    assert not mixed_pdf[mixed_pdf.source == "unwanted"].selected.any()
    assert mixed_pdf[mixed_pdf.source.isna()].selected.all()
    assert (
        (selected_pdf.release <= selected_pdf.slot)
        & (selected_pdf.slot < selected_pdf.deadline)
    ).all()
    # Only the last block of each source may be partially filled.
    prefix_pdf = selected_pdf[
        selected_pdf.slot < selected_pdf.groupby("weight").slot.max().min()
    ]
    assert (
        prefix_pdf.position + prefix_pdf.length == prefix_pdf.length.cumsum()
    ).all() and len(prefix_pdf) > 500
    for weight in (0.5, 0.3, 0.2):
        source_cumsum = (prefix_pdf.length * (prefix_pdf.weight == weight)).cumsum()
        assert (source_cumsum - weight * prefix_pdf.length.cumsum()).abs().max() < 50


def test_larger_mix_upsamples_small_sources_regardless_of_partitioning(corpus):
    baseline_pdf, repartitioned_pdf = [
        mix(df, WEIGHTS, total=40_000)
        .filter("selected")
        .toPandas()
        .sort_values("position")
        for df in (corpus, corpus.repartition(3))
    ]
    assert (
        baseline_pdf.doc_id.tolist() == repartitioned_pdf.doc_id.tolist()
        and baseline_pdf.epoch.max() >= 2
    )
    for weight, size in baseline_pdf.groupby("weight").length.sum().items():
        assert 0 <= size - weight * 40_000 < 37


def test_unimax_weights_keep_small_sources_and_cap_large_ones(spark):
    df = create_sized_docs_df(
        spark, [(0, "a", 600), (1, "b", 300), (2, None, 70), (3, "c", 20), (4, "d", 10)]
    )
    expected = {"a": 200, "b": 200, None: 70, "c": 20, "d": 10}
    assert dict(compute_unimax_weights(df, 0.5).collect()) == expected


def test_many_equal_sources_are_downsampled_evenly_with_per_source_deadlines(spark):
    df = spark.range(100_000).selectExpr(
        "id doc_id", "string(id % 10000) source", "10 size"
    )

    selected_pdf = (
        mix(df, compute_unimax_weights(df), block_size=5).filter("selected").toPandas()
    )

    assert selected_pdf.groupby("source").length.sum().tolist() == [90] * 10_000
    assert (
        sorted(selected_pdf.slot) == list(range(180_000))
        and (selected_pdf.weight == 1 / 10_000).all()
    )
    assert (selected_pdf.release == selected_pdf.block * 10_000).all()
    assert (selected_pdf.deadline == selected_pdf.release + 10_000).all()
    assert (
        (selected_pdf.release <= selected_pdf.slot)
        & (selected_pdf.slot < selected_pdf.deadline)
    ).all()


def test_mix_includes_edge_case_and_duplicate_rows(spark):
    ids = [0, 1, 2, 3, 4, 5, 6, 7, 7, None]
    sources = [None, "", *["web"] * 8]
    df = document_sizes(documents(spark, EDGE_CASE_TEXTS, ids, sources=sources))
    null_size_df = create_sized_docs_df(spark, [(9, "web", None)]).select(*df.columns)

    mixed_pdf = (
        mix(df.union(null_size_df), SourceWeights({}, others=1))
        .toPandas()
        .sort_values("position")
    )

    assert (
        mixed_pdf.length.sum()
        == sum(len(text or "") + 1 for text in EDGE_CASE_TEXTS) + 1
    )
    assert (
        mixed_pdf.selected.all()
        and (mixed_pdf.position + mixed_pdf.length == mixed_pdf.length.cumsum()).all()
    )


def test_mix_handles_empty_input(spark):
    empty_df = create_sized_docs_df(spark, [])
    assert mix(empty_df, compute_unimax_weights(empty_df)).isEmpty()
