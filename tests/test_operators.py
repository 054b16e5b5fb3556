"""Tests for generic operators against brute-force results, covering large-input code paths."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from adweave.operators.chains import expected_visits
from adweave.operators.components import connected_components
from adweave.operators.ordered import (
    add_global_row_number,
    with_running_totals,
    sweep_timelines,
)
from adweave.operators.overlap import compute_weighted_overlap
from adweave.operators.skew import HotKeys, lookup_join
from adweave.session import scoped_settings
from tests.compare import assert_rows, rows


def create_skewed_df(spark, num_rows=150_000):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("distinct_times", [1, 150_000])
def test_sweep_timelines_splits_hot_key_into_small_buckets(spark, distinct_times):
    time_col = timestamp_seconds(col("id") % distinct_times).alias("time")
    events_df = create_skewed_df(spark).select("key", time_col)

    def compute_bucket_sizes(timeline_df, bucket):
        buckets = timeline_df.groupBy(
            "key", lit(bucket).cast("timestamp").alias("piece")
        )
        return buckets.agg(count("*").alias("rows"), F.sum("copies").alias("events"))

    sizes_df = sweep_timelines(
        events_df, HotKeys.find(events_df, ["key"]), "time", compute_bucket_sizes
    )
    max_bucket_rows, total_events = sizes_df.agg(F.max("rows"), F.sum("events")).first()
    assert max_bucket_rows <= 20
    assert total_events == 150_000


def test_lookup_join_splits_hot_key_across_partitions(spark):
    skewed_df = create_skewed_df(spark)
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with scoped_settings(spark, settings):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("id") <= col("last"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 25_000


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_accumulate_across_buckets(spark, include_current):
    values = random.Random(0).choices(range(-9, 10), k=40)
    keys = ["cut", "whole", None]
    data = [(key, step, value) for key in keys for step, value in enumerate(values)]
    bucket = when(~col("key").eqNullSafe("whole"), floor(col("step") / 7))

    totals_df = with_running_totals(
        spark.createDataFrame(data, "key string, step int, value int"),
        bucket,
        ["key"],
        ["step"],
        {"total": (F.sum, col("value"))},
        include_current,
    )

    expected = (
        list(accumulate(values))
        if include_current
        else [None, *accumulate(values[:-1])]
    )
    assert_rows(totals_df, [(*row, expected[row[1]]) for row in data])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = add_global_row_number(
            spark.range(1_000).repartition(5), [desc("id")], "rank"
        )
        assert_rows(ranked_df, [(1_000 - i, i) for i in range(1_000)])


def test_connected_components_labels_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(60), 60)
    star = range(100, 120)
    edges = [
        *pairwise(chain),
        *[(110, leaf) for leaf in star],
        (200, 201),
        (201, 200),
        (300, 300),
    ]

    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))

    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("vertex")))
    assert_rows(
        members_df.drop("component"), zip([sorted(chain), list(star), [200, 201]])
    )


@pytest.mark.parametrize("tile_items", [4, 100])
def test_weighted_overlap_sums_over_common_users(spark, tile_items):
    rng = random.Random(0)
    entries = [
        (f"u{user}", f"c{item}", rng.choice([0.0, 0.5, 2.0]), rng.choice([0.0, 1.0]))
        for user in range(30)
        for item in range(10)
        if user == 0 or rng.random() < 0.3
    ]
    expected = Counter()
    for left_user, left_item, left_weight, _ in entries:
        for right_user, right_item, _, right_weight in entries:
            expected[left_item, right_item] += (
                left_weight * right_weight * (left_user == right_user)
            )

    df = spark.createDataFrame(
        entries, "user string, item string, left double, right double"
    )
    assert_rows(
        compute_weighted_overlap(df, tile_items),
        [(*pair, n) for pair, n in expected.items() if n],
    )


def test_weighted_overlap_avoids_pandas_conversion(spark, capsys):
    entries = [("u1", "a", 2, 0), ("u1", "b", 0, 3), ("u2", "c", 0, 0)]
    df = spark.createDataFrame(entries, "user string, item string, left int, right int")
    overlap_df = compute_weighted_overlap(df)
    overlap_df.explain()
    assert "InPandas" not in capsys.readouterr().out
    assert_rows(overlap_df, [("a", "b", 6.0)])


@pytest.mark.parametrize(("states", "density"), [(11, 0.7), (300, 0.01)])
def test_expected_visits_matches_matrix_inverse(spark, states, density):
    rng = np.random.default_rng(0)
    weights = rng.random((states, states)) * (rng.random((states, states)) < density)
    transitions = weights / (weights.sum(axis=1, keepdims=True) + 0.1)
    entries = [
        (*map(int, idx), float(transitions[tuple(idx)]))
        for idx in np.argwhere(transitions)
    ]
    transitions_df = spark.createDataFrame(
        entries, "row bigint, column bigint, chance double"
    )

    actual = sorted(rows(expected_visits(transitions_df, states)))

    inverse = np.linalg.inv(np.eye(states) - transitions)
    assert np.allclose(
        actual, np.column_stack([range(states), inverse.diagonal(), inverse[:, 0]])
    )


def test_expected_visits_handles_sparse_chain_with_20_000_rare_states(spark):
    # State 0 moves to a rare state with total probability 0.5; every rare state returns to 0.
    rare_states_df = spark.range(1, 20_001)
    outgoing_df = rare_states_df.select(
        lit(0).alias("row"), col("id").alias("column"), lit(0.5 / 20_000)
    )
    transitions_df = outgoing_df.union(
        rare_states_df.select("id", lit(0), lit(1.0))
    ).toDF("row", "column", "chance")

    expected = [
        (0, 2.0, 2.0),
        *[(state, 1 + 1 / 20_000, 2.0) for state in range(1, 20_001)],
    ]
    assert_rows(expected_visits(transitions_df, 20_001), expected)
