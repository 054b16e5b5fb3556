"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit

from adweave.operators import metrics
from adweave.operators.cleaning import clean_bids, clean_feeds
from adweave.operators.matching import join_feeds
from adweave.plans.audits import cross_feed_mismatch
from adweave.session import (
    scale_shuffle_partitions,
    scoped_settings,
    get_shuffle_partitions,
)
from adweave.sinks.tables import Table
from adweave.sources.tables import read_feeds


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures the physical plan with auto broadcast joins disabled."""

    def explain(df):
        with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall("ReadSchema: (.*)", plan)
    ]


def test_each_feed_is_shuffled_once_for_both_joins(spark, sample_dir, plan_of):
    plan = plan_of(
        metrics.user_profile(join_feeds(clean_feeds(read_feeds(spark, sample_dir))))
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 3


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(
        metrics.campaign_ctr(join_feeds(clean_feeds(read_feeds(spark, sample_dir))))
    )
    join_cols = {"bid_req_id", "event_timestamp"}
    expected = [
        join_cols | {"user_id", "ad_campaign_id"},
        join_cols | {"conversion_type"},
        join_cols,
    ]
    assert get_scanned_columns(plan) == expected
    assert "IsNotNull(conversion_type)" in plan


def test_cross_feed_mismatch_uses_one_scan_per_feed_and_one_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(cross_feed_mismatch(read_feeds(spark, sample_dir)))
    assert len(get_scanned_columns(plan)) == 3
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4


def test_price_imputation_scans_one_column_without_join(spark, sample_dir, plan_of):
    plan = plan_of(clean_bids(read_feeds(spark, sample_dir).bids))
    assert {"bid_price"} in get_scanned_columns(plan)
    assert "Join" not in plan


def test_shuffle_partitions_scale_up_but_never_down(spark):
    session = spark.newSession()
    scale_shuffle_partitions(session, 1 << 40)
    scale_shuffle_partitions(session, 1 << 10)
    assert get_shuffle_partitions(session) == 16_384


def test_partition_column_filter_prunes_partitions(spark, tmp_path, plan_of):
    table = Table(spark, str(tmp_path), partition_by="website")
    table.append(spark.range(3).withColumn("website", concat(lit("site"), "id")))
    plan = plan_of(table.read().filter(col("website") == "site1"))
    assert re.search(r"PartitionFilters: .*= site1", plan)
