"""Tests comparing approximate queries with exact results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from adweave.plans import results_sql, sketches
from adweave.streaming import replays
from tests.build import bid, impression, write_feeds
from tests.compare import assert_rows, run_duckdb, rows


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_rolling_reach(spark, any_dir):
    daily_users_sql = """
        SELECT ad_campaign_id, event_timestamp::DATE, list(user_id) FROM ad_impressions
        WHERE user_id IS NOT NULL AND ad_campaign_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL"""
    users = {
        (campaign, day): ids
        for campaign, day, ids in run_duckdb(any_dir, daily_users_sql).fetchall()
    }

    estimates = rows(sketches.approx_rolling_reach_query(spark, any_dir))

    assert sorted(row[:2] for row in estimates) == sorted(users)
    for campaign, day, impression_count, *reaches in estimates:
        assert impression_count == len(users[campaign, day])
        for reach, days in zip(reaches, (1, 7, 100)):
            window_users = [
                users.get((campaign, day - timedelta(lag)), []) for lag in range(days)
            ]
            assert_close(reach, len(set().union(*window_users)))


def test_rolling_reach_at_high_cardinality(spark):
    day = floor(col("id") / 20_000)
    impressions_df = spark.range(200_000).select(
        (col("id") - day * 10_000).cast("string").alias("user_id"),
        lit("c1").alias("ad_campaign_id"),
        timestamp_seconds(day * 86_400).alias("event_timestamp"),
    )
    estimates = rows(sketches.approx_rolling_reach(impressions_df).drop("impressions"))
    for reach, exact in zip(max(estimates)[2:], (20_000, 80_000, 110_000)):
        assert_close(reach, exact)

    duplicated_df = impressions_df.union(impressions_df).repartition(3)
    assert_rows(
        sketches.approx_rolling_reach(duplicated_df).drop("impressions"), estimates
    )


def test_price_quantiles(spark, any_dir):
    prices_sql = """
        SELECT ad_campaign_id, event_timestamp::DATE, list(bid_price ORDER BY bid_price)
        FROM bid_requests WHERE isfinite(bid_price) AND event_timestamp IS NOT NULL GROUP BY ALL"""
    groups = {
        (campaign, day): prices
        for campaign, day, prices in run_duckdb(any_dir, prices_sql).fetchall()
    }

    estimates = rows(sketches.approx_bid_price_quantiles_query(spark, any_dir))

    for campaign, day, bid_count, *quantiles in estimates:
        prices = groups.pop((campaign, day))
        assert bid_count == len(prices) and quantiles == sorted(quantiles)
        for price, probability in zip(quantiles, (0.1, 0.5, 0.9, 0.99)):
            ranks = np.flatnonzero(np.equal(prices, price)) + 1
            assert abs(ranks - probability * bid_count).min() <= 0.005 * bid_count + 1
    assert not groups


def test_heavy_keys(spark, any_dir):
    expected_sql = """
        SELECT name, value, count(*) AS rows, (SELECT count(*) FROM bid_requests) AS total
        FROM (SELECT user_id, bid_req_id, ad_campaign_id, application FROM bid_requests)
        UNPIVOT (value FOR name IN (user_id, bid_req_id, ad_campaign_id, application))
        GROUP BY name, value HAVING 100 * count(*) >= (SELECT count(*) FROM bid_requests)"""
    assert_rows(
        sketches.approx_heavy_keys_query(spark, any_dir),
        run_duckdb(any_dir, expected_sql).fetchall(),
    )


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (replays.stream_campaign_ctr_query, results_sql.CAMPAIGN_CTR),
        (
            replays.stream_website_conversion_rate_query,
            results_sql.WEBSITE_CONVERSION_RATE,
        ),
    ],
    ids=["campaign_ctr", "website_conversion_rate"],
)
def test_streaming_distinct_user_count_is_exact_for_small_groups(
    spark, any_dir, query, exact
):
    assert_rows(query(spark, any_dir), run_duckdb(any_dir, exact).fetchall())


def test_streaming_distinct_user_count_is_within_tolerance_for_large_groups(
    spark, tmp_path
):
    impressions = [
        impression(f"r{n % 100}", user_id=f"u{n % 15_000}") for n in range(30_000)
    ]
    data_dir = write_feeds(
        tmp_path, impressions, bids=[bid(f"r{n}") for n in range(100)]
    )
    assert_close(
        replays.stream_campaign_ctr_query(spark, data_dir).first().impressions, 15_000
    )
