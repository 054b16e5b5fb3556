"""Tests for the three-way feed join and the salting of hot request IDs."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from adweave.feeds import BIDS
from adweave.operators.cleaning import clean_feeds
from adweave.operators.matching import MatchRule, join_feeds, join_on_grid
from adweave.operators.request_grid import RequestSaltGrid
from adweave.sinks.scratch import materialize
from adweave.sinks.tables import Table
from adweave.sources.tables import read_feeds
from adweave.streaming.runs import StreamOptions, StreamRun
from tests.build import TICK, at, bid, conversion, impression, write_feeds
from tests.compare import assert_rows

ONE_HOUR_RULE = MatchRule(lookback=timedelta(hours=1))
ID_COLUMNS = ("ad_creative_id", "conversion_type", "application")


@pytest.fixture(scope="module")
def grid(spark):
    hot_keys = [("hot", [2, 4, 2]), ("flood", [1, 1, 8])]
    schema = "bid_req_id string, axis_lengths array<int>"
    return RequestSaltGrid.of(materialize(spark.createDataFrame(hot_keys, schema)))


def joined(spark, data_dir, rule=MatchRule()):
    return join_feeds(clean_feeds(read_feeds(spark, data_dir)), rule)


def generate_sparse_feeds(first_hour=0, hours=12):
    """Generate feed rows uniquely identified by ``ID_COLUMNS``, with gaps longer than an hour."""
    rng = random.Random(first_hour)

    def generate_feed(build_row, id_column):
        return [
            build_row(
                rng.choice(["hot", "hot", "flood", "cold", None]),
                at(2 * rng.randrange(hours * 30), hours=first_hour),
                **{id_column: f"{first_hour}.{n}"},
            )
            for n in range(40)
        ]

    return list(map(generate_feed, (impression, conversion, bid), ID_COLUMNS))


def match_brute_force(impressions, conversions, bids, rule):
    def find_matches(impression_row, rows, id_column):
        matches = [
            row[id_column]
            for row in rows
            if row["bid_req_id"] == impression_row["bid_req_id"] is not None
            and -rule.grace
            <= impression_row["event_timestamp"] - row["event_timestamp"]
            <= (rule.lookback or timedelta.max)
        ]
        return matches or [None]

    return [
        (impression_row["ad_creative_id"], conversion_type, application)
        for impression_row in impressions
        for conversion_type in find_matches(
            impression_row, conversions, "conversion_type"
        )
        for application in find_matches(impression_row, bids, "application")
    ]


@pytest.mark.parametrize(
    ("rule", "matching"),
    [
        (MatchRule(), ["too old", "oldest", "newest"]),
        (ONE_HOUR_RULE, ["oldest", "newest"]),
    ],
)
def test_match_window_bounds_are_inclusive(spark, tmp_path, rule, matching):
    event_times = {
        "too old": at(-60) - TICK,
        "oldest": at(-60),
        "newest": at(2),
        "too new": at(2) + TICK,
        "untimed": None,
    }
    conversions = [
        conversion(time=time, conversion_type=name)
        for name, time in event_times.items()
    ]
    data_dir = write_feeds(tmp_path, [impression()], conversions)
    assert_rows(joined(spark, data_dir, rule).select("conversion_type"), zip(matching))


def test_join_keeps_all_matches_and_takes_user_and_campaign_from_impression(
    spark, tmp_path
):
    other_ids = {"user_id": "u2", "ad_campaign_id": "c2"}
    data_dir = write_feeds(
        tmp_path, [impression()], [conversion(**other_ids)] * 2, [bid(**other_ids)] * 3
    )
    assert_rows(
        joined(spark, data_dir).select("user_id", "ad_campaign_id"), [("u1", "c1")] * 6
    )


def test_impressions_with_null_join_key_or_timestamp_stay_unmatched(spark, tmp_path):
    impressions = [impression(request=None), impression(time=None)]
    data_dir = write_feeds(
        tmp_path, impressions, [conversion(None)], [bid(None), bid()]
    )
    assert_rows(
        joined(spark, data_dir).select("conversion_type", "user_age"),
        [(None, None)] * 2,
    )


@pytest.mark.parametrize("rule", [MatchRule(), ONE_HOUR_RULE])
def test_salted_join_matches_brute_force(spark, tmp_path, grid, rule):
    feeds = generate_sparse_feeds()
    cleaned = clean_feeds(read_feeds(spark, write_feeds(tmp_path, *feeds)))
    assert_rows(
        join_on_grid(cleaned, rule, grid).select(*ID_COLUMNS),
        match_brute_force(*feeds, rule),
    )


def test_salted_streaming_join_matches_across_restart(spark, tmp_path, grid):
    table = Table(spark, f"{tmp_path}/joined")
    first = generate_sparse_feeds(hours=6)
    second = generate_sparse_feeds(first_hour=6, hours=6)
    for batch in (first, second):
        streams = read_feeds(spark, write_feeds(tmp_path, *batch), streaming=True)
        with StreamRun(
            spark, f"{tmp_path}/state", StreamOptions(final=batch is second)
        ) as run:
            joined_df = join_on_grid(
                clean_feeds(streams, lit(0.5)),
                ONE_HOUR_RULE,
                grid,
                lambda df, feed: run.watermarked(df, feed.time_column, feed.lateness),
            )
            run.append_to("join", joined_df.select(*ID_COLUMNS), table)
            run.wait()
    combined_feeds = [
        first_rows + second_rows for first_rows, second_rows in zip(first, second)
    ]
    assert_rows(table.read(), match_brute_force(*combined_feeds, ONE_HOUR_RULE))


@pytest.mark.parametrize("span", [None, timedelta(days=1)])
def test_skewed_bids_are_salted_evenly_with_minimal_replication(spark, span):
    row_id = col("id")
    bids_df = spark.range(300_000).select(
        when(row_id % 3 == 0, "flood")
        .otherwise(row_id.cast("string"))
        .alias("bid_req_id"),
        timestamp_seconds(row_id).alias(BIDS.time_column),
    )
    grid = RequestSaltGrid.fit([bids_df.limit(10), bids_df])
    assert_rows(grid.hot.select("bid_req_id"), [("flood",)])

    hot_key_df = grid.spread(bids_df, 1, BIDS.time_column, span).filter(
        col("bid_req_id") == "flood"
    )
    cell_sizes = [
        cell["count"] for cell in hot_key_df.groupBy(*grid.cells).count().collect()
    ]
    assert max(cell_sizes) < 20_000
    assert sum(cell_sizes) < 100_100


def test_all_high_fanout_keys_are_salted_regardless_of_key_count(spark):
    feed_df = spark.range(1_100 * 200).select(
        (col("id") % 1_100).cast("string").alias("bid_req_id")
    )
    grid = RequestSaltGrid.fit([feed_df] * 3)
    assert_rows(grid.hot.groupBy("axis_lengths").count(), [([4, 4, 2], 1_100)])
