"""Tests for stream-stream join replays, either finalized on the first run or left open."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from adweave.session import scoped_settings
from adweave.sinks.tables import Table
from adweave.streaming.replays import (
    stream_attribution_bounded_query,
    stream_unserved_bids_query,
)
from tests.build import TICK, at, bid, conversion, impression, write_feeds
from tests.compare import assert_rows, rows

# Each case is a query, the feed whose unmatched rows it emits, and a row factory for that feed.
parametrize_stream_joins = pytest.mark.parametrize(
    ("query", "feed", "row"),
    [
        (stream_unserved_bids_query, "bids", bid),
        (stream_attribution_bounded_query, "impressions", impression),
    ],
)


@pytest.fixture
def replay(spark, tmp_path):
    """Yield a function that appends feed rows and reruns a replay query, writing to ``out``."""

    def run_replay(query, final=True, out="out", **feed_rows):
        return query(
            spark, write_feeds(tmp_path, **feed_rows), f"{tmp_path}/{out}", final
        )

    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_replay


@parametrize_stream_joins
def test_replay_finalized_on_first_run_is_stateless(replay, tmp_path, query, feed, row):
    assert_rows(replay(query, **{feed: [row()]}).select("bid_req_id"), [("r1",)])
    assert list(tmp_path.glob("out/*_checkpoints/*/commits/0"))
    assert not list(tmp_path.glob("out/*_checkpoints/*/state"))


@parametrize_stream_joins
def test_rows_after_final_run_are_dropped_as_late(replay, caplog, query, feed, row):
    replay(query, **{feed: [row("first")]})

    result_df = replay(query, **{feed: [row("late", at(days=1))]})

    assert_rows(result_df.select("bid_req_id"), [("first",)])
    assert "dropped 1 rows that came too late" in caplog.text
    with pytest.raises(ValueError, match="have ended"):
        replay(query, final=False)


@parametrize_stream_joins
@pytest.mark.parametrize("has_written", [False, True])
def test_crash_recovery_writes_exactly_once(
    replay, monkeypatch, has_written, query, feed, row
):
    original_append = Table.append

    def failing_append(table, df, write_id=None):
        if has_written or write_id is None:
            original_append(table, df, write_id)
        if write_id is not None:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append", failing_append)
        replay(query, **{feed: [row("first")]})

    new_ids = [] if has_written else ["added"]
    result_df = replay(query, **{feed: map(row, new_ids)})
    assert_rows(result_df.select("bid_req_id"), zip(["first", *new_ids]))


def test_stateful_and_stateless_unserved_bids_match_on_edge_cases(replay):
    query = stream_unserved_bids_query
    impression_times = {
        "too early": at(-2) - TICK,
        "earliest": at(-2),
        "latest": at(10),
        "too late": at(10) + TICK,
        "untimed": None,
        None: at(),
        "": at(),
    }
    impressions = [
        impression(request_id, time) for request_id, time in impression_times.items()
    ]
    bids = [
        *map(bid, impression_times),
        bid("no time", None),
        bid("no price", bid_price=float("inf")),
    ]
    replay(query, final=False, out="open", bids=bids * 2, impressions=impressions * 2)

    stateless_df = replay(query)

    expected = [
        ("too early", 0.5),
        ("too late", 0.5),
        ("untimed", 0.5),
        ("no price", None),
    ]
    assert_rows(stateless_df.select("bid_req_id", "bid_price"), expected * 2)
    assert_rows(replay(query, out="open"), rows(stateless_df))


def test_bid_from_open_run_matches_impression_in_final_run(replay):
    query = stream_unserved_bids_query
    assert replay(query, final=False, bids=[bid("served"), bid("missed")]).isEmpty()
    unserved_df = replay(query, impressions=[impression("served", at(10))])
    assert_rows(unserved_df.select("bid_req_id"), [("missed",)])


def test_stateful_and_stateless_attribution_match_on_edge_cases(replay):
    query = stream_attribution_bounded_query
    event_times = {
        "too old": at(days=-1) - TICK,
        "oldest": at(days=-1),
        "newest": at(2),
        "too new": at(2) + TICK,
        "untimed": None,
    }
    conversions = [
        conversion(time=time, conversion_type=name)
        for name, time in event_times.items()
    ]
    bids = [
        bid(time=time, device_type=name, user_id="u2")
        for name, time in event_times.items()
    ]
    feeds = {
        "impressions": [impression(), impression(None), impression(time=None)] * 2,
        "conversions": [
            *conversions,
            conversion(None),
            conversion(conversion_type=None),
        ],
        "bids": [*bids, bid(None, device_type="no id")],
    }
    replay(query, final=False, out="open", **feeds)

    stateless_df = replay(query)

    boundaries = ("oldest", "newest")
    matched = [
        ("r1", "u1", conversion_type, device)
        for conversion_type in boundaries
        for device in boundaries
    ]
    expected = [*matched, (None, "u1", None, None), ("r1", "u1", None, None)] * 2
    assert_rows(
        stateless_df.select("bid_req_id", "user_id", "conversion_type", "device_type"),
        expected,
    )
    assert_rows(replay(query, out="open"), rows(stateless_df))


def test_finalized_attribution_accepts_null_timestamps_and_rejects_lookback_change(
    replay,
):
    query = stream_attribution_bounded_query
    assert replay(query).isEmpty()

    result_df = replay(query, impressions=[impression("untimed", None)])

    assert_rows(result_df.select("bid_req_id"), [("untimed",)])
    with pytest.raises(ValueError, match="look-back"):
        replay(partial(query, lookback=timedelta(hours=1)))
