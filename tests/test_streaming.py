"""Tests for streams over multiple input batches, restarting from the checkpoint for each batch."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adweave.feeds import BIDS
from adweave.session import scoped_settings
from adweave.sinks.tables import Table
from adweave.sources.tables import read_feeds
from adweave.streaming import monitors, outputs, replays
from adweave.streaming.ingest import start_ingest
from adweave.streaming.runs import StreamOptions, StreamRun
from tests.build import (
    TICK,
    serialize_rows,
    at,
    bid,
    conversion,
    impression,
    write_feeds,
)
from tests.compare import assert_rows


class IncrementalStreamRunner:
    """Append the output of ``build_query(run, streams)`` to a table, one input batch per run."""

    def __init__(self, spark, base_dir, build_query):
        self._spark = spark
        self._folder = base_dir
        self._build = build_query

    def send(self, final=False, **feed_rows):
        """Process one batch of feed rows and return all output written so far."""
        streams = read_feeds(
            self._spark, write_feeds(self._folder, **feed_rows), streaming=True
        )
        table = Table(self._spark, f"{self._folder}/out")
        self.run = StreamRun(
            self._spark, f"{self._folder}/state", StreamOptions(final=final)
        )
        with self.run:
            self.run.append_to("rows", self._build(self.run, streams), table)
            self.run.wait()
        return table.read()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that appends feed rows and reruns a replay query on the same output."""
    return lambda query, **feed_rows: query(
        spark, write_feeds(tmp_path, **feed_rows), f"{tmp_path}/out"
    )


@pytest.fixture
def crash_after_next_append(monkeypatch):
    """Return a function that injects a failure between the next write and its checkpoint commit."""
    original_append = Table.append

    def append_and_crash(*args):
        monkeypatch.undo()
        original_append(*args)
        raise OSError("power cut")

    return lambda: monkeypatch.setattr(Table, "append", append_and_crash)


def test_window_is_emitted_once_on_close(spark, tmp_path):
    def build_pacing_query(run, feeds):
        windows_df = monitors.campaign_pacing(
            run, feeds.bids, span=timedelta(minutes=10)
        )
        return windows_df.select("window_start", "bids")

    runner = IncrementalStreamRunner(spark, tmp_path, build_pacing_query)
    assert_rows(runner.send(bids=[bid(time=at(5)), bid(time=at(25))]), [(at(0), 1)])

    windows_df = runner.send(
        bids=[bid(time=at(9)), bid(time=at(15)), bid(time=at(26))], final=True
    )

    assert_rows(windows_df, [(at(0), 1), (at(10), 1), (at(20), 2)])
    assert runner.run.dropped_rows() == {"rows": 1}


def test_dropped_row_count_includes_batches_evicted_from_recent_progress(
    spark, tmp_path
):
    data_dir = write_feeds(tmp_path, bids=[bid(time=at(300))])
    options = StreamOptions(trigger=timedelta(0))
    with (
        scoped_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}),
        StreamRun(spark, f"{data_dir}/state", options) as run,
    ):
        windows_df = monitors.campaign_pacing(
            run,
            read_feeds(spark, data_dir, streaming=True).bids,
            span=timedelta(minutes=10),
        )
        run.append_to("rows", windows_df, Table(spark, f"{data_dir}/out"))
        for i, minute in enumerate((0, 301, 302)):
            run.catch_up()
            # The stream is running, so each file must appear atomically.
            staging_dir = Path(
                write_feeds(tmp_path / f"staged-{i}", bids=[bid(time=at(minute))])
            )
            (file,) = (staging_dir / f"{BIDS.table}.parquet").iterdir()
            file.rename(tmp_path / f"{BIDS.table}.parquet/later-{i}.parquet")
        run.catch_up()
        recent_progress = run.queries["rows"].recentProgress

    assert not any(
        batch.stateOperators[0].numRowsDroppedByWatermark for batch in recent_progress
    )
    assert run.dropped_rows() == {"rows": 1}


def test_user_session_continues_after_crash(spark, tmp_path, crash_after_next_append):
    runner = IncrementalStreamRunner(
        spark,
        tmp_path,
        lambda run, feeds: monitors.user_sessions(run, feeds.impressions),
    )
    crash_after_next_append()
    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.send(impressions=[impression(time=at(0))])

    new_impressions = [
        impression(time=at(30), website="b.example"),
        impression(time=at(60) + TICK),
    ]
    assert_rows(
        runner.send(impressions=new_impressions, final=True),
        [("u1", at(0), at(30), 2, 2, 1), ("u1", at(60) + TICK, at(60) + TICK, 1, 1, 1)],
    )


def test_unserved_bid_is_emitted_only_after_join_window_expires(spark, tmp_path):
    def build_unserved_query(run, feeds):
        return monitors.unserved_bids(run, feeds.bids, feeds.impressions).select(
            "bid_req_id"
        )

    runner = IncrementalStreamRunner(spark, tmp_path, build_unserved_query)
    bids = [bid("long ago", at(-60)), bid("served", at(0)), bid("missed", at(0))]
    assert_rows(
        runner.send(bids=bids, impressions=[impression("other", at(20))]),
        [("long ago",)],
    )

    impressions = [impression("served", at(10)), impression("missed", at(10) + TICK)]
    assert_rows(
        runner.send(impressions=impressions, final=True), [("long ago",), ("missed",)]
    )


def test_stream_join_evicts_expired_state(spark, tmp_path):
    def build_join_query(run, feeds):
        joined_df = outputs.join_streams(
            run, feeds, read_feeds(spark, str(tmp_path)), timedelta(1)
        )
        return joined_df.select("bid_req_id")

    daily_requests = [(f"day {day}", at(days=day)) for day in range(10)]
    runner = IncrementalStreamRunner(spark, tmp_path, build_join_query)
    settings = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    with scoped_settings(spark, settings):
        result_df = runner.send(
            impressions=[impression(*request) for request in daily_requests],
            conversions=[conversion(*request) for request in daily_requests],
            bids=[bid(*request) for request in daily_requests],
        )

    assert result_df.count() == len(daily_requests)
    # The conversion join retains one impression and two conversions in state. The bid join lags
    # it by one lookback interval, so it retains one extra day on each side.
    bid_state, conversion_state = runner.run.queries["rows"].lastProgress.stateOperators
    assert (conversion_state.numRowsTotal, bid_state.numRowsTotal) == (3, 5)


def test_checkpoint_rejects_lookback_change(spark, tmp_path):
    run = StreamRun(spark, str(tmp_path))
    outputs.get_or_create_match_rule(run, timedelta(days=1))
    assert outputs.get_or_create_match_rule(run, None).lookback == timedelta(days=1)
    with pytest.raises(ValueError, match="look-back"):
        outputs.get_or_create_match_rule(run, timedelta(hours=1))


def test_finalized_streams_cannot_be_reopened(spark, tmp_path):
    runner = IncrementalStreamRunner(
        spark, tmp_path, lambda run, feeds: monitors.campaign_pacing(run, feeds.bids)
    )
    runner.send(bids=[bid()], final=True)
    with pytest.raises(ValueError, match="have ended"):
        runner.send(bids=[bid(time=at(days=1))])


def test_open_replay_joins_rows_from_next_run(replay):
    query = replays.stream_funnel_query
    with pytest.raises(ValueError, match="need a look-back"):
        replay(partial(query, final=False), bids=[bid()], impressions=[impression()])
    assert replay(partial(query, final=False, lookback=timedelta(days=1))).isEmpty()

    funnel_df = replay(query, conversions=[conversion(time=at(2))])

    assert_rows(funnel_df, [(at(0), at(10), "u1", ["c1"], ["install"])])


def test_stream_join_without_lookback_matches_bid_of_any_age(replay):
    query = replays.stream_user_profile_query
    replay(partial(query, final=False), bids=[bid(), bid("other", at(days=8))])
    profiles_df = replay(query, impressions=[impression(time=at(days=9))])
    assert_rows(profiles_df.select("user_age"), [(30,)])


def test_late_bid_updates_spend_window(replay):
    query = replays.stream_avg_spent_query
    replay(query, bids=[bid(bid_price=0.2), bid(time=at(days=9), bid_price=0.4)])

    spend_df = replay(query, bids=[bid(bid_price=1.9), bid(bid_price=None)])

    tiers_df = spend_df.select("avg_spent", "avg_spent_threshold")
    assert_rows(tiers_df, [(0.8, "high"), (0.4, "moderate")])


def test_imputed_price_persists_across_restart(replay):
    query = replays.stream_impute_bid_price_query
    replay(query, bids=[bid(bid_price=0.125), bid(bid_price=None)])

    imputed_df = replay(query, bids=[bid(bid_price=9.0), bid(bid_price=float("nan"))])

    expected = [(0.125, False), (9.0, False), (0.13, True), (0.13, True)]
    assert_rows(imputed_df.select("bid_price", "was_missing"), expected)


def test_null_counts_accumulate_across_batches(replay):
    query = replays.stream_null_report_query
    replay(query, conversions=[conversion(user_id=None), conversion()])

    report_df = replay(
        query, conversions=[conversion(user_id=None), conversion(user_id="")]
    )

    assert_rows(report_df, [("conversions", at().date(), "user_id", 2, 4)])


def test_deduplicates_conversions_regardless_of_lateness(
    replay, crash_after_next_append
):
    query = replays.stream_dedup_conversions_query
    originals = [
        conversion("timed"),
        conversion("untimed", None),
        conversion("new", at(days=90)),
    ]
    crash_after_next_append()
    with pytest.raises(StreamingQueryException, match="power cut"):
        replay(query, conversions=originals * 2)

    deduplicated_df = replay(query, conversions=[*originals, conversion("other")])

    assert_rows(
        deduplicated_df.select("bid_req_id"), zip(["timed", "untimed", "new", "other"])
    )


def test_file_is_ingested_once_across_crashes_and_resends(
    spark, tmp_path, crash_after_next_append
):
    records_table = Table(spark, f"{tmp_path}/records")
    ledger_table = Table(spark, f"{tmp_path}/ledger")
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def ingest(modified_at, **files):
        for name, text in files.items():
            (landing_dir / name).write_text(text)
            os.utime(landing_dir / name, (modified_at.timestamp(),) * 2)
        with StreamRun(spark, f"{tmp_path}/state") as run:
            start_ingest(run, str(landing_dir), BIDS, records_table, ledger_table)
            run.wait()

    original = serialize_rows(BIDS, [bid("r1"), bid("r2")])
    crash_after_next_append()
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest(at(), a=original)
    # A copied file can retain an old modification time.
    ingest(at(days=-30), b=original, c=serialize_rows(BIDS, [bid("r3")]), d="no,header")

    assert_rows(records_table.read().select("bid_req_id"), zip(["r1", "r2", "r3"]))
    assert_rows(
        ledger_table.read().select("file_name", "status", "records"),
        [
            ("a", "loaded", 2),
            ("b", "resent", 0),
            ("c", "loaded", 1),
            ("d", "rejected", 0),
        ],
    )
