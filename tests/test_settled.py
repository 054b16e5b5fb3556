"""Tests for joined result tables across stream restarts."""

from datetime import timedelta

import pytest

from adweave.sinks.result_tables import result_tables
from adweave.sources.tables import read_feeds
from adweave.streaming.outputs import start_joined_results
from adweave.streaming.runs import StreamOptions, StreamRun
from tests.build import TICK, at, bid, conversion, impression, write_feeds
from tests.compare import assert_rows


def converted(**event_times):
    return [
        [make_row(name, time, user_id=name) for name, time in event_times.items()]
        for make_row in (impression, conversion, bid)
    ]


def test_single_join_populates_all_tables_and_persists_only_open_events(
    spark, tmp_path
):
    tables = result_tables(spark, f"{tmp_path}/out")

    def process_batch(*feed_rows, final=False):
        streams = read_feeds(spark, write_feeds(tmp_path, *feed_rows), streaming=True)
        with StreamRun(spark, f"{tmp_path}/state", StreamOptions(final=final)) as run:
            start_joined_results(run, streams, tables, timedelta(hours=1))
            run.wait()
        return run

    def read_conversions_by_window():
        return (
            tables["user_performance"]
            .read()
            .select("window_start", "user_id", "conversions")
        )

    run = process_batch(
        *converted(closed=at(0), settled=at(130), waiting=at(188), newest=at(200))
    )

    assert [query.lastProgress.stateOperators for query in run.queries.values()] == [[]]
    assert_rows(read_conversions_by_window(), [(at(0), "closed", 1)])
    open_counts_df = run.saved_table("open_events").read().groupBy("bid_req_id").count()
    assert_rows(open_counts_df, [("settled", 2), ("waiting", 3), ("newest", 3)])

    event_times = {"on the limit": at(190), "late": at(190) - TICK, "untimed": None}
    impressions = [
        impression("settled", time, user_id=name) for name, time in event_times.items()
    ]
    run = process_batch(impressions, [conversion("waiting", at(190))], final=True)

    assert list(run.dropped_rows().values()) == [1]
    expected = [
        (at(0), "closed", 1),
        (at(130), "settled", 1),
        (at(130), "on the limit", 1),
        (at(180), "waiting", 2),
        (at(200), "newest", 1),
    ]
    assert_rows(read_conversions_by_window(), expected)
    expected_profile_counts = [(user, count) for _, user, count in expected] + [
        ("untimed", 1)
    ]
    assert_rows(
        tables["user_profile"].read().groupBy("user_id").count(),
        expected_profile_counts,
    )


def test_rejects_checkpoint_with_stateful_joins(spark, tmp_path):
    (tmp_path / "state/window_reports").mkdir(parents=True)
    run = StreamRun(spark, f"{tmp_path}/state", StreamOptions(final=True))
    streams = read_feeds(spark, write_feeds(tmp_path), streaming=True)
    with pytest.raises(ValueError, match="would come twice"):
        start_joined_results(run, streams, result_tables(spark, f"{tmp_path}/out"))
