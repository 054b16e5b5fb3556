"""Tests for incremental table updates."""

import pytest

from adweave.plans import upkeep
from adweave.sinks.tables import Table
from adweave.sources.tables import read_feeds
from tests.build import at, bid, conversion, impression, write_feeds
from tests.compare import assert_rows, rows

QUERIES = [
    upkeep.daily_runs_latest_query,
    upkeep.incremental_campaign_windows_query,
    upkeep.user_profile_upsert_query,
    upkeep.bid_archive_partitions_query,
]


@pytest.mark.parametrize("query", QUERIES)
def test_incremental_run_processes_new_rows_once_regardless_of_cutoff(
    spark, tmp_path, query
):
    def make_served_bid_rows(request_id, time):
        return [impression(request_id, time)], [], [bid(request_id, time)]

    def run_query(out_dir, cutoff_date):
        cutoff = (
            (cutoff_date,) if query is upkeep.daily_runs_latest_query else cutoff_date
        )
        return query(spark, str(tmp_path), out_dir, cutoff).drop("versions")

    write_feeds(tmp_path, *make_served_bid_rows("first", at()))
    write_feeds(tmp_path, *make_served_bid_rows("second", at(days=2)))
    run_query(f"{tmp_path}/out", at(days=1).date())
    write_feeds(tmp_path, *make_served_bid_rows("third", at(1, days=2)))

    assert_rows(
        run_query(f"{tmp_path}/out", at(days=2).date()),
        rows(run_query(None, at().date())),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_reprocessing_batches_is_idempotent(spark, awkward_dir, tmp_path, query):
    first_run_rows = rows(query(spark, awkward_dir, str(tmp_path)))
    files_before = sorted(tmp_path.rglob("*"))

    assert_rows(query(spark, awkward_dir, str(tmp_path)), first_run_rows)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_late_conversion_rewrites_only_its_bid_date_partition(spark, tmp_path):
    request_times = {"touched": at(0), "same day": at(60), "other day": at(days=1)}
    impressions, bids = (
        [make_row(*item) for item in request_times.items()]
        for make_row in (impression, bid)
    )
    table = Table(spark, f"{tmp_path}/windows", partition_by="window_date")
    all_feeds = read_feeds(spark, write_feeds(tmp_path / "all", impressions, [], bids))
    upkeep.refresh_campaign_windows(table, all_feeds, all_feeds, "first")

    all_feeds, new_feeds = (
        read_feeds(
            spark, write_feeds(tmp_path / name, conversions=[conversion("touched")])
        )
        for name in ("all", "new")
    )
    upkeep.refresh_campaign_windows(table, all_feeds, new_feeds, "second")

    counts_df = table.read().select("window_start", "conversions")
    assert_rows(counts_df, [(at(0), 1), (at(60), 0), (at(days=1), 0)])
    assert_rows(table.read("second").select("window_date").distinct(), [(at().date(),)])


@pytest.mark.parametrize("fold_at", [1, 2])
def test_late_bid_fills_null_profile_fields_without_overwriting(
    spark, tmp_path, fold_at
):
    profiles_table = Table(spark, f"{tmp_path}/profiles")
    batches = {
        "newer": bid(time=at(5), user_age=31),
        "older": bid(user_age=30, user_gender="x"),
    }
    for write_id, row in batches.items():
        feeds = read_feeds(spark, write_feeds(tmp_path / write_id, bids=[row]))
        upkeep.merge_profiles(profiles_table, feeds.bids, write_id, fold_at)

    assert_rows(
        upkeep.current_profiles(profiles_table),
        [("u1", 31, "x", None, None, at(0), at(5), 2)],
    )
    assert profiles_table.read().count() == fold_at
