"""Tests for erasing user data from stored tables."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from adweave.feeds import FEEDS
from adweave.operators.request_grid import RequestSaltGrid
from adweave.plans.stewardship import (
    erase_users,
    find_minors,
    overwrite_all_tables,
    user_erasure_query,
)
from adweave.plans.stewardship_sql import USER_ERASURE
from adweave.session import scoped_settings
from adweave.sinks.result_tables import compute_control_totals, result_tables
from adweave.sinks.tables import Table
from adweave.sources.tables import read_feeds
from tests.build import LARGE_INPUT_SETTINGS, at, bid, impression, write_feeds
from tests.compare import assert_matches_sql, assert_rows


def test_interrupted_erasure_resumes_and_purges_user_from_all_files(
    spark, tmp_path, monkeypatch
):
    impressions = [impression(user_id="adult"), impression(user_id="child")]
    bids = [bid(user_id="child", user_age=17)]
    feeds = read_feeds(spark, write_feeds(tmp_path, impressions, bids=bids))
    tables = result_tables(spark, f"{tmp_path}/out")
    tables |= {
        feed.table: Table(spark, f"{tmp_path}/out/{feed.table}") for feed in FEEDS
    }
    overwrite_all_tables(tables, feeds, lit(0.5), "build")

    def erase_and_list_files():
        assert erase_users(tables, find_minors(feeds.bids), lit(0.5), "request-1") == []
        return sorted(tmp_path.glob("out/**/*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(tables["user_profile"], "replace", None)
        erase_and_list_files()
    files = erase_and_list_files()

    assert erase_and_list_files() == files
    assert not [
        file
        for file in files
        if "child" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    assert_rows(
        tables["user_profile"].read().select("user_id", "user_age"), [("adult", None)]
    )


def test_erasure_evaluates_user_ids_once(spark, tmp_path):
    impressions = [
        impression(user_id="kept"),
        impression(user_id="erased"),
        impression(user_id=None),
    ]
    feeds = read_feeds(
        spark, write_feeds(tmp_path, impressions, bids=[bid(user_id="erased")])
    )
    tables = result_tables(spark, f"{tmp_path}/out")
    tables |= {
        feed.table: Table(spark, f"{tmp_path}/out/{feed.table}") for feed in FEEDS
    }
    overwrite_all_tables(tables, feeds, lit(0.5), "build")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    users_df = feeds.bids.select("user_id").mapInArrow(count_rows, "user_id string")
    erase_users(tables, users_df, lit(0.5), "request-1")

    assert rows_read.value == 1
    ages_df = tables["user_profile"].read().select("user_id", "user_age")
    assert_rows(ages_df, [("kept", None), (None, None)])


def test_control_totals_use_stored_row_counts_without_scanning(spark, tmp_path):
    impressions = [
        impression(),
        impression(None),
        impression(time=None),
        impression(website=""),
    ] * 2
    bids = [bid(), bid(user_id=None, user_age=None)]
    feeds = read_feeds(spark, write_feeds(tmp_path, impressions, bids=bids))
    tables = result_tables(spark, f"{tmp_path}/out")
    tables |= {
        feed.table: Table(spark, f"{tmp_path}/out/{feed.table}") for feed in FEEDS
    }
    overwrite_all_tables(tables, feeds, lit(0.5), "build")

    row_counts_df = compute_control_totals(tables, total_of=None)

    assert row_counts_df.inputFiles() == []
    assert_rows(
        row_counts_df, [(name, table.read().count()) for name, table in tables.items()]
    )


def test_control_totals_rescan_table_when_row_count_is_stale(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3), counted=True)

    table.append(spark.range(2))
    assert_rows(
        compute_control_totals({"numbers": table}, total_of=None), [("numbers", 5)]
    )
    table.replace(spark.range(1))
    assert_rows(
        compute_control_totals({"numbers": table}, total_of=None), [("numbers", 1)]
    )


def test_hot_keys_are_detected_once_even_if_erasure_removes_one(
    spark, tmp_path, monkeypatch
):
    impressions = [impression(request_id) for request_id in ("hot", "cooled", None)] * 2
    bids = [
        *[bid("hot", at(-n), user_id=None) for n in range(20)],
        *[bid("cooled", at(-n), user_id="child", user_age=17) for n in range(20)],
    ]
    data_dir = write_feeds(tmp_path, impressions, bids=bids)
    monkeypatch.setattr(RequestSaltGrid, "fit", Mock(wraps=RequestSaltGrid.fit))

    with scoped_settings(spark, LARGE_INPUT_SETTINGS):
        assert_matches_sql(user_erasure_query(spark, data_dir), data_dir, USER_ERASURE)

    assert RequestSaltGrid.fit.call_count == 1
