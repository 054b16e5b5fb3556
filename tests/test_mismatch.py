"""Tests for detecting user and campaign mismatches across feeds for the same request."""

from adweave.plans.audits import cross_feed_mismatch_query
from adweave.plans.audits_sql import CROSS_FEED_MISMATCH
from tests.build import bid, conversion, impression, write_feeds
from tests.compare import assert_matches_sql


def test_non_skewed_rows_are_not_exploded_per_field_before_join(
    spark, tmp_path, capsys
):
    data_dir = write_feeds(tmp_path, [impression()], [conversion()], [bid()])
    cross_feed_mismatch_query(spark, data_dir).explain()
    _, join_subplan = capsys.readouterr().out.split("Join", 1)
    assert "Generate" not in join_subplan


def test_mixed_hot_and_regular_keys_match_reference_sql(spark, tmp_path):
    def generate_feed(build_row, hot_row_count):
        users = [f"u{n % 40}" if n % 7 else None for n in range(hot_row_count)]
        regular_rows = [
            build_row("r1"),
            build_row("r1", ad_campaign_id=None),
            build_row("r2", user_id=f"u{hot_row_count}"),
        ]
        return regular_rows + [build_row("crowded", user_id=user) for user in users]

    feeds = (
        generate_feed(impression, 50),
        generate_feed(conversion, 30),
        generate_feed(bid, 3_000),
    )
    data_dir = write_feeds(tmp_path, *feeds)
    assert_matches_sql(
        cross_feed_mismatch_query(spark, data_dir), data_dir, CROSS_FEED_MISMATCH
    )
