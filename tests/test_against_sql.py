"""Check that every query with reference SQL matches DuckDB's columns, types and rows.

Queries run on sample traffic, edge-case rows, edge-case rows with hot keys salted, and empty
tables. Queries without reference SQL must return no results on empty tables. Streaming queries
also run on timestamps from 1970 and earlier.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adweave.catalog import QUERIES
from adweave.session import scoped_settings
from tests.build import LARGE_INPUT_SETTINGS
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

QUERIES_WITH_HOT_KEY_PLANS = [
    "attribution_join",
    "enriched_impressions",
    "funnel",
    "campaign_ctr",
    "website_conversion_rate",
    "user_performance",
    "incremental_campaign_windows",
    "stream_user_profile",
    "stream_funnel",
    "stream_attribution_bounded",
    "stream_unserved_bids",
    "join_fanout_audit",
    "cross_feed_mismatch",
    "lookback_loss",
    "frequency_cap_breaches",
    "user_location_history",
    "last_touch_attribution",
    "linear_attribution",
    "time_decay_attribution",
    "user_erasure",
]

QUERIES_WITH_WATERMARKS = [
    "stream_funnel",
    "stream_attribution_bounded",
    "stream_unserved_bids",
    "stream_sliding_campaign_bids",
    "stream_user_sessions",
]

CASES = [
    *[("sample", name) for name in QUERIES_WITH_SQL],
    *[("awkward", name) for name in QUERIES_WITH_SQL],
    *[("hot", name) for name in QUERIES_WITH_HOT_KEY_PLANS],
    *[("unset", name) for name in QUERIES_WITH_WATERMARKS],
    *[("empty", name) for name in QUERIES],
]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, unset_clocks_dir, empty_dir):
    """Run the selected cases concurrently, since a small query leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "hot": awkward_dir,
        "empty": empty_dir,
    }
    data_dirs["unset"] = unset_clocks_dir

    def check_query(tables, name):
        session = spark.newSession()
        with scoped_settings(session, LARGE_INPUT_SETTINGS if tables == "hot" else {}):
            result_df = QUERIES[name](session, data_dirs[tables])
            if get_reference_sql(name):
                assert_matches_sql(
                    result_df, data_dirs[tables], get_reference_sql(name)
                )
            else:
                assert not [row for row in result_df.collect() if any(row[1:])]
        assert not session.streams.active

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {test: pool.submit(check_query, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(request, outcomes, tables, name):
    outcomes[request.node].result()
