"""Test report, audit and attribution queries against small, hand-calculated boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from math import sqrt

import pytest

from adweave.catalog import QUERIES
from adweave.feeds import ANONYMOUS_USER
from tests.build import TICK, at, bid, conversion, impression, write_feeds
from tests.compare import assert_rows

SUNDAY, MONDAY = at().date(), at(days=1).date()

# Maps each query name to its inputs (impressions, conversions, bids) and expected rows.
EXAMPLES = {}


def example(query_name, expected_rows, shown=(), converted=(), bids=()):
    EXAMPLES[query_name] = (shown, converted, bids), expected_rows


example(
    "campaign_daily_report",
    [(SUNDAY, "c1", 2, 1, 0.5, 1, 1, 1, 0.5)],
    shown=[impression(), impression(landed_at=at(days=1))],
    converted=[conversion(), conversion(conversion_type=None)],
    bids=[bid(time=at(2)), bid(time=at(2) + TICK)],
)
example(
    "geo_rollup",
    [
        (0, None, None, None, 2, 1, 1, 0.5),
        (1, "X", None, None, 2, 1, 1, 0.5),
        (2, "X", "Y", None, 1, 1, 1, 1.0),
        (2, "X", None, None, 1, 1, 0, 0.0),
        (3, "X", "Y", "Z", 1, 1, 1, 1.0),
        (3, "X", None, None, 1, 1, 0, 0.0),
    ],
    shown=[impression(geo_location="X-Y-Z-W"), impression("r2", geo_location="X")],
    converted=[conversion()] * 2,
)
example(
    "daypart_performance",
    [(None, 1, 12, 1, 1, 1.0, 4.0), (None, 2, 0, 3, 0, 0.0, 0.0)],
    shown=[impression(), *[impression("r2", at(hours=12))] * 3],
    converted=[conversion(time=at(2))],
)
example(
    "audience_cube",
    [
        *[(level, 110, None, None, 1, 1, 1, 0.5) for level in range(4)],
        *[(level, None, None, None, 1, 1, 0, 1.5) for level in range(4)],
        *[(level, None, None, None, 2, 1, 1, 1.0) for level in range(4, 8)],
    ],
    shown=[impression()],
    bids=[bid(user_age=119), bid("r2", user_age=120, bid_price=1.5)],
)
example(
    "interest_performance",
    [("c1", "thé", 2, 1, 2.0), ("c1", "jazz", 1, 0, 0.0)],
    converted=[conversion(time=at(days=9))],
    bids=[
        bid(user_interests=" THÉ ,thé,"),
        bid("r2", user_interests="jazz,thé"),
        *[bid("r3")] * 2,
    ],
)
example(
    "top_creatives",
    [
        ("c1", 1, "best", 20, 20, 1.0),
        ("c1", 2, "most", 21, 0, 0.0),
        ("c1", 3, "A", 20, 0, 0.0),
    ],
    shown=[
        *[impression(ad_creative_id="too few")] * 19,
        *[impression(ad_creative_id="best")] * 20,
        *[impression("r2", ad_creative_id="most")] * 21,
        *[impression("r2", ad_creative_id=creative_id) for creative_id in "aA"] * 20,
    ],
    converted=[conversion()],
)
example(
    "win_rate_by_price",
    [(None, 2, 1, 0, 0.0, 0.0), (None, 3, 1, 1, 1.0, 0.5), (None, 20, 2, 2, 1.0, 0.75)],
    shown=[impression()],
    bids=[
        bid("r2", bid_price=0.2999),
        *[bid(bid_price=price) for price in (-0.1, 0.3, 2.0, 70.0)],
    ],
)
example(
    "campaign_traffic_spikes",
    [("c1", at(days=1), 10, 0.5, 20.0)],
    shown=[
        *[impression()] * 72,
        *[impression(time=at(days=1))] * 10,
        *[impression(time=at(days=1), ad_campaign_id="too few")] * 9,
        *[impression(time=at(days=1) - TICK, ad_campaign_id="too early")] * 10,
    ],
)
example(
    "invalid_traffic_by_website",
    [("a.example", 90, 30, 1, 1 / 3)],
    shown=[
        *[impression(user_id=user) for user in ("robot", "buyer")] * 30,
        *[impression(user_id="busy")] * 29,
        impression(time=at(10), user_id="busy"),
    ],
    converted=[
        conversion(user_id="buyer"),
        conversion(user_id="robot", conversion_type=None),
    ],
)
example(
    "reach_frequency",
    [("c1", 1, 2, 3, 1), ("c1", 3, 1, 1, 0)],
    shown=[impression(user_id=user) for user in "abccc"],
    converted=[conversion(user_id="a"), conversion(user_id="c", ad_campaign_id="c2")],
)
example(
    "cohort_retention",
    [(SUNDAY, 0, 2, 0, 1.0), (SUNDAY, 1, 1, 1, 0.5)],
    shown=[impression(), impression(user_id="u2"), impression(time=at(hours=12))],
    converted=[conversion(time=at(days=1), user_id=user) for user in ("u1", "u2")],
)
example(
    "frequency_cap_breaches",
    [("c1", SUNDAY, 4, 0, 0), ("c1", MONDAY, 2, 1, 1)],
    shown=[
        impression(time=time) for time in [at()] * 4 + [at(days=1), at(days=1) + TICK]
    ],
)
example(
    "ordered_conversion_funnel",
    [("c1", 2, 1, 1, 0)],
    shown=[impression(), impression(user_id="u2")],
    converted=[
        conversion(conversion_type="register"),
        conversion(time=at(1), conversion_type="purchase"),
        conversion(time=at(2), conversion_type="install"),
        conversion(time=at() - TICK, user_id="u2", conversion_type="register"),
    ],
)
example(
    "campaign_audience_overlap",
    [("X", "Y", 2, 3, 1, 0.25)],
    shown=[
        impression(user_id=u, ad_campaign_id=c)
        for u, c in "aX aX bX bY cY dY eZ".split()
    ],
)
example(
    "campaign_lift",
    [("c1", 2, 2, 2, 1, 0.5, 0.5 / sqrt(0.75 * 0.25))],
    shown=[
        *[impression(user_id=user) for user in "abz"],
        impression(time=at() + TICK, user_id="c"),
    ],
    converted=[
        *[conversion(user_id=user) for user in "abc"],
        conversion(time=at(-1), user_id="d"),
    ],
    bids=[bid(user_id=user) for user in [*"abcd", ANONYMOUS_USER]],
)
example(
    "identity_clusters",
    [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    shown=[impression(f"r{n}", user_id=user) for n, user in enumerate("ccd", start=1)],
    converted=[conversion("r2", user_id="a")],
    bids=[
        bid("r1", user_id="b"),
        *[bid(req_id, user_id=ANONYMOUS_USER) for req_id in ("r1", "r3")],
    ],
)
example(
    "user_location_history",
    [
        ("u1", 1, "A", at(0), at(2), 2),
        ("u1", 2, "B", at(2), at(3), 1),
        ("u1", 3, "A", at(3), None, 1),
    ],
    bids=[
        bid(time=at(int(n)), user_location=location)
        for n, location in "0A 1A 2A 2B 3A".split()
    ],
)
example(
    "spend_band_transitions",
    [
        ("low", "moderate", 1, 1, 1.0),
        ("moderate", "moderate", 1, 1, 0.5),
        ("moderate", "high", 1, 1, 0.5),
    ],
    bids=[
        bid(time=at(days=n), bid_price=price)
        for n, price in enumerate([0.39, 0.4, 0.69, 0.7])
    ],
)
example(
    "last_touch_attribution",
    [
        ("u1", "install", at(days=7), at(), "c1", "a.example"),
        ("u1", "install", at(days=7) + TICK, None, None, None),
    ],
    shown=[impression(ad_campaign_id=campaign) for campaign in (None, "c2", "c1")],
    converted=[conversion(time=at(days=7)), conversion(time=at(days=7) + TICK)],
)

TOUCHPOINT_TIMES = {
    "too old": at() - TICK,
    "week": at(),
    "now": at(days=7),
    "after": at(days=7) + TICK,
}
for model, oldest_share in {
    "linear_attribution": 1 / 2,
    "time_decay_attribution": 1 / 129,
}.items():
    example(
        model,
        [("c1", "week", 1, 2 * oldest_share), ("c1", "now", 1, 2 * (1 - oldest_share))],
        shown=[
            impression(time=time, website=website)
            for website, time in TOUCHPOINT_TIMES.items()
        ],
        converted=[conversion(time=at(days=7))] * 2,
    )

example(
    "join_fanout_audit",
    [(2, 2, 3, 1, 8), (0, 0, 1, 2, 0)],
    shown=[impression()] * 2,
    converted=[conversion()] * 2,
    bids=[
        bid(),
        bid(time=at(2)),
        bid(time=at(2) + TICK),
        bid("r2"),
        bid("r3"),
        bid(None),
    ],
)
example(
    "conversion_match_audit",
    [
        ("c1", outcome, 1, 1 / 6)
        for outcome in "no_type no_request_id no_time no_impression too_late matched".split()
    ],
    shown=[impression(), impression("r2", None)],
    converted=[
        conversion(None, conversion_type=None),
        conversion(None, None),
        conversion(time=None),
        conversion("r2"),
        conversion(time=at(2) + TICK),
        conversion(time=at(2)),
    ],
)
example(
    "cross_feed_mismatch",
    [
        ("a.example", "bids", "user_id", 6, 2, 2, 0.5),
        ("a.example", "bids", "ad_campaign_id", 6, 0, 0, 0.0),
    ],
    shown=[impression()] * 2,
    bids=[bid(user_id=user) for user in ("u1", "U1", None)],
)
example(
    "conversion_lag_profile",
    [("c1", "install", 6, 2, 4, 5, 121.0, 86_401.0)],
    shown=[impression(), impression(time=at(5))],
    converted=[
        conversion(time=at(seconds=lag))
        for lag in (-1, 120, 121, 3_600, 86_400, 86_401)
    ],
)
example(
    "lookback_loss",
    [(1, 2, 2, 1.0), (6, 2, 2, 1.0), (24, 2, 1, 0.5), (72, 2, 0, 0.0)],
    shown=[
        impression(time=at(days=1)),
        impression(time=at(days=1) + TICK),
        impression("r2"),
    ],
    bids=[bid()],
)
example(
    "late_arrival_audit",
    [("bids", SUNDAY, 4, 1, 1, 600.000001)],
    bids=[
        bid(),
        *[bid(time=time, landed_at=at(1)) for time in (at(-10), at(-10) - TICK, None)],
    ],
)
example(
    "feed_freshness",
    [
        (at(0), at(-10), at(-5), None, None, "bids"),
        (at(60), at(-10), at(-5), at(50), at(-10), "impressions"),
    ],
    shown=[impression()],
    converted=[conversion()],
    bids=[bid(time=at(60))],
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Yield a future per example, running them concurrently as small queries leave cores idle."""

    def check_example(name, feeds_dir):
        feeds, expected_rows = EXAMPLES[name]
        assert_rows(
            QUERIES[name](spark.newSession(), write_feeds(feeds_dir, *feeds)),
            expected_rows,
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_example, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    outcomes[name].result()
