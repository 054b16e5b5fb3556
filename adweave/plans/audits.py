"""Audits of how the main job's joins and lateness thresholds affect the feeds.

None of them computes the full join, so they stay cheap even when duplicate request ids would
cause a join explosion.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from adweave.feeds import (
    BIDS,
    CONVERSIONS,
    EVENT_TIME,
    FEEDS,
    IMPRESSIONS,
    LANDED_AT,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.functions.times import TICK
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.operators.matching import DEFAULT_RULE, aggregate_by_request
from adweave.operators.ordered import with_running_totals, with_running_totals_by_time
from adweave.operators.skew import HotKeys, lookup_join
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_feeds, read_selected_feeds

_HOUR = timedelta(hours=1)
_MICROS_PER_SECOND = 1_000_000

# Approximate limit on the rows per request that an impression is compared with pairwise.
_MAX_COMPARED_ROWS = 1_000

_COMPARED_FIELDS = ("user_id", "ad_campaign_id")
_OTHER_FEEDS = (BIDS.name, CONVERSIONS.name)
_LAG_LIMITS = {
    "within_2_minutes": timedelta(minutes=2),
    "within_1_hour": timedelta(hours=1),
    "within_1_day": timedelta(days=1),
}


def join_fanout_audit(feeds: Feeds) -> DataFrame:
    """Count request ids and their joined rows, grouped by the request's row count in each feed.

    A conversion or bid matches every impression at or after its event time minus ``grace``, so an
    impression's match count is a running count over its request's timeline.
    """
    count_columns = {
        IMPRESSIONS: "impression_rows",
        CONVERSIONS: "conversion_rows",
        BIDS: "bid_rows",
    }

    def to_timeline_events(df: DataFrame, feed: Feed) -> DataFrame:
        offset = timedelta(0) if feed is IMPRESSIONS else DEFAULT_RULE.grace
        return filter_not_null(df, REQUEST_ID).select(
            REQUEST_ID,
            (col(EVENT_TIME) - lit(offset)).alias("moment"),
            lit(feed is IMPRESSIONS).alias("is_shown"),
            lit(feed.name).alias("feed"),
        )

    def feed_row_count(feed: Feed) -> Column:
        return when(col("feed") == feed.name, col("copies")).otherwise(0)

    events = (
        feeds._replace(conversions=filter_typed_conversions(feeds.conversions))
        .map(to_timeline_events)
        .union()
    )
    match_count_specs = {
        feed.name: (F.sum, when(isnotnull("moment"), feed_row_count(feed)))
        for feed in (CONVERSIONS, BIDS)
    }
    fanout = greatest("conversions", lit(1)) * greatest("bids", lit(1))
    return (
        with_running_totals_by_time(
            events,
            HotKeys.find(events, [REQUEST_ID]),
            ["moment", "is_shown"],
            match_count_specs,
        )
        .groupBy(REQUEST_ID)
        .agg(
            *[
                F.sum(feed_row_count(feed)).alias(name)
                for feed, name in count_columns.items()
            ],
            F.sum(feed_row_count(IMPRESSIONS) * fanout).alias("joined_rows"),
        )
        .groupBy(*count_columns.values())
        .agg(count("*").alias("requests"), F.sum("joined_rows").alias("joined_rows"))
    )


def join_fanout_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate and missing request ids multiply or drop rows in the two joins."""
    return join_fanout_audit(read_feeds(spark, data_dir))


def conversion_match_audit(conversions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count each campaign's conversions by outcome: matched, or the first failed check."""
    latest_impressions = aggregate_by_request(
        impressions, F.max(EVENT_TIME).alias("shown_at")
    )
    outcome = (
        when(isnull("conversion_type"), "no_type")
        .when(isnull(REQUEST_ID), "no_request_id")
        .when(isnull(EVENT_TIME), "no_time")
        .when(isnull("shown_at"), "no_impression")
        .when(DEFAULT_RULE.holds(col("shown_at"), col(EVENT_TIME)), "matched")
        .otherwise("too_late")
    )
    campaign_total = F.sum("conversions").over(Window.partitionBy("ad_campaign_id"))
    return (
        lookup_join(conversions, latest_impressions, [REQUEST_ID])
        .groupBy("ad_campaign_id", outcome.alias("outcome"))
        .agg(count("*").alias("conversions"))
        .withColumn("share", col("conversions") / campaign_total)
    )


def conversion_match_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many conversions are attributed to an impression and why the rest are excluded."""
    return conversion_match_audit(
        *read_selected_feeds(spark, data_dir, CONVERSIONS, IMPRESSIONS)
    )


def cross_feed_mismatch(feeds: Feeds) -> DataFrame:
    """Per website, compute mismatch rates between impressions and their bids and conversions.

    An impression is compared once with each combination of user and campaign in its request. Only
    hot request ids fall back to counting by field value, which shuffles far more data.
    """

    def select_compared_fields(df: DataFrame, feed: Feed) -> DataFrame:
        source_col = (
            col("website") if feed is IMPRESSIONS else lit(feed.name).alias("feed")
        )
        return filter_not_null(df, REQUEST_ID).select(
            REQUEST_ID, *_COMPARED_FIELDS, source_col
        )

    impressions, conversions, bids = feeds.map(select_compared_fields)
    partners = bids.unionByName(conversions)
    hot_keys = HotKeys.find(partners, [REQUEST_ID], _MAX_COMPARED_ROWS)
    if hot_keys.hashes is None:
        pair_counts = _count_pairs_by_combination(impressions, partners)
    else:
        regular_dfs, hot_dfs = zip(
            hot_keys.split(impressions), hot_keys.split(partners)
        )
        pair_counts = _count_pairs_by_combination(*regular_dfs).unionByName(
            _count_pairs_by_value(*hot_dfs)
        )

    def build_mismatch_stats(other_feed: str, field: str) -> Column:
        count_columns = (
            other_feed,
            f"{other_feed}_known_{field}",
            f"{other_feed}_same_{field}",
        )
        total_pairs, comparable_pairs, matching_pairs = [
            zeroifnull(F.sum(name)) for name in count_columns
        ]
        mismatched_pairs = comparable_pairs - matching_pairs
        return struct(
            lit(other_feed).alias("other_feed"),
            lit(field).alias("field"),
            total_pairs.alias("pairs"),
            (total_pairs - comparable_pairs).alias("unknown_pairs"),
            mismatched_pairs.alias("different_pairs"),
            try_divide(mismatched_pairs, comparable_pairs).alias("mismatch_rate"),
        )

    comparisons = [
        build_mismatch_stats(other_feed, field)
        for other_feed in _OTHER_FEEDS
        for field in _COMPARED_FIELDS
    ]
    return (
        pair_counts.groupBy("website")
        .agg(array(*comparisons).alias("comparisons"))
        .select("website", inline("comparisons"))
        .filter(col("pairs") > 0)
    )


def _count_pairs_by_combination(
    impressions: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return partial pair counts by website and feed: total, and non-null and equal per field."""
    partner_cols = [col(field).alias(f"their_{field}") for field in _COMPARED_FIELDS]
    agg_exprs = [
        count_if(col("feed") == other_feed).alias(other_feed)
        for other_feed in _OTHER_FEEDS
    ]
    combinations = partners.groupBy(REQUEST_ID, *partner_cols).agg(*agg_exprs)
    count_exprs = {other_feed: col(other_feed) for other_feed in _OTHER_FEEDS}
    for other_feed, field in product(_OTHER_FEEDS, _COMPARED_FIELDS):
        is_equal = col(field) == col(f"their_{field}")
        count_exprs[f"{other_feed}_known_{field}"] = when(
            isnotnull(is_equal), col(other_feed)
        )
        count_exprs[f"{other_feed}_same_{field}"] = when(is_equal, col(other_feed))
    joined = lookup_join(impressions, combinations, [REQUEST_ID], "inner")
    return joined.select(
        "website", *[expr.alias(name) for name, expr in count_exprs.items()]
    )


def _count_pairs_by_value(impressions: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the same pairs as ``_count_pairs_by_combination``, without join fan-out.

    Each row is exploded into one entry for its request and one per non-null compared field, so a
    single join retrieves all counts.
    """
    join_keys = [REQUEST_ID, "field", "value"]
    field_values = {
        REQUEST_ID: lit(""),
        **{field: col(field) for field in _COMPARED_FIELDS},
    }
    entries = [
        struct(lit(f).alias("field"), v.alias("value")) for f, v in field_values.items()
    ]

    def explode_fields(df: DataFrame) -> DataFrame:
        not_null_flags = [
            isnotnull(field).alias(f"has_{field}") for field in _COMPARED_FIELDS
        ]
        return filter_not_null(
            df.select("*", *not_null_flags, inline(array(*entries))), "value"
        )

    agg_exprs = []
    count_exprs = {}
    is_request_entry = col("field") == REQUEST_ID
    for other_feed in _OTHER_FEEDS:
        is_from_feed = col("feed") == other_feed
        agg_exprs.append(count_if(is_from_feed).alias(other_feed))
        count_exprs[other_feed] = when(is_request_entry, col(other_feed))
        for field in _COMPARED_FIELDS:
            known_count_name = f"{other_feed}_known_{field}"
            has_value = col(f"has_{field}")
            agg_exprs.append(count_if(is_from_feed & has_value).alias(known_count_name))
            count_exprs[known_count_name] = when(
                is_request_entry & has_value, col(known_count_name)
            )
            count_exprs[f"{other_feed}_same_{field}"] = when(
                col("field") == field, col(other_feed)
            )
    joined = lookup_join(
        explode_fields(impressions),
        explode_fields(partners).groupBy(join_keys).agg(*agg_exprs),
        join_keys,
        "inner",
    )
    return joined.select(
        "website", *[expr.alias(name) for name, expr in count_exprs.items()]
    )


def cross_feed_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often bids and conversions differ from their impression in user or campaign."""
    return cross_feed_mismatch(read_feeds(spark, data_dir))


def conversion_lag_profile(conversions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Profile the lag from a request's first impression to its conversions, per campaign and type.

    The median and the 90th percentile are exact. They come from a running count over distinct
    lags, bucketed by second so that no single task sorts a large campaign.
    """
    group_keys = ["ad_campaign_id", "conversion_type"]
    first_impressions = aggregate_by_request(
        filter_not_null(impressions, EVENT_TIME), F.min(EVENT_TIME).alias("shown_at")
    )
    lag_micros = col("lag")
    row_count = col("count")
    lag_counts = materialize(
        lookup_join(
            filter_not_null(filter_typed_conversions(conversions), EVENT_TIME),
            first_impressions,
            [REQUEST_ID],
            "inner",
        )
        .groupBy(
            *group_keys,
            (unix_micros(EVENT_TIME) - unix_micros("shown_at")).alias("lag"),
        )
        .count()
    )
    totals = lag_counts.groupBy(*group_keys).agg(F.sum(row_count).alias("conversions"))
    lag_seconds = lag_micros / _MICROS_PER_SECOND
    cumulative_counts = with_running_totals(
        lag_counts,
        floor(lag_seconds),
        group_keys,
        ["lag"],
        {"up_to_here": (F.sum, row_count)},
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_here") * 100 >= col("conversions") * percent, lag_seconds)
        )

    within_limit_counts = [
        F.sum(when(lag_micros <= limit // TICK, row_count).otherwise(0)).alias(name)
        for name, limit in _LAG_LIMITS.items()
    ]
    return (
        lookup_join(cumulative_counts, totals, group_keys, "inner")
        .groupBy(*group_keys, "conversions")
        .agg(
            *within_limit_counts,
            percentile(50).alias("median_lag"),
            percentile(90).alias("p90_lag"),
        )
    )


def conversion_lag_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion lag and the conversions a grace period over 2 minutes would attribute."""
    return conversion_lag_profile(
        *read_selected_feeds(spark, data_dir, CONVERSIONS, IMPRESSIONS)
    )


def lookback_loss(
    impressions: DataFrame,
    bids: DataFrame,
    lookback_hours: Sequence[int] = (1, 6, 24, 72),
) -> DataFrame:
    """For each lookback window, count the impressions that would lose all their matching bids.

    Such impressions drop out of every windowed result. Only an impression's latest matching bid
    matters, and it is computed as a running maximum over the request's timeline.
    """
    event_time = col(EVENT_TIME)
    timeline_time = col("moment")
    impression_events = impressions.select(REQUEST_ID, event_time.alias("moment"))
    bid_events = bids.select(
        REQUEST_ID, (event_time - lit(DEFAULT_RULE.grace)).alias("moment"), event_time
    )
    events = filter_not_null(
        impression_events.unionByName(bid_events, allowMissingColumns=True),
        REQUEST_ID,
        "moment",
    )
    events_with_latest_bid = with_running_totals_by_time(
        events.withColumn("is_shown", event_time.isNull()),
        HotKeys.find(events, [REQUEST_ID]),
        ["moment", "is_shown"],
        {"newest_bid": (F.max, event_time)},
    )

    def build_loss_stats(hours: int) -> Column:
        outside_lookback = col("newest_bid") < timeline_time - lit(hours * _HOUR)
        return struct(
            lit(hours).alias("lookback_hours"),
            zeroifnull(F.sum("copies")).alias("matched_impressions"),
            zeroifnull(F.sum(when(outside_lookback, col("copies")))).alias(
                "lost_impressions"
            ),
        )

    return (
        filter_not_null(events_with_latest_bid.filter("is_shown"), "newest_bid")
        .agg(array(*map(build_loss_stats, lookback_hours)).alias("losses"))
        .select(inline("losses"))
        .withColumn("lost_share", try_divide("lost_impressions", "matched_impressions"))
    )


def lookback_loss_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches lost per lookback window, to weigh against streaming state size."""
    return lookback_loss(*read_selected_feeds(spark, data_dir, IMPRESSIONS, BIDS))


def late_arrival_audit(feeds: Feeds) -> DataFrame:
    """Per feed and landing date, measure how far rows lag the max event time of prior deliveries.

    The max event time is computed per delivery and materialized, so the planner knows the result's
    size and, as long as it is small, broadcasts it instead of shuffling the feeds.
    """
    arrivals = _union_arrivals(feeds)
    deliveries = arrivals.groupBy("feed", LANDED_AT).agg(
        F.max(EVENT_TIME).alias("newest")
    )
    prior_max_event_times = with_running_totals(
        deliveries,
        date_trunc("hour", LANDED_AT),
        ["feed"],
        [LANDED_AT],
        {"newest": (F.max, col("newest"))},
        include_current=False,
    )
    lag_micros = greatest(unix_micros("newest") - unix_micros(EVENT_TIME), lit(0))
    return (
        arrivals.join(materialize(prior_max_event_times), ["feed", LANDED_AT], "left")
        .groupBy("feed", to_date(LANDED_AT).alias("landing_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(EVENT_TIME)).alias("untimed_rows"),
            count_if(col(EVENT_TIME) < col("newest") - col("lateness")).alias(
                "late_rows"
            ),
            (F.max(lag_micros) / _MICROS_PER_SECOND).alias("max_behind_seconds"),
        )
    )


def late_arrival_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far out of order each feed is and how many rows exceed its lateness threshold."""
    return late_arrival_audit(read_feeds(spark, data_dir))


def feed_freshness(feeds: Feeds) -> DataFrame:
    """Compute each feed's watermark at the end of every hour and identify the slowest feed.

    The feeds are aggregated to one row per hour before any sorting.
    """
    watermark_columns = {feed.name: f"{feed.name}_mark" for feed in FEEDS}
    watermark = col(EVENT_TIME) - col("lateness")
    hourly = (
        _union_arrivals(feeds)
        .groupBy(date_trunc("hour", LANDED_AT).alias("hour"))
        .agg(
            *[
                F.max(when(col("feed") == f, watermark)).alias(name)
                for f, name in watermark_columns.items()
            ]
        )
    )
    running_window = Window.orderBy("hour")
    fill_until = coalesce(lead("hour").over(running_window) - lit(_HOUR), col("hour"))
    forward_filled = hourly.select(
        sequence("hour", fill_until, lit(_HOUR)).alias("hours"),
        *[
            F.max(name).over(running_window).alias(name)
            for name in watermark_columns.values()
        ],
    ).select(explode("hours").alias("hour_start"), *watermark_columns.values())

    # Structs compare field by field, and null fields sort first.
    feed_watermarks = [
        struct(
            col(name).alias("mark"), lit(rank).alias("rank"), lit(feed).alias("feed")
        )
        for rank, (feed, name) in enumerate(watermark_columns.items())
    ]
    slowest = least(*feed_watermarks)
    return forward_filled.withColumns(
        {"complete_until": slowest["mark"], "slowest_feed": slowest["feed"]}
    )


def feed_freshness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each hour, the event time up to which the joined results can be finalized."""
    return feed_freshness(read_feeds(spark, data_dir))


def _union_arrivals(feeds: Feeds) -> DataFrame:
    def select_arrivals(df: DataFrame, feed: Feed) -> DataFrame:
        feed_metadata = {"feed": lit(feed.name), "lateness": lit(feed.lateness)}
        return df.select(LANDED_AT, EVENT_TIME).withColumns(feed_metadata)

    return feeds.map(select_arrivals).union()
