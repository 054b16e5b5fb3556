"""Stateful transformations of raw feed streams for monitoring delivery and traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    session_window,
    to_date,
    when,
)

from adweave.feeds import (
    BIDS,
    CONVERSIONS,
    EVENT_TIME,
    IMPRESSIONS,
    LANDED_AT,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.functions.numbers import finite_or_null
from adweave.functions.times import (
    WINDOW,
    to_interval_string,
    window_bounds,
    restore_timestamps,
    without_watermark,
)
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.operators.matching import MatchRule
from adweave.operators.request_grid import RequestSaltGrid
from adweave.operators.validation import null_counts
from adweave.streaming.runs import StreamRun


def daily_null_counts(feeds: Feeds) -> DataFrame:
    """Return nonzero null counts per feed, landing date and column. Use complete output mode."""

    def count_nulls_by_date(df: DataFrame, feed: Feed) -> DataFrame:
        dated_df = df.withColumn("landing_date", to_date(LANDED_AT))
        return null_counts(dated_df, feed, by=["landing_date"])

    return feeds.map(count_nulls_by_date).union()


def deduplicate_conversions(conversions: DataFrame) -> DataFrame:
    """Deduplicate typed conversions, however far apart duplicates arrive. Use update output mode.

    ``dropDuplicates`` would send all duplicates of a conversion to one task, whereas an aggregation
    combines them before the shuffle. Update mode emits the groups that a batch updates; those seen
    in only one batch are new. State holds one entry per conversion and is never evicted.
    """
    return (
        filter_typed_conversions(conversions)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*CONVERSIONS.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def unserved_bids(
    run: StreamRun,
    bids: DataFrame,
    impressions: DataFrame,
    grid: RequestSaltGrid = RequestSaltGrid(),
    wait: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Emit bids with no impression for the same request within ``wait``, once it has elapsed.

    Joining bids directly to impressions would be quadratic for hot request ids. Instead, a bid's
    match interval contains the midpoint of one sliding window of twice its length, so the bid is
    served if and only if the nearest impression on either side of that midpoint matches it.
    Batch DataFrames are treated as streams that have ended.

    Args:
        grid: The salt grid that spreads hot request ids across tasks, computed from bids only.
    """
    rule = MatchRule(lookback=wait)
    bid_time = col(BIDS.time_column)
    impression_time = col(EVENT_TIME)
    midpoint = col("period.start") + lit(rule.span)

    def assign_windows(df: DataFrame, time_col: str, feed: Feed) -> DataFrame:
        window = F.window(
            time_col, to_interval_string(2 * rule.span), to_interval_string(rule.span)
        )
        watermarked_df = run.watermarked(df, time_col, feed.lateness)
        return watermarked_df.select("*", window.alias("period")).withColumn(
            time_col, without_watermark(time_col)
        )

    valid_bids_df = filter_not_null(bids, REQUEST_ID).select(
        REQUEST_ID,
        "ad_campaign_id",
        "application",
        col(EVENT_TIME).alias(BIDS.time_column),
        finite_or_null("bid_price").alias("bid_price"),
    )
    windowed_bids_df = assign_windows(
        grid.spread(valid_bids_df, 0, BIDS.time_column), BIDS.time_column, BIDS
    )
    windowed_bids_df = windowed_bids_df.filter(
        rule.holds(midpoint, bid_time) & (midpoint > bid_time - lit(rule.grace))
    )

    valid_impressions_df = filter_not_null(impressions, REQUEST_ID).select(
        REQUEST_ID, EVENT_TIME
    )
    nearest_impressions_df = (
        assign_windows(valid_impressions_df, EVENT_TIME, IMPRESSIONS)
        .groupBy(REQUEST_ID, "period")
        .agg(
            F.max(when(impression_time < midpoint, impression_time)).alias(
                "shown_before"
            ),
            F.min(when(impression_time >= midpoint, impression_time)).alias(
                "shown_after"
            ),
        )
    )
    is_served = rule.holds(col("shown_before"), bid_time) | rule.holds(
        col("shown_after"), bid_time
    )
    return (
        windowed_bids_df.join(
            grid.copy_to_all_cells(nearest_impressions_df),
            [REQUEST_ID, "period", *grid.cells],
            "left",
        )
        .filter(~is_served.eqNullSafe(True))
        .select(*valid_bids_df.columns)
        .transform(restore_timestamps, BIDS.time_column)
    )


def campaign_pacing(
    run: StreamRun,
    bids: DataFrame,
    span: timedelta = timedelta(hours=1),
    step: timedelta = WINDOW,
) -> DataFrame:
    """Aggregate bids and prices per campaign in windows of length ``span``, sliding by ``step``."""
    prices_df = bids.select(
        EVENT_TIME, "ad_campaign_id", finite_or_null("bid_price").alias("price")
    )
    aggregations = {
        "bids": count("*"),
        "priced_bids": count("price"),
        "bid_total": F.sum("price"),
        "avg_price": avg("price"),
    }
    return (
        run.watermarked(prices_df, EVENT_TIME, BIDS.lateness)
        .groupBy(
            F.window(EVENT_TIME, to_interval_string(span), to_interval_string(step)),
            "ad_campaign_id",
        )
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .select(*window_bounds(), "ad_campaign_id", *aggregations)
        .transform(restore_timestamps, "window_start", "window_end")
    )


def user_sessions(
    run: StreamRun, impressions: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's impressions that are at most ``gap`` apart, emitting closed sessions.

    State for an open session holds its counts and sets of websites and campaigns, not its rows.
    """
    user_impressions_df = filter_not_null(impressions, "user_id").select(
        "user_id", EVENT_TIME, "website", "ad_campaign_id"
    )
    return (
        run.watermarked(user_impressions_df, EVENT_TIME, IMPRESSIONS.lateness)
        .groupBy("user_id", session_window(EVENT_TIME, to_interval_string(gap)))
        .agg(
            F.min(EVENT_TIME).alias("session_start"),
            F.max(EVENT_TIME).alias("session_end"),
            count("*").alias("impressions"),
            array_size(collect_set("website")).cast("bigint").alias("websites"),
            array_size(collect_set("ad_campaign_id")).cast("bigint").alias("campaigns"),
        )
        .drop("session_window")
        .transform(restore_timestamps, "session_start", "session_end")
    )
