"""The main job's steps and result tables as standalone queries on the typed feed tables.

The six result queries append to their table in ``out_dir``, or in a new directory under
``spark.checkpoint.dir``, and return the rows that they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col, lit

from adweave.feeds import (
    BIDS,
    CONVERSIONS,
    IMPRESSIONS,
    LANDED_AT,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.functions.numbers import settled
from adweave.functions.text import parse_location
from adweave.functions.times import calendar_parts, format_est
from adweave.operators import metrics
from adweave.operators.cleaning import (
    clean_bids,
    clean_conversions,
    clean_feeds,
    clean_impressions,
)
from adweave.operators.match_counts import count_matches
from adweave.operators.matching import IMPRESSION_TIME, attach_conversions, join_feeds
from adweave.operators.ordered import add_global_row_number
from adweave.sinks.result_tables import spend_sort_order, result_table
from adweave.sources.tables import read_feed, read_feeds

_IMPRESSION_COLUMNS = (
    REQUEST_ID,
    "ad_creative_id",
    "user_id",
    "ad_campaign_id",
    "website",
)


def clean_bid_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bids, with missing browsers and prices imputed."""
    return clean_bids(read_feed(spark, data_dir, BIDS)).drop(LANDED_AT)


def build_standard_event_log(cleaned_feeds: Feeds) -> DataFrame:
    """Union the three cleaned feeds into one event log, adding an Eastern Standard Time column."""
    detail_columns = {
        IMPRESSIONS: "geo_location",
        CONVERSIONS: "conversion_type",
        BIDS: "browser",
    }

    def standardize_events(df: DataFrame, feed: Feed) -> DataFrame:
        return df.select(
            lit(feed.name).alias("feed"),
            REQUEST_ID,
            "user_id",
            "ad_campaign_id",
            col(detail_columns[feed]).alias("detail"),
            col(feed.time_column).alias("event_ts"),
            format_est(feed.time_column).alias("event_ts_est"),
        )

    return cleaned_feeds.map(standardize_events).union()


def standard_event_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all impressions, typed conversions and bids as a single event log."""
    return build_standard_event_log(clean_feeds(read_feeds(spark, data_dir)))


def build_impression_features(impressions: DataFrame) -> DataFrame:
    """Derive calendar, country, region and city features from cleaned impressions."""
    calendar_columns = calendar_parts(IMPRESSION_TIME)
    geo_columns = parse_location("geo_location")
    return impressions.withColumns(calendar_columns | geo_columns).select(
        REQUEST_ID,
        "ad_creative_id",
        "user_id",
        IMPRESSION_TIME,
        *calendar_columns,
        "geo_location",
        *geo_columns,
    )


def impression_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar and location features for every impression."""
    return build_impression_features(
        clean_impressions(read_feed(spark, data_dir, IMPRESSIONS))
    )


def attribution_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join impressions to their matching conversions."""
    impressions = clean_impressions(read_feed(spark, data_dir, IMPRESSIONS))
    conversions = clean_conversions(read_feed(spark, data_dir, CONVERSIONS))
    return attach_conversions(impressions, conversions).select(
        *_IMPRESSION_COLUMNS,
        IMPRESSION_TIME,
        "conversion_type",
        CONVERSIONS.time_column,
    )


def enriched_impressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich impressions with conversions and cleaned bids, as input to the result tables."""
    return _read_joined_feeds(spark, data_dir).select(
        *_IMPRESSION_COLUMNS,
        "ad_format",
        "geo_location",
        IMPRESSION_TIME,
        "conversion_type",
        "user_age",
        "user_gender",
        "user_interests",
        "user_location",
        "bid_price",
        "device_type",
        "browser",
        "application",
        BIDS.time_column,
    )


def avg_spent_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean bid price and spend band per user and 10-minute window, highest first."""
    sort_order = spend_sort_order()
    return _append_and_read(
        _compute_avg_spent(spark, data_dir), out_dir, "avg_spent", sort_order
    ).orderBy(*sort_order)


def avg_spent_ranking(spend: DataFrame) -> DataFrame:
    """Rank ``avg_spent`` rows by descending mean, breaking ties by window, then user."""
    sort_order = [
        settled("avg_spent").desc(),
        asc("window_start"),
        asc_nulls_last("user_id"),
    ]
    return add_global_row_number(
        spend.select("window_start", "user_id", "avg_spent"), sort_order, "spend_rank"
    )


def avg_spent_ranking_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (user, window) pairs globally by mean bid price."""
    return avg_spent_ranking(_compute_avg_spent(spark, data_dir))


def user_profile_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the user's location, age, gender and interests for every impression."""
    return _append_and_read(
        metrics.user_profile(_read_joined_feeds(spark, data_dir)),
        out_dir,
        "user_profile",
    )


def funnel_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each converting user's campaigns and conversion types per 10-minute window."""
    return _write_window_report(spark, data_dir, out_dir, metrics.funnel)


def campaign_ctr_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute reach, conversions and their ratio per campaign and 10-minute window."""
    return _write_window_report(spark, data_dir, out_dir, metrics.campaign_ctr)


def website_conversion_rate_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute conversions per user for each website, conversion type and 10-minute window."""
    return _write_window_report(
        spark, data_dir, out_dir, metrics.website_conversion_rate
    )


def user_performance_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count conversions per user and 10-minute window, for every user with an impression."""
    return _write_window_report(spark, data_dir, out_dir, metrics.user_performance)


def _compute_avg_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_spent(clean_bids(read_feed(spark, data_dir, BIDS)))


def _read_joined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_feeds(clean_feeds(read_feeds(spark, data_dir)))


def _write_window_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    report: metrics.WindowReport,
) -> DataFrame:
    join_fn = join_feeds if report.lists_conversions else count_matches
    return _append_and_read(
        report(join_fn(clean_feeds(read_feeds(spark, data_dir)))), out_dir, report.name
    )


def _append_and_read(
    rows: DataFrame, out_dir: str | None, name: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    table = result_table(rows.sparkSession, out_dir, name)
    return table.read(table.append(rows, order_by=order_by))
