"""Fill missing values and give each feed a distinct time column name. Supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnotnull

from adweave.feeds import BIDS, CONVERSIONS, EVENT_TIME, IMPRESSIONS, Feeds
from adweave.functions.numbers import finite_or_null, settled

# Fill values for missing locations and browsers.
UNKNOWN_LOCATION = "Unknown"
UNKNOWN_BROWSER = "NA"


def mean_price(bids: DataFrame) -> DataFrame:
    """Return one row with the mean of the finite prices rounded to cents, or null if there are none."""
    return bids.agg(
        F.round(settled(avg(finite_or_null("bid_price"))), 2).alias("mean_price")
    )


def clean_impressions(impressions: DataFrame) -> DataFrame:
    filled = impressions.fillna({"geo_location": UNKNOWN_LOCATION})
    return filled.withColumnRenamed(EVENT_TIME, IMPRESSIONS.time_column)


def clean_conversions(conversions: DataFrame) -> DataFrame:
    """Drop click-only events, which have no ``conversion_type``, and rename the time column."""
    return filter_typed_conversions(conversions).withColumnRenamed(
        EVENT_TIME, CONVERSIONS.time_column
    )


def clean_bids(bids: DataFrame, fill_price: Column | None = None) -> DataFrame:
    """Fill missing browsers and impute missing or non-finite prices.

    ``fill_price`` defaults to the mean price of ``bids``. It is required for streaming input,
    where the mean isn't available.
    """
    if fill_price is None:
        if bids.isStreaming:
            raise ValueError("a stream of bids needs a fill_price")
        fill_price = mean_price(bids).scalar()
    return (
        bids.fillna({"browser": UNKNOWN_BROWSER})
        .withColumn("bid_price", coalesce(finite_or_null("bid_price"), fill_price))
        .withColumnRenamed(EVENT_TIME, BIDS.time_column)
    )


def clean_feeds(feeds: Feeds, fill_price: Column | None = None) -> Feeds:
    return Feeds(
        clean_impressions(feeds.impressions),
        clean_conversions(feeds.conversions),
        clean_bids(feeds.bids, fill_price),
    )


def filter_typed_conversions(conversions: DataFrame) -> DataFrame:
    """Keep conversions with a non-null ``conversion_type``."""
    return filter_not_null(conversions, "conversion_type")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df
