"""Approximate aggregations using fixed-size, mergeable sketches built before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    unix_date,
    when,
)

from adweave.feeds import BIDS, EVENT_TIME, IMPRESSIONS, REQUEST_ID
from adweave.functions.numbers import finite_or_null
from adweave.functions.text import sketch_key
from adweave.operators.cleaning import filter_not_null
from adweave.sources.tables import read_feed

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_BID_KEYS = ("user_id", REQUEST_ID, "ad_campaign_id", "application")


def approx_rolling_reach(impressions: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct users per campaign, with about 2% error.

    The longer windows merge the daily sketches, so impressions are scanned once. Theta sketches
    are used because their estimate depends only on the set of users, whereas Spark's HyperLogLog
    estimates also depend on input order.
    """
    user_sketch = theta_sketch_agg(sketch_key("user_id"))
    campaign_window = Window.partitionBy("ad_campaign_id").orderBy(
        unix_date("event_date")
    )
    sketches = {
        "reach_1d": col("users"),
        "reach_7d": theta_union_agg("users").over(campaign_window.rangeBetween(-6, 0)),
        "reach_to_date": theta_union_agg("users").over(campaign_window),
    }
    return (
        filter_not_null(impressions, "user_id", "ad_campaign_id", EVENT_TIME)
        .groupBy("ad_campaign_id", to_date(EVENT_TIME).alias("event_date"))
        .agg(count("*").alias("impressions"), user_sketch.alias("users"))
        .withColumns(
            {name: theta_sketch_estimate(sketch) for name, sketch in sketches.items()}
        )
        .drop("users")
    )


def approx_rolling_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's reach per day, over the last seven days, and to date."""
    return approx_rolling_reach(read_feed(spark, data_dir, IMPRESSIONS))


def approx_bid_price_quantiles(bids: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily price quantiles per campaign, with relative rank error <= ``rank_error``."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_not_null(
            bids.withColumn("price", finite_or_null("bid_price")), "price", EVENT_TIME
        )
        .groupBy("ad_campaign_id", to_date(EVENT_TIME).alias("event_date"))
        .agg(count("*").alias("priced_bids"), quantiles.alias("quantiles"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_bid_price_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles to check the fixed spend thresholds against market prices."""
    return approx_bid_price_quantiles(read_feed(spark, data_dir, BIDS))


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least ``support``.

    The first pass selects up to ``2 / support`` candidates per column, with no false negatives.
    The second computes exact counts for those candidates only, so the long tail is never shuffled.
    """
    candidates = rows.freqItems(list(columns), support / 2).first()
    key_structs = [
        struct(
            lit(column).alias("column_name"),
            when(col(column).isin(values), col(column)).alias("key_value"),
        )
        for column, values in zip(columns, candidates)
    ]
    # Non-candidates are grouped under null, so each column's counts sum to the total row count.
    return (
        rows.select(inline(array(*key_structs)))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") / col("total_rows") >= support)
        )
    )


def approx_heavy_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot user, request, campaign and app keys in bids, e.g. from placeholders or bursts."""
    return find_heavy_hitters(read_feed(spark, data_dir, BIDS), _BID_KEYS)
