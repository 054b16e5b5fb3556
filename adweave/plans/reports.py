"""Performance reports on campaigns, creatives, locations, prices and traffic."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    isnull,
    least,
    lit,
    row_number,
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
    IMPRESSIONS,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.functions.numbers import age_decade, finite_or_null
from adweave.functions.text import parse_interest_tags, parse_location
from adweave.functions.times import TICK, WINDOW, calendar_parts, window_start
from adweave.operators.cleaning import (
    UNKNOWN_LOCATION,
    filter_not_null,
    filter_typed_conversions,
)
from adweave.operators.matching import aggregate_by_request, with_converted, with_served
from adweave.operators.skew import lookup_join
from adweave.sources.tables import read_feed, read_feeds, read_selected_feeds

_TOP_PRICE_BUCKET = 20


def campaign_daily_report(feeds: Feeds) -> DataFrame:
    """Aggregate bids, wins, spend, impressions, reach and conversions per campaign and day.

    Redelivered rows are deduplicated. Each feed is aggregated separately to avoid join fan-out.
    """

    def deduplicate_and_add_date(df: DataFrame, feed: Feed) -> DataFrame:
        deduped = filter_not_null(df, EVENT_TIME).select(*feed.columns).distinct()
        return deduped.withColumn("event_date", to_date(EVENT_TIME))

    group_keys = ["event_date", "ad_campaign_id"]
    deduped_feeds = feeds.map(deduplicate_and_add_date)
    bids = with_served(deduped_feeds.bids, feeds.impressions)
    feed_totals = [
        bids.groupBy(*group_keys).agg(
            *_win_counts(),
            F.sum(when(col("served"), finite_or_null("bid_price"))).alias("spend"),
        ),
        deduped_feeds.impressions.groupBy(*group_keys).agg(
            count("*").alias("impressions"), count_distinct("user_id").alias("reach")
        ),
        filter_typed_conversions(deduped_feeds.conversions)
        .groupBy(*group_keys)
        .agg(count("*").alias("conversions")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_totals
    )
    return (
        unioned.groupBy(*group_keys)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in unioned.drop(*group_keys).columns
            ]
        )
        .withColumn("cost_per_conversion", try_divide("spend", "conversions"))
    )


def campaign_daily_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily performance report for each campaign."""
    return campaign_daily_report(read_feeds(spark, data_dir))


def geo_rollup(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Roll up impressions, users and conversion rate from ``geo_level`` 3 (city) to 0 (total).

    Rows are pre-aggregated by location and user before the rollup expands them to four levels.
    """
    geo_columns = parse_location(coalesce("geo_location", lit(UNKNOWN_LOCATION)))
    measures = {
        "impressions": F.sum("impressions"),
        "unique_users": count_distinct("user_id"),
        "converted": F.sum("converted"),
    }
    return (
        with_converted(impressions, conversions)
        .groupBy("geo_location", "user_id")
        .agg(*_conversion_counts())
        .withColumns(geo_columns)
        .rollup(*geo_columns)
        .agg(
            (len(geo_columns) - bit_count(grouping_id())).alias("geo_level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("geo_level", *geo_columns, *measures, _conversion_rate())
    )


def geo_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, users and conversion rate by city, region and country, with subtotals."""
    return geo_rollup(*read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS))


def daypart_performance(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute conversion rate by ad format, weekday and hour, and ``lift`` over the format rate."""
    format_window = Window.partitionBy("ad_format")
    format_rate = F.sum("converted").over(format_window) / F.sum("impressions").over(
        format_window
    )
    return (
        with_converted(filter_not_null(impressions, EVENT_TIME), conversions)
        .withColumns(calendar_parts(EVENT_TIME))
        .groupBy("ad_format", "day_of_week", "hour_of_day")
        .agg(*_conversion_counts())
        .select("*", _conversion_rate())
        .withColumn("lift", try_divide("conversion_rate", format_rate))
    )


def daypart_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad format's conversion performance by weekday and hour, for ad scheduling."""
    return daypart_performance(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def audience_cube(bids: DataFrame, impressions: DataFrame) -> DataFrame:
    """Aggregate bids, users, wins and mean price over a cube of age, gender and device.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for age, 2 for gender, 1 for device.
    Rows are pre-aggregated by cell and user before the cube expands them to eight grouping sets.
    """
    dimensions = ["age_decade", "user_gender", "device_type"]
    price = finite_or_null("bid_price")
    measures = {
        "bids": F.sum("bids"),
        "unique_users": count_distinct("user_id"),
        "served_bids": F.sum("served_bids"),
        "avg_price": try_divide(F.sum("price_total"), F.sum("prices")),
    }
    return (
        with_served(bids, impressions)
        .withColumn("age_decade", age_decade("user_age"))
        .groupBy(*dimensions, "user_id")
        .agg(
            *_win_counts(),
            F.sum(price).alias("price_total"),
            count(price).alias("prices"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("rolled_up", *dimensions, *measures)
    )


def audience_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bid metrics by age, gender and device, with all subtotals."""
    return audience_cube(*read_selected_feeds(spark, data_dir, BIDS, IMPRESSIONS))


def interest_performance(bids: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count bids and converted bids per campaign and tag, with ``lift`` over the campaign rate.

    A bid is converted if its request has a typed conversion, regardless of event times.
    """
    converted_requests = aggregate_by_request(
        filter_typed_conversions(conversions), lit(True).alias("is_converted")
    )
    # Append a null tag to every bid so that the null group holds the campaign totals.
    tags = array_append(parse_interest_tags("user_interests"), lit(None).cast("string"))
    rate = col("converted") / col("bids")
    campaign_window = Window.partitionBy("ad_campaign_id")
    tag_counts = (
        lookup_join(bids, converted_requests, [REQUEST_ID])
        .groupBy("ad_campaign_id", "user_interests")
        .agg(count("*").alias("bids"), count("is_converted").alias("converted"))
        .withColumn("interest", explode(tags))
        .groupBy("ad_campaign_id", "interest")
        .agg(F.sum("bids").alias("bids"), F.sum("converted").alias("converted"))
    )
    campaign_rate = F.max(when(isnull("interest"), rate)).over(campaign_window)
    return filter_not_null(
        tag_counts.withColumn("lift", try_divide(rate, campaign_rate)), "interest"
    )


def interest_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user interest's conversion rate with the campaign average."""
    return interest_performance(
        *read_selected_feeds(spark, data_dir, BIDS, CONVERSIONS)
    )


def top_creatives(
    impressions: DataFrame,
    conversions: DataFrame,
    top_n: int = 3,
    min_impressions: int = 20,
) -> DataFrame:
    """Return each campaign's ``top_n`` creatives by conversion rate.

    Creatives with fewer than ``min_impressions`` impressions are excluded.
    """
    creative_keys = ["ad_campaign_id", "ad_creative_id"]
    rank_window = Window.partitionBy("ad_campaign_id").orderBy(
        desc("conversion_rate"), desc("impressions"), "ad_creative_id"
    )
    eligible_creatives = (
        with_converted(filter_not_null(impressions, *creative_keys), conversions)
        .groupBy(*creative_keys)
        .agg(*_conversion_counts())
        .filter(col("impressions") >= min_impressions)
        .select("*", _conversion_rate())
    )
    return (
        eligible_creatives.withColumn("creative_rank", row_number().over(rank_window))
        .filter(col("creative_rank") <= top_n)
        .select("ad_campaign_id", "creative_rank", *eligible_creatives.columns[1:])
    )


def top_creatives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three creatives by conversion rate."""
    return top_creatives(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def win_rate_by_price(bids: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute the win rate and cumulative win rate per device and price bucket of width 0.1."""
    # Cast to decimal for exact bucket boundaries: as a float, 0.3 is just under three tenths.
    price = least("bid_price", lit(_TOP_PRICE_BUCKET / 10)).cast("decimal(20, 18)")
    cumulative_window = Window.partitionBy("device_type").orderBy("price_bucket")
    return (
        with_served(bids.filter(finite_or_null("bid_price") >= 0), impressions)
        .groupBy("device_type", floor(price * 10).cast("int").alias("price_bucket"))
        .agg(*_win_counts())
        .withColumn("win_rate", col("served_bids") / col("bids"))
        .withColumn(
            "win_rate_up_to",
            F.sum("served_bids").over(cumulative_window)
            / F.sum("bids").over(cumulative_window),
        )
    )


def win_rate_by_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid landscape: win rate as a function of bid price."""
    return win_rate_by_price(*read_selected_feeds(spark, data_dir, BIDS, IMPRESSIONS))


def campaign_traffic_spikes(
    impressions: DataFrame,
    lookback: timedelta = timedelta(days=1),
    min_impressions: int = 10,
    min_ratio: int = 5,
) -> DataFrame:
    """Find windows where a campaign's impressions reach ``min_ratio`` times its trailing mean.

    The mean covers the preceding ``lookback``, with empty windows counted as 0. Windows preceded
    by less than ``lookback`` of data are skipped.
    """
    num_windows = lookback // WINDOW
    valid_impressions = filter_not_null(impressions, "ad_campaign_id", EVENT_TIME)
    data_start = valid_impressions.agg(window_start(F.min(EVENT_TIME))).scalar()
    campaign_window = Window.partitionBy("ad_campaign_id").orderBy(
        unix_micros("window_start")
    )

    def sum_impressions_before(offset: timedelta) -> Column:
        frame = campaign_window.rangeBetween(
            Window.unboundedPreceding, -(offset // TICK) - 1
        )
        return coalesce(F.sum("impressions").over(frame), lit(0))

    impression_count = col("impressions")
    return (
        valid_impressions.groupBy(
            "ad_campaign_id", window_start(EVENT_TIME).alias("window_start")
        )
        .agg(count("*").alias("impressions"))
        .withColumn(
            "in_history",
            sum_impressions_before(timedelta(0)) - sum_impressions_before(lookback),
        )
        .filter(col("window_start") >= data_start + lit(lookback))
        .filter(
            (impression_count >= min_impressions)
            & (impression_count * num_windows >= min_ratio * col("in_history"))
        )
        .withColumn("baseline", col("in_history") / num_windows)
        .withColumn("ratio", try_divide(impression_count, "baseline"))
        .drop("in_history")
    )


def campaign_traffic_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10-minute windows where a campaign's impressions far exceed its trailing 24-hour mean."""
    return campaign_traffic_spikes(read_feed(spark, data_dir, IMPRESSIONS))


def invalid_traffic_by_website(
    impressions: DataFrame, conversions: DataFrame, burst_size: int = 30
) -> DataFrame:
    """Compute each website's share of impressions in bursts from users who never convert.

    A burst is ``burst_size`` or more impressions for one user on one website in one window.
    """
    bursts = (
        filter_not_null(impressions, "user_id", EVENT_TIME)
        .groupBy("website", "user_id", window_start(EVENT_TIME))
        .count()
        .filter(col("count") >= burst_size)
    )
    converted_users = filter_typed_conversions(conversions).select("user_id").distinct()
    suspect_counts = (
        lookup_join(bursts, converted_users, ["user_id"], "left_anti")
        .groupBy("website")
        .agg(
            F.sum("count").alias("suspect_impressions"),
            count_distinct("user_id").alias("suspect_users"),
        )
    )
    totals = impressions.groupBy("website").agg(count("*").alias("impressions"))
    return (
        lookup_join(totals, suspect_counts, ["website"])
        .fillna(0)
        .withColumn("suspect_share", col("suspect_impressions") / col("impressions"))
    )


def invalid_traffic_by_website_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each website's share of suspected bot traffic."""
    return invalid_traffic_by_website(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def _conversion_counts() -> list[Column]:
    return [count("*").alias("impressions"), count_if("converted").alias("converted")]


def _conversion_rate() -> Column:
    return (col("converted") / col("impressions")).alias("conversion_rate")


def _win_counts() -> list[Column]:
    return [count("*").alias("bids"), count_if("served").alias("served_bids")]
