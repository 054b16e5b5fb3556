"""Audience segmentation: k-means on user activity, conversions, price level and night-time usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hour,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from adweave.feeds import BIDS, CONVERSIONS, EVENT_TIME
from adweave.functions.numbers import HIGH_SPEND_FROM, finite_or_null
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_selected_feeds

_NIGHT_ENDS_AT_HOUR = 6


def aggregate_user_behaviour(bids: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate behavioural features for each user with bids.

    Returns bid and typed conversion counts, and the shares of high-priced and night-time bids.
    """

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    bid_stats = (
        filter_not_null(bids, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("bids"),
            share_where(finite_or_null("bid_price") >= HIGH_SPEND_FROM).alias(
                "high_share"
            ),
            share_where(hour(EVENT_TIME) < _NIGHT_ENDS_AT_HOUR).alias("night_share"),
        )
    )
    conversion_counts = filter_typed_conversions(conversions).groupBy("user_id").count()
    return bid_stats.join(conversion_counts, "user_id", "left").select(
        "user_id",
        "bids",
        zeroifnull("count").alias("conversions"),
        "high_share",
        "night_share",
    )


def assign_user_segments(behaviour: DataFrame, n_segments: int = 6) -> DataFrame:
    """Add a zero-based ``segment`` for each user to the output of ``aggregate_user_behaviour``.

    Counts are log-transformed, and all four features are scaled to unit variance.
    """
    users = materialize(behaviour)
    features = [
        log1p("bids"),
        log1p("conversions"),
        col("high_share"),
        col("night_share"),
    ]
    stddevs = users.agg(*map(stddev_pop, features)).first()
    if not any(stddevs):
        # KMeans fails with fewer than two distinct points.
        return users.withColumn("segment", lit(0))

    scaled = [feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs)]
    features_df = users.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=n_segments, maxIter=50, tol=0.01, seed=0, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def user_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users into six audience segments."""
    return assign_user_segments(
        aggregate_user_behaviour(
            *read_selected_feeds(spark, data_dir, BIDS, CONVERSIONS)
        )
    )
