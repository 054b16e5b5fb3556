"""Campaign recommendations for converting users, using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from adweave.feeds import CONVERSIONS, EVENT_TIME, IMPRESSIONS
from adweave.models.training import TRAINING_CUTOFF
from adweave.operators.overlap import compute_weighted_overlap
from adweave.operators.skew import lookup_join
from adweave.plans.audiences import aggregate_activity
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_selected_feeds

# Candidates per page of an affinity list. Each user is joined only to the pages they need.
_PAGE_LEADS = 8


def recommend_campaigns(
    impressions: DataFrame, conversions: DataFrame, top_k: int = 5
) -> DataFrame:
    """Rank, for each converting user, the top campaigns that only other users have converted on.

    A candidate's score is the maximum, over the user's campaigns, of that campaign's share of the
    user's events (``attention``) times its affinity to the candidate. Candidates with no affinity
    get negative scores and rank last, ordered by popularity.

    Because the score is a maximum, only the first ``top_k`` entries of each affinity list, plus
    one per campaign the user converted on, can appear in the result. The ranking is thus exact
    without scoring every campaign for every user.
    """
    user_window = Window.partitionBy("user_id")
    event_count = col("impressions") + col("converted").cast("int")
    history = materialize(
        aggregate_activity(
            impressions, conversions, "user_id", "ad_campaign_id"
        ).select(
            "user_id",
            "ad_campaign_id",
            "converted",
            (event_count / F.sum(event_count).over(user_window)).alias("attention"),
            count_if("converted")
            .over(user_window)
            .cast("int")
            .alias("campaigns_converted"),
        )
    )
    converted_campaigns = history.filter("converted")
    # The popularity fallback is keyed by a null campaign id, so add that seed for every user.
    fallback_seeds = converted_campaigns.select(
        "user_id", "campaigns_converted", lit(1.0).alias("attention")
    )
    seeds = history.filter(col("campaigns_converted") > 0).unionByName(
        fallback_seeds.distinct(), allowMissingColumns=True
    )
    candidate_limit = top_k + col("campaigns_converted")
    page_offset = explode(sequence(lit(0), candidate_limit - 1, lit(_PAGE_LEADS)))
    required_pages = seeds.withColumn("skipped", page_offset)
    page_candidates = F.slice("leads", 1, candidate_limit - col("skipped"))
    candidates = (
        lookup_join(
            required_pages,
            _build_affinity_pages(history),
            ["ad_campaign_id", "skipped"],
            "inner",
        )
        .select("user_id", "attention", inline(page_candidates))
        .select(
            "user_id",
            "ad_campaign_id",
            (-col("cost") * col("attention")).alias("score"),
        )
    )
    rank_window = user_window.orderBy(desc("score"), "ad_campaign_id")
    return (
        candidates.groupBy("user_id", "ad_campaign_id")
        .agg(F.max("score").alias("score"))
        .join(converted_campaigns, ["user_id", "ad_campaign_id"], "left_anti")
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .filter(col("suggestion_rank") <= top_k)
        .select("user_id", "suggestion_rank", "ad_campaign_id", "score")
    )


def campaign_recommendations_query(
    spark: SparkSession, data_dir: str, split: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five more campaigns to each converting user, based on events before ``split``."""
    feeds = read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    return recommend_campaigns(*[df.filter(col(EVENT_TIME) < split) for df in feeds])


def _build_affinity_pages(history: DataFrame) -> DataFrame:
    """For each campaign, list the campaigns its audience converted on, by descending affinity.

    The affinity of a to b is b's share of the conversions of a's users, each user weighted by
    their ``attention`` to a. It is stored negated, as ``cost``, so an ascending sort puts the
    highest affinity first. Each row holds one page of candidates (``leads``) at offset ``skipped``.
    """
    interactions = history.select(
        col("user_id").alias("user"),
        col("ad_campaign_id").alias("item"),
        col("attention").alias("left"),
        col("converted").cast("int").alias("right"),
    )
    audience_total = F.sum("weight").over(Window.partitionBy("left_item"))
    affinity = compute_weighted_overlap(interactions).withColumn(
        "cost", -col("weight") / audience_total
    )
    popularity = (
        history.filter("converted")
        .groupBy(col("ad_campaign_id").alias("right_item"))
        .agg((1 / count("*")).alias("cost"))
    )
    candidate = struct("cost", col("right_item").alias("ad_campaign_id"))
    rank_window = Window.partitionBy("left_item").orderBy("cost", "right_item")
    page_offset = col("place") - col("place") % _PAGE_LEADS
    return (
        affinity.unionByName(popularity, allowMissingColumns=True)
        .withColumn("place", row_number().over(rank_window) - 1)
        .groupBy(col("left_item").alias("ad_campaign_id"), page_offset.alias("skipped"))
        .agg(sort_array(collect_list(candidate)).alias("leads"))
    )
