"""Audience analytics: user identity and behavior over time."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lead,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from adweave.feeds import (
    ANONYMOUS_USER,
    BIDS,
    CONVERSIONS,
    EVENT_TIME,
    IMPRESSIONS,
    REQUEST_ID,
    Feeds,
)
from adweave.functions.times import TICK
from adweave.operators.cleaning import (
    clean_bids,
    filter_not_null,
    filter_typed_conversions,
)
from adweave.operators.components import connected_components
from adweave.operators.matching import aggregate_by_request
from adweave.operators.metrics import avg_spent
from adweave.operators.ordered import (
    RunningTotalSpecs,
    sum_covering_interval_weights,
    with_running_totals,
    sweep_timelines,
)
from adweave.operators.overlap import compute_weighted_overlap
from adweave.operators.skew import HotKeys, lookup_join
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_feed, read_feeds, read_selected_feeds

_USER_AND_CAMPAIGN = ("user_id", "ad_campaign_id")
_SIGHTING = ("user_id", EVENT_TIME, "user_location")

# Conversion types in funnel order, mapped to their output count columns.
FUNNEL_STAGES = {
    "register": "registrations",
    "install": "installs",
    "purchase": "buyers",
}


def aggregate_activity(
    impressions: DataFrame, conversions: DataFrame, *keys: str
) -> DataFrame:
    """Return the ``impressions`` count and a ``converted`` flag, grouped by non-null ``keys``.

    The feeds are unioned and aggregated once, which avoids a join and pre-aggregates hot keys.
    """
    impression_events = impressions.select(*keys, lit(True).alias("is_impression"))
    conversion_events = filter_typed_conversions(conversions).select(
        *keys, lit(False).alias("is_impression")
    )
    return (
        filter_not_null(impression_events.unionByName(conversion_events), *keys)
        .groupBy(*keys)
        .agg(
            count_if("is_impression").alias("impressions"),
            bool_or(~col("is_impression")).alias("converted"),
        )
    )


def campaign_lift(feeds: Feeds) -> DataFrame:
    """Compute each campaign's difference in conversion rate between exposed and control users.

    The population is the users the campaign bid on. Only a user's first conversion at or after the
    first bid counts. A user is exposed if they had an impression no later than that conversion, or
    at any time if they never converted. ``z_score`` is the two-proportion z-test statistic.
    """
    keys = list(_USER_AND_CAMPAIGN)
    impressions, conversions, bids = feeds.map(
        lambda df, _: filter_not_null(df, *keys, EVENT_TIME).filter(
            col("user_id") != ANONYMOUS_USER
        )
    )
    events = bids.select(*keys, col(EVENT_TIME).alias("bid_at")).unionByName(
        impressions.select(*keys, col(EVENT_TIME).alias("shown_at")),
        allowMissingColumns=True,
    )
    first_event_times = events.groupBy(keys).agg(
        *[F.min(name).alias(name) for name in ("bid_at", "shown_at")]
    )
    eligible_conversion_time = when(col(EVENT_TIME) >= col("bid_at"), col(EVENT_TIME))
    campaign_users = (
        lookup_join(
            filter_typed_conversions(conversions).select(*keys, EVENT_TIME),
            first_event_times,
            keys,
            "inner",
        )
        .unionByName(first_event_times, allowMissingColumns=True)
        .filter(isnotnull("bid_at"))
        .groupBy(*keys, "shown_at")
        .agg(F.min(eligible_conversion_time).alias("converted_at"))
    )

    has_converted = isnotnull("converted_at")
    is_exposed = (col("shown_at") <= coalesce("converted_at", "shown_at")).eqNullSafe(
        True
    )
    count_conditions = {
        "exposed_users": is_exposed,
        "exposed_converters": is_exposed & has_converted,
        "control_users": ~is_exposed,
        "control_converters": ~is_exposed & has_converted,
    }
    exposed_users, exposed_converters, control_users, control_converters = map(
        col, count_conditions
    )
    lift = try_divide(exposed_converters, exposed_users) - try_divide(
        control_converters, control_users
    )
    pooled_rate = (exposed_converters + control_converters) / (
        exposed_users + control_users
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), exposed_users) + try_divide(lit(1), control_users))
    )
    return (
        campaign_users.groupBy("ad_campaign_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns({"lift": lift, "z_score": try_divide(lift, sqrt(variance))})
    )


def campaign_lift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates of a campaign's viewers and the users it bid on but didn't reach."""
    return campaign_lift(read_feeds(spark, data_dir))


def reach_frequency(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per campaign and frequency, count users, users at or above that frequency, and converters."""
    cumulative_window = Window.partitionBy("ad_campaign_id").orderBy(desc("frequency"))
    return (
        aggregate_activity(impressions, conversions, *_USER_AND_CAMPAIGN)
        .filter(col("impressions") > 0)
        .groupBy("ad_campaign_id", col("impressions").alias("frequency"))
        .agg(
            count("*").alias("unique_users"), count_if("converted").alias("converters")
        )
        .withColumn("users_at_least", F.sum("unique_users").over(cumulative_window))
        .select(
            "ad_campaign_id",
            "frequency",
            "unique_users",
            "users_at_least",
            "converters",
        )
    )


def reach_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's reach and converters by impression frequency."""
    return reach_frequency(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def cohort_retention(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute daily active users, converters and retention per first-impression-date cohort."""
    dated_feeds = [
        df.withColumn("day", to_date(EVENT_TIME)) for df in (impressions, conversions)
    ]
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        aggregate_activity(*dated_feeds, "user_id", "day")
        .filter(col("impressions") > 0)
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_offset"))
        .agg(
            count("*").alias("active_users"), count_if("converted").alias("converters")
        )
        .withColumn("retention", col("active_users") / cohort_size)
    )


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily user retention by first impression date."""
    return cohort_retention(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def frequency_cap_breaches(
    impressions: DataFrame, cap: int = 3, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Per campaign and day, count impressions over the per-user ``cap`` in a rolling ``period``."""
    event_time = col(EVENT_TIME)
    valid_impressions = filter_not_null(impressions, *_USER_AND_CAMPAIGN, EVENT_TIME)
    cap_intervals = valid_impressions.withColumns(
        {
            "first": event_time + lit(TICK),
            "last": event_time + lit(period),
            "weight": lit(1),
        }
    )
    prior_impression_counts = sum_covering_interval_weights(
        valid_impressions.select(*_USER_AND_CAMPAIGN, event_time.alias("time")),
        cap_intervals,
        HotKeys.find(valid_impressions, _USER_AND_CAMPAIGN),
    )
    over_cap = col("weight") >= cap
    return prior_impression_counts.groupBy(
        "ad_campaign_id", to_date("time").alias("event_date")
    ).agg(
        F.sum("copies").alias("impressions"),
        F.sum(when(over_cap, col("copies")).otherwise(0)).alias("over_cap"),
        count_distinct(when(over_cap, col("user_id"))).alias("users_over_cap"),
    )


def frequency_cap_breaches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions over the frequency cap of three per user and campaign in 24 hours."""
    return frequency_cap_breaches(read_feed(spark, data_dir, IMPRESSIONS))


def ordered_conversion_funnel(
    impressions: DataFrame,
    conversions: DataFrame,
    stages: Mapping[str, str] = FUNNEL_STAGES,
) -> DataFrame:
    """Per campaign, count the users who saw it and then reached each of ``stages`` in order.

    Each stage keeps one row per user and campaign, with the time at which it was reached.
    """

    def get_first_event_times(df: DataFrame) -> DataFrame:
        grouped = filter_not_null(df, *_USER_AND_CAMPAIGN, EVENT_TIME).groupBy(
            *_USER_AND_CAMPAIGN
        )
        return materialize(grouped.agg(F.min(EVENT_TIME).alias("reached_at")))

    previous_stage = get_first_event_times(impressions)
    users_by_stage = {"viewers": previous_stage}
    for conversion_type, name in stages.items():
        stage_conversions = conversions.filter(
            col("conversion_type") == conversion_type
        )
        candidates = lookup_join(
            stage_conversions, previous_stage, _USER_AND_CAMPAIGN, "inner"
        )
        previous_stage = get_first_event_times(
            candidates.filter(col(EVENT_TIME) >= col("reached_at"))
        )
        users_by_stage[name] = previous_stage

    stage_dfs = [
        users.withColumn("stage", lit(name)) for name, users in users_by_stage.items()
    ]
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("ad_campaign_id")
        .agg(*[count_if(col("stage") == name).alias(name) for name in users_by_stage])
    )


def ordered_conversion_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users see a campaign, then register, install and purchase, in that order."""
    return ordered_conversion_funnel(
        *read_selected_feeds(spark, data_dir, IMPRESSIONS, CONVERSIONS)
    )


def campaign_audience_overlap(impressions: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard index for each pair of overlapping campaigns."""
    user_campaigns = filter_not_null(impressions, *_USER_AND_CAMPAIGN).select(
        *_USER_AND_CAMPAIGN
    )
    audiences = materialize(user_campaigns.toDF("user", "item").distinct())
    audience_sizes = audiences.groupBy("item").count()
    shared_users = col("weight").cast("bigint")
    return (
        compute_weighted_overlap(
            audiences.withColumns({"left": lit(1), "right": lit(1)})
        )
        .withColumnsRenamed({"left_item": "campaign_a", "right_item": "campaign_b"})
        .filter(col("campaign_a") < col("campaign_b"))
        .join(audience_sizes.toDF("campaign_a", "users_a"), "campaign_a")
        .join(audience_sizes.toDF("campaign_b", "users_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            "users_a",
            "users_b",
            shared_users.alias("shared_users"),
            (shared_users / (col("users_a") + col("users_b") - shared_users)).alias(
                "jaccard"
            ),
        )
    )


def campaign_audience_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience overlap between campaigns."""
    return campaign_audience_overlap(read_feed(spark, data_dir, IMPRESSIONS))


def identity_clusters(feeds: Feeds) -> DataFrame:
    """Cluster user ids linked by shared request ids, using the smallest user id as ``person_id``.

    Each request adds edges from its users to its smallest user id only, which gives the same
    connected components as linking every pair. The anonymous id is excluded.
    """
    request_users = feeds.map(lambda df, _: df.select(REQUEST_ID, "user_id")).union()
    request_users = request_users.filter(col("user_id") != ANONYMOUS_USER)
    shared_requests = aggregate_by_request(
        request_users, F.min("user_id").alias("a"), F.max("user_id").alias("largest")
    ).filter(col("a") != col("largest"))
    edges = lookup_join(request_users, shared_requests, [REQUEST_ID], "inner")
    components = connected_components(edges.select("a", col("user_id").alias("b")))
    clusters = components.groupBy("component").agg(
        F.min("vertex").alias("person_id"), count("*").alias("cluster_size")
    )
    clustered_users = lookup_join(
        components, clusters, ["component"]
    ).withColumnRenamed("vertex", "user_id")
    users = request_users.select("user_id").distinct()
    return users.join(clustered_users, "user_id", "left").select(
        "user_id",
        coalesce("person_id", "user_id").alias("person_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def identity_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user ids to person ids using requests that have multiple user ids in the feeds."""
    return identity_clusters(read_feeds(spark, data_dir))


def user_location_history(bids: DataFrame) -> DataFrame:
    """Build each user's location history as versioned validity intervals (SCD Type 2)."""
    located = filter_not_null(bids.select(*_SIGHTING), *_SIGHTING)
    return sweep_timelines(
        located,
        HotKeys.find(located, ["user_id"]),
        EVENT_TIME,
        _build_location_intervals,
    )


def _build_location_intervals(located: DataFrame, piece: Column | None) -> DataFrame:
    """Detect location interval boundaries, then pair each interval's end with its start."""

    def with_preceding_totals(df: DataFrame, specs: RunningTotalSpecs) -> DataFrame:
        order_cols = [EVENT_TIME, "is_end"]
        return with_running_totals(
            df, piece, ["user_id"], order_cols, specs, include_current=False
        )

    observations = located.groupBy("user_id", EVENT_TIME).agg(
        F.max("user_location").alias("user_location"), lit(False).alias("is_end")
    )
    end_markers = located.groupBy("user_id").agg(
        F.max(EVENT_TIME).alias(EVENT_TIME), lit(True).alias("is_end")
    )
    timeline = with_preceding_totals(
        observations.unionByName(end_markers, allowMissingColumns=True),
        {
            "previous": (F.max, struct(EVENT_TIME, "user_location")),
            "seen": (F.sum, lit(1)),
        },
    )
    location_changed = ~col("user_location").eqNullSafe(col("previous.user_location"))
    interval_start = struct(EVENT_TIME, "user_location", "seen")
    boundaries = with_preceding_totals(
        timeline.filter(location_changed).fillna({"seen": 0}),
        {"stay": (F.max, interval_start), "version": (F.sum, lit(1))},
    )
    return filter_not_null(boundaries, "stay").select(
        "user_id",
        "version",
        "stay.user_location",
        col("stay")[EVENT_TIME].alias("valid_from"),
        when(~col("is_end"), col(EVENT_TIME)).alias("valid_to"),
        (col("seen") - col("stay.seen")).alias("observations"),
    )


def user_location_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's location history for point-in-time lookups."""
    return user_location_history(read_feed(spark, data_dir, BIDS))


def spend_band_transitions(spend: DataFrame) -> DataFrame:
    """Count transitions between ``avg_spent`` bands across each user's successive time windows.

    A plain window function is safe from skew here: a user has at most 144 time windows a day.
    """
    user_window = Window.partitionBy("user_id").orderBy("window_start")
    transitions = filter_not_null(spend, "user_id").select(
        "user_id",
        col("avg_spent_threshold").alias("from_band"),
        lead("avg_spent_threshold").over(user_window).alias("to_band"),
    )
    from_band_total = F.sum("transitions").over(Window.partitionBy("from_band"))
    return (
        filter_not_null(transitions, "to_band")
        .groupBy("from_band", "to_band")
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("unique_users"),
        )
        .withColumn("share", col("transitions") / from_band_total)
    )


def spend_band_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user transitions between the low, moderate and high spend bands."""
    return spend_band_transitions(
        avg_spent(clean_bids(read_feed(spark, data_dir, BIDS)))
    )
