"""Attribution of conversions to a user's earlier impressions, beyond the request id match.

All models use running aggregates over each user's timeline. Joining conversions to impressions
would be quadratic for the anonymous id, which accounts for a large share of all traffic.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from adweave.feeds import CONVERSIONS, EVENT_TIME, IMPRESSIONS
from adweave.functions.times import TICK, window_start
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.operators.ordered import (
    sum_covering_interval_weights,
    with_running_totals_by_time,
)
from adweave.operators.skew import HotKeys, lookup_join
from adweave.sinks.scratch import materialize
from adweave.sources.tables import read_selected_feeds

LOOKBACK = timedelta(days=7)

_TOUCH_KEYS = ("user_id", "ad_campaign_id")

# Fixed-point scale: credit shares are integers, with this many units per conversion.
_PARTS = 1e24

# Decayed weights vary by a factor of up to 2 ** (2 * _MAX_HALF_LIVES), losing that much precision.
_MAX_HALF_LIVES = 14
_DECAYED_PARTS = 1e20


def last_touch_attribution(
    conversions: DataFrame, impressions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each typed conversion to its user's latest impression within ``lookback``, if any.

    Timestamp ties are broken by campaign, then website, both ascending with nulls last.
    """
    join_keys = ["user_id", EVENT_TIME]
    conversions = filter_typed_conversions(conversions).select(
        *join_keys, "conversion_type"
    )
    ad = struct(
        isnull("ad_campaign_id"), "ad_campaign_id", isnull("website"), "website"
    )
    ads = impressions.select(*join_keys, ad.alias("ad"))
    events = filter_not_null(
        ads.unionByName(conversions.select(*join_keys), allowMissingColumns=True),
        *join_keys,
    )
    events = events.withColumn("converts", isnull("ad"))

    latest_first = -unix_micros(EVENT_TIME)
    touch = struct(latest_first, "ad", col(EVENT_TIME).alias("impression_ts"))
    specs = {"touch": (F.min, when(~col("converts"), touch))}
    last_touches = (
        with_running_totals_by_time(
            events, HotKeys.find(events, ["user_id"]), [EVENT_TIME, "converts"], specs
        )
        .filter("converts")
        .select(
            *join_keys,
            "touch.impression_ts",
            "touch.ad.ad_campaign_id",
            "touch.ad.website",
        )
        .filter(col("impression_ts") >= col(EVENT_TIME) - lit(lookback))
        .distinct()
    )
    return lookup_join(conversions, last_touches, join_keys).select(
        "user_id",
        "conversion_type",
        col(EVENT_TIME).alias("conversion_ts"),
        "impression_ts",
        "ad_campaign_id",
        "website",
    )


def last_touch_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each conversion to the user's most recent impression of the past week."""
    return last_touch_attribution(
        *read_selected_feeds(spark, data_dir, CONVERSIONS, IMPRESSIONS)
    )


def linear_attribution(
    conversions: DataFrame, impressions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute credit per campaign and website, splitting each conversion equally among its touches.

    Touches are the user's impressions of the campaign within ``lookback``. One pass counts each
    conversion's touches, and a second sums the credit shares that each impression receives.
    """
    keys, time = _TOUCH_KEYS, col("time")
    impression_df, conversion_df, hot_keys = _prepare_attribution_inputs(
        conversions, impressions
    )

    intervals = impression_df.withColumns(
        {"first": time, "last": time + lit(lookback), "weight": lit(1)}
    )
    touch_counts = sum_covering_interval_weights(
        conversion_df.select(*keys, "time"), intervals, hot_keys
    )
    shares = materialize(
        touch_counts.filter(col("weight") > 0).select(
            *keys,
            (time - lit(lookback)).alias("first"),
            time.alias("last"),
            (col("copies") / col("weight") * _PARTS)
            .cast("decimal(38, 0)")
            .alias("weight"),
        )
    )
    return (
        sum_covering_interval_weights(
            impression_df.select(*keys, "time", "website"), shares, hot_keys
        )
        .filter(col("weight") > 0)
        .groupBy("ad_campaign_id", "website")
        .agg(
            F.sum("copies").alias("credited_impressions"),
            F.sum(col("copies") * (col("weight") / _PARTS)).alias("credit"),
        )
    )


def linear_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversion equally among the past week's impressions that led to it."""
    return linear_attribution(
        *read_selected_feeds(spark, data_dir, CONVERSIONS, IMPRESSIONS)
    )


def time_decay_attribution(
    conversions: DataFrame,
    impressions: DataFrame,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute credit like ``linear_attribution``, halving a touch's weight every ``half_life``.

    The weight factors into a touch-time term and a conversion-time term, so the same two passes
    can sum it. To keep the factors small, times are measured from the start of a tumbling window
    of length ``lookback`` (the ``era`` column).
    """
    if lookback > _MAX_HALF_LIVES * half_life:
        raise ValueError(f"the look-back may span at most {_MAX_HALF_LIVES} half-lives")
    impression_df, conversion_df, hot_keys = _prepare_attribution_inputs(
        conversions, impressions
    )
    time = col("time")
    bucket_start = col("era")
    lookback_col = lit(lookback)

    def sum_decayed_amounts(
        points: DataFrame, sources: DataFrame, direction: int
    ) -> DataFrame:
        """For each point, sum the decayed ``amount`` of earlier (1) or later (-1) ``sources``."""

        def decay_factor(origin: Column) -> Column:
            elapsed_micros = unix_micros(time) - unix_micros(origin)
            return F.pow(2, direction * elapsed_micros / (half_life // TICK))

        start = time if direction > 0 else time - lookback_col
        buckets = array(
            *[window_start(ts, lookback) for ts in (start, start + lookback_col)]
        )
        intervals = sources.withColumn("era", explode(buckets)).select(
            *_TOUCH_KEYS,
            greatest(start, bucket_start).alias("first"),
            least(start + lookback_col, bucket_start + lookback_col - lit(TICK)).alias(
                "last"
            ),
            (col("amount") * decay_factor(bucket_start) * _DECAYED_PARTS)
            .cast("decimal(38, 0)")
            .alias("weight"),
        )
        amount = (
            col("weight") / _DECAYED_PARTS / decay_factor(window_start(time, lookback))
        )
        return (
            sum_covering_interval_weights(points, intervals, hot_keys)
            .filter("weight > 0")
            .withColumn("amount", amount)
        )

    totals = sum_decayed_amounts(
        conversion_df.select(*_TOUCH_KEYS, time),
        impression_df.withColumn("amount", lit(1)),
        1,
    )
    shares = materialize(totals.withColumn("amount", col("copies") / col("amount")))
    return (
        sum_decayed_amounts(
            impression_df.select(*_TOUCH_KEYS, time, "website"), shares, -1
        )
        .groupBy("ad_campaign_id", "website")
        .agg(
            F.sum("copies").alias("credited_impressions"),
            F.sum(col("copies") * col("amount")).alias("credit"),
        )
    )


def time_decay_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversion among the past week's impressions, with a one-day half-life."""
    return time_decay_attribution(
        *read_selected_feeds(spark, data_dir, CONVERSIONS, IMPRESSIONS)
    )


def _prepare_attribution_inputs(
    conversions: DataFrame, impressions: DataFrame
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return impressions and typed conversions with a user, campaign and time, plus hot keys."""
    impression_df, conversion_df = (
        filter_not_null(df, *_TOUCH_KEYS, EVENT_TIME).withColumnRenamed(
            EVENT_TIME, "time"
        )
        for df in (impressions, filter_typed_conversions(conversions))
    )
    keys_df = impression_df.select(*_TOUCH_KEYS).union(
        conversion_df.select(*_TOUCH_KEYS)
    )
    return impression_df, conversion_df, HotKeys.find(keys_df, _TOUCH_KEYS)
