"""Match conversions and bids to impressions by request id and event time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from adweave.feeds import EVENT_TIME, FEEDS, IMPRESSIONS, REQUEST_ID, Feed, Feeds
from adweave.operators.cleaning import filter_not_null, filter_typed_conversions
from adweave.operators.request_grid import RequestSaltGrid
from adweave.operators.skew import lookup_join, salt

IMPRESSION_TIME = IMPRESSIONS.time_column


@dataclass(frozen=True)
class MatchRule:
    """Time bounds for matching a conversion or bid to an impression with the same request id.

    Attributes:
        grace: Maximum time the event may occur after the impression.
        lookback: Maximum time the event may occur before the impression, or None for no limit.
    """

    grace: timedelta = timedelta(minutes=2)
    lookback: timedelta | None = None

    @property
    def span(self) -> timedelta | None:
        """The length of the match window, or None if it is unbounded."""
        return None if self.lookback is None else self.lookback + self.grace

    def holds(self, impression_time: Column, event_time: Column) -> Column:
        within_grace = event_time <= impression_time + lit(self.grace)
        if self.lookback is None:
            return within_grace
        return within_grace & (event_time >= impression_time - lit(self.lookback))


DEFAULT_RULE = MatchRule()


def attach_conversions(
    impressions: DataFrame, conversions: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Left-join cleaned impressions to the type and time of each matching cleaned conversion."""
    inputs = [impressions, conversions]
    return join_on_grid(inputs, rule, RequestSaltGrid.fit(inputs))


def join_feeds(
    feeds: Feeds,
    rule: MatchRule = DEFAULT_RULE,
    scratch: str | None = None,
    grid: RequestSaltGrid | None = None,
) -> DataFrame:
    """Left-join cleaned impressions to their conversions, then to their bids.

    Matches fan out: two conversions and three bids produce six rows, and an unmatched impression
    produces one. Where feeds share a column, the impression's value is kept. Each feed is shuffled
    once. Unless ``grid`` is given, hot request ids are detected and materialized in ``scratch``.
    """
    return join_on_grid(feeds, rule, grid or RequestSaltGrid.fit(feeds, scratch))


def join_on_grid(
    inputs: Sequence[DataFrame],
    rule: MatchRule,
    grid: RequestSaltGrid,
    before_join: Callable[[DataFrame, Feed], DataFrame] = lambda df, _: df,
) -> DataFrame:
    """Left-join the impressions to each remaining input in turn. Supports streaming.

    Of the right-side time columns, only the last is kept, because a stream can't carry two
    event-time columns into another join.

    Args:
        inputs: Cleaned impressions, conversions and, optionally, bids.
        grid: Specifies which request ids to salt across multiple tasks.
        before_join: Hook applied to each input after salting. Streams set their watermarks here.
    """
    impressions, *right_inputs = (
        before_join(grid.spread(df, axis, feed.time_column, rule.span), feed)
        for axis, (df, feed) in enumerate(zip(inputs, FEEDS))
    )
    # Impressions with a null request id never match. Salt their join key to avoid a skewed partition.
    joined = impressions.withColumn(
        "key", coalesce(REQUEST_ID, salt(IMPRESSION_TIME).cast("string"))
    )
    join_keys = {name: f"partner_{name}" for name in ["key", *grid.cells]}
    key_conditions = [
        col(left_key) == col(right_key) for left_key, right_key in join_keys.items()
    ]

    for axis, df in enumerate(right_inputs, start=1):
        time_column = FEEDS[axis].time_column
        right_df = filter_not_null(df, REQUEST_ID).withColumn("key", col(REQUEST_ID))
        right_df = right_df.withColumnsRenamed(join_keys).drop(*joined.columns)
        join_conditions = [
            *key_conditions,
            isnotnull(REQUEST_ID),
            rule.holds(col(IMPRESSION_TIME), col(time_column)),
        ]
        joined = joined.join(right_df, join_conditions, "left").drop(
            *join_keys.values()
        )
        joined = grid.settle(joined, axis, matched=isnotnull(time_column))
        if axis < len(right_inputs):
            joined = joined.drop(time_column)
    return joined.drop(*join_keys)


def with_converted(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add a ``converted`` flag to raw impressions, true if any typed conversion matches.

    Only the earliest conversion per request is joined, which avoids fan-out.
    """
    earliest = aggregate_by_request(
        filter_typed_conversions(conversions), F.min(EVENT_TIME).alias("converted_at")
    )
    converted = DEFAULT_RULE.holds(col(EVENT_TIME), col("converted_at")).eqNullSafe(
        True
    )
    flagged = lookup_join(impressions, earliest, [REQUEST_ID]).withColumn(
        "converted", converted
    )
    return flagged.drop("converted_at")


def with_served(bids: DataFrame, impressions: DataFrame) -> DataFrame:
    """Add a ``served`` flag to raw bids, true if the bid matches any impression.

    Only the latest impression per request is joined, which avoids fan-out.
    """
    latest = aggregate_by_request(impressions, F.max(EVENT_TIME).alias("shown_at"))
    served = DEFAULT_RULE.holds(col("shown_at"), col(EVENT_TIME)).eqNullSafe(True)
    return (
        lookup_join(bids, latest, [REQUEST_ID])
        .withColumn("served", served)
        .drop("shown_at")
    )


def aggregate_by_request(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per non-null request id."""
    return filter_not_null(df, REQUEST_ID).groupBy(REQUEST_ID).agg(*aggregates)
