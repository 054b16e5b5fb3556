"""Incrementally maintain the six result tables from streams of typed rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit

from adweave.feeds import Feed, Feeds
from adweave.functions.times import restore_timestamps
from adweave.operators import metrics
from adweave.operators.cleaning import clean_feeds, clean_impressions, mean_price
from adweave.operators.matching import IMPRESSION_TIME, MatchRule, join_on_grid
from adweave.operators.request_grid import RequestSaltGrid, hot_requests
from adweave.sinks.result_tables import spend_sort_order
from adweave.sinks.tables import Table
from adweave.streaming.runs import StreamRun
from adweave.streaming.settled import SettledResults

log = logging.getLogger("adweave.streams")


def get_or_create_fill_price(
    run: StreamRun, load_baseline: Callable[[], DataFrame]
) -> Column:
    """Return the mean baseline bid price, pinned when first available, or null until then."""
    price = None
    if (
        not run.is_pinned("fill_price")
        and (price := mean_price(load_baseline()).first()[0]) is None
    ):
        log.warning("no priced bid has come yet, so prices can't be filled")
        return lit(None).cast("double")
    return lit(run.pinned("fill_price", lambda: price))


def get_or_create_match_rule(run: StreamRun, lookback: timedelta | None) -> MatchRule:
    """Return the match rule, which is pinned on first start and reused across restarts."""
    seconds = run.pinned(
        "lookback", lambda: None if lookback is None else lookback.total_seconds()
    )
    pinned_lookback = None if seconds is None else timedelta(seconds=seconds)
    if lookback not in (None, pinned_lookback):
        raise ValueError(
            f"this checkpoint was started with a look-back of {pinned_lookback}"
        )
    return MatchRule(lookback=pinned_lookback)


def get_or_create_salt_grid(
    run: StreamRun, sides: Sequence[DataFrame]
) -> RequestSaltGrid:
    """Return the salt grid for the request ids that are hot in ``sides`` on first start.

    The ids are reused across restarts because they determine the join's state store keys.
    """
    return RequestSaltGrid.of(
        run.pinned_rows("hot_requests", lambda: hot_requests(sides))
    )


def join_streams(
    run: StreamRun,
    streams: Feeds,
    initial_snapshot: Feeds,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Clean, watermark and join the rows of ``streams`` that have an event time.

    Missing prices aren't imputed, since no downstream table has a price. The bid timestamp stays
    on the stream clock. Without a ``lookback``, bids and conversions are never evicted from state.
    Batch DataFrames are treated as streams that have ended.

    Args:
        initial_snapshot: The rows available at startup, as batch DataFrames. On first start they
            determine which request ids are salted.
    """

    def apply_watermark(df: DataFrame, feed: Feed) -> DataFrame:
        return run.watermarked(df, feed.time_column, feed.lateness)

    rule = get_or_create_match_rule(run, lookback)
    cleaned_feeds = clean_feeds(streams, fill_price=lit(None))
    joined_df = join_on_grid(
        cleaned_feeds,
        rule,
        get_or_create_salt_grid(run, initial_snapshot),
        apply_watermark,
    )
    return restore_timestamps(joined_df, IMPRESSION_TIME)


def with_untimed_impressions(joined_df: DataFrame, impressions: DataFrame) -> DataFrame:
    """Add raw ``impressions`` with no event time, which bypass ``join_streams``, as unmatched."""
    null_time_df = clean_impressions(impressions).filter(isnull(IMPRESSION_TIME))
    return joined_df.unionByName(null_time_df, allowMissingColumns=True)


def start_spend(
    run: StreamRun,
    bids: DataFrame,
    load_baseline: Callable[[], DataFrame],
    table: Table,
) -> None:
    """Overwrite ``avg_spent`` on each update. Late bids always update their window.

    Prices are imputed at write time, so the job can start before any priced bid has arrived.
    """

    def compute_avg_spend(totals_df: DataFrame) -> DataFrame:
        return metrics.avg_spent_from_totals(
            totals_df, get_or_create_fill_price(run, load_baseline)
        )

    get_or_create_fill_price(run, load_baseline)
    run.keep_current(
        "avg_spent",
        metrics.price_totals(bids),
        table,
        compute_avg_spend,
        spend_sort_order(),
    )


def start_joined_results(
    run: StreamRun,
    streams: Feeds,
    tables: Mapping[str, Table],
    lookback: timedelta | None = None,
) -> None:
    """Start appending to whichever of the five tables downstream of the join are in ``tables``.

    Each window is appended only once, so unbounded streams need a ``lookback`` to finalize windows.
    Without one, any later impression could still update a window.
    """
    has_lookback = lookback is not None or (
        run.is_pinned("lookback")
        and get_or_create_match_rule(run, None).lookback is not None
    )
    has_windows = any(report.name in tables for report in metrics.WINDOW_REPORTS)
    if has_windows and not (run.options.final or has_lookback):
        raise ValueError(
            "streams that stay open need a look-back to close their windows"
        )
    if any(map(run.was_started, {"window_reports", *tables} - {"avg_spent"})):
        raise ValueError(
            "this checkpoint keeps its joins in a state store; rows would come twice"
        )
    SettledResults(run, tables, get_or_create_match_rule(run, lookback)).start(streams)
