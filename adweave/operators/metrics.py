"""The six outputs of the main job, shared by batch and streaming runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from adweave.feeds import BIDS, EVENT_TIME, IMPRESSIONS
from adweave.functions.numbers import finite_or_null, safe_ratio, spend_band
from adweave.functions.text import sketch_key
from adweave.functions.times import (
    WINDOW,
    to_interval_string,
    window_bounds,
    window_start,
)

PROFILE_COLUMNS = (
    "user_id",
    "geo_location",
    "user_age",
    "user_gender",
    "user_interests",
)

# The columns of the join that its five downstream outputs read.
JOINED_COLUMNS = (
    *PROFILE_COLUMNS,
    "ad_campaign_id",
    "website",
    "conversion_type",
    IMPRESSIONS.time_column,
    BIDS.time_column,
)


def avg_spent(bids: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Compute the average price and spend band of cleaned ``bids`` per window and user."""
    return (
        bids.groupBy(window(BIDS.time_column, to_interval_string(width)), "user_id")
        .agg(avg("bid_price").alias("avg_spent"))
        .select(*window_bounds(), "user_id", "avg_spent")
        .withColumn("avg_spent_threshold", spend_band("avg_spent"))
    )


def price_totals(bids: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Pre-aggregate raw ``bids`` for ``avg_spent``, so missing prices can be imputed later."""
    price = finite_or_null("bid_price")
    return bids.groupBy(window(EVENT_TIME, to_interval_string(width)), "user_id").agg(
        F.sum(price).alias("total"),
        count(price).alias("priced"),
        count("*").alias("bids"),
    )


def avg_spent_from_totals(totals: DataFrame, fill_price: Column) -> DataFrame:
    """Compute ``avg_spent`` from ``price_totals``. A null ``fill_price`` skips missing prices."""
    imputed_total = zeroifnull("total") + (col("bids") - col("priced")) * fill_price
    avg_price = coalesce(imputed_total / col("bids"), try_divide("total", "priced"))
    averages = totals.select(*window_bounds(), "user_id", avg_price.alias("avg_spent"))
    return averages.withColumn("avg_spent_threshold", spend_band("avg_spent"))


def user_profile(joined: DataFrame) -> DataFrame:
    """Select the user's location, age, gender and interests for each joined row."""
    return joined.select(*PROFILE_COLUMNS)


@dataclass(frozen=True)
class WindowReport:
    """A report aggregated by bid-time window. Call it on the joined rows to build it.

    Attributes:
        keys: Grouping columns, in addition to the window.
        columns: Builds the output columns from the result of ``aggregate_window_measures``.
        counts_users: Whether the report needs the ``users`` measure.
        lists_conversions: Whether it needs the ``steps`` measure and uses only converted rows.
    """

    name: str
    keys: tuple[str, ...]
    columns: Callable[[], dict[str, Column]]
    counts_users: bool = False
    lists_conversions: bool = False

    def __call__(
        self, joined: DataFrame, width: timedelta = WINDOW, estimate_users: bool = False
    ) -> DataFrame:
        return self.from_measures(
            aggregate_window_measures(joined, [self], width, estimate_users)
        )

    def from_measures(self, measures: DataFrame) -> DataFrame:
        value_cols = [column.alias(name) for name, column in self.columns().items()]
        report_df = measures.filter(col("report") == self.name)
        return report_df.select("window_start", "window_end", *self.keys, *value_cols)


def aggregate_window_measures(
    joined: DataFrame,
    reports: Sequence[WindowReport],
    width: timedelta = WINDOW,
    estimate_users: bool = False,
) -> DataFrame:
    """Aggregate the joined rows for several reports at once, so that streams share one join.

    Returns one row per ``report``, window and that report's keys, with the measures
    ``conversions`` (converted row count), ``users`` (distinct users) and ``steps`` (campaign and
    type of each conversion, ordered by impression time). Rows without a bid are excluded.

    Args:
        joined: Output of ``join_feeds``. If no report lists conversions, the output of
            ``count_matches`` with the same ``width`` is also accepted.
        estimate_users: Whether to approximate ``users``. Streaming queries always do.
    """

    def report_matches(predicate: Callable[[WindowReport], bool]) -> Column:
        return col("report").isin(
            [report.name for report in reports if predicate(report)]
        )

    def build_group_key(key: str) -> Column:
        return when(report_matches(lambda report: key in report.keys), col(key)).alias(
            key
        )

    names = [report.name for report in reports]
    keys = sorted({key for report in reports for key in report.keys})
    is_converted = isnotnull("conversion_type")
    match_count = col("matches") if "matches" in joined.columns else lit(1)
    report_col = explode(lit(names)) if len(names) > 1 else lit(names[0])
    df = joined.withColumn("report", report_col)

    input_cols = [when(is_converted, match_count).otherwise(0).alias("conversions")]
    measures = {"conversions": F.sum("conversions")}
    if any(report.counts_users for report in reports):
        needs_users = report_matches(lambda report: report.counts_users)
        input_cols.append(when(needs_users, col("user_id")).alias("user"))
        measures["users"] = _count_distinct_users(estimate_users or joined.isStreaming)
    if any(report.lists_conversions for report in reports):
        needs_steps = report_matches(lambda report: report.lists_conversions)
        impression_time = unix_micros(IMPRESSIONS.time_column).alias("time")
        step = struct(impression_time, "ad_campaign_id", "conversion_type")
        df = df.filter(is_converted | ~needs_steps)
        input_cols.append(when(needs_steps, step).alias("step"))
        measures["steps"] = sort_array(collect_list("step"))

    df = df.select("report", BIDS.time_column, *map(build_group_key, keys), *input_cols)
    if "steps" in measures and not joined.isStreaming:
        df, measures["steps"] = _merge_duplicate_steps(df, width)
    return (
        df.groupBy(window(BIDS.time_column, to_interval_string(width)), "report", *keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(*window_bounds(), "report", *keys, *measures)
    )


def _merge_duplicate_steps(df: DataFrame, width: timedelta) -> tuple[DataFrame, Column]:
    """Return merged rows and a ``steps`` measure that sorts distinct steps, then repeats them."""
    merged = (
        df.withColumn(BIDS.time_column, window_start(BIDS.time_column, width))
        .groupBy(df.drop("conversions").columns)
        .agg(F.sum("conversions").alias("conversions"))
    )
    step_counts = collect_list(when(isnotnull("step"), struct("step", "conversions")))
    repeated_steps = transform(
        sort_array(step_counts),
        lambda x: array_repeat(x.step, x.conversions.cast("int")),
    )
    return merged, flatten(repeated_steps)


def _count_distinct_users(approximate: bool) -> Column:
    """Count distinct users, either exactly or with an HLL sketch (about 2% error).

    Streams use the sketch to bound the state per group. Batch runs count exactly: with so many
    groups, a task sees few rows of each, so shuffling user ids costs no more than sketches.
    """
    if approximate:
        return hll_sketch_estimate(hll_sketch_agg(sketch_key("user")))
    return count_distinct("user")


def _funnel_columns() -> dict[str, Column]:
    return {
        "ad_campaign_list": array_compact("steps.ad_campaign_id"),
        "conversion_type_list": col("steps.conversion_type"),
    }


def _ctr_columns(users: Column) -> dict[str, Column]:
    """Build the CTR columns. ``impressions`` counts users, not rows, so ``ctr`` can exceed 1."""
    conversions = col("conversions")
    return {
        "impressions": users,
        "conversions": conversions,
        "ctr": safe_ratio(conversions, users),
    }


def _website_columns() -> dict[str, Column]:
    return {
        "conversions": col("conversions"),
        "unique_users": col("users"),
        "conversion_rate": safe_ratio("conversions", "users"),
    }


funnel = WindowReport("funnel", ("user_id",), _funnel_columns, lists_conversions=True)
campaign_ctr = WindowReport(
    "campaign_ctr",
    ("ad_campaign_id",),
    lambda: _ctr_columns(col("users")),
    counts_users=True,
)
website_conversion_rate = WindowReport(
    "website_conversion_rate",
    ("website", "conversion_type"),
    _website_columns,
    counts_users=True,
)
user_performance = WindowReport(
    "user_performance",
    ("user_id",),
    lambda: _ctr_columns(isnotnull("user_id").cast("bigint")),
)

WINDOW_REPORTS = (funnel, campaign_ctr, website_conversion_rate, user_performance)


def build_joined_results(
    joined: DataFrame, counts: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the five post-join outputs, by name. Count-only reports can use ``count_matches``."""
    window_results = {
        report.name: report(
            joined if counts is None or report.lists_conversions else counts
        )
        for report in WINDOW_REPORTS
    }
    return {"user_profile": user_profile(joined), **window_results}
