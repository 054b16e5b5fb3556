"""Incremental table maintenance as deliveries arrive.

Updates are idempotent: a delivery ID that is already committed is skipped, so a scheduler can
retry safely. The queries split the stored feeds into deliveries by landing time. When rerun with
the same ``out_dir``, they pick up the rows that have landed since the last run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    unix_micros,
    when,
)

from adweave.feeds import BIDS, EVENT_TIME, LANDED_AT, REQUEST_ID, Feeds
from adweave.functions.numbers import finite_or_null
from adweave.functions.times import is_null_or_before, window_start
from adweave.operators import metrics
from adweave.operators.cleaning import clean_bids, clean_feeds, filter_not_null
from adweave.operators.match_counts import count_matches
from adweave.operators.matching import DEFAULT_RULE
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import materialize, scratch_folder
from adweave.sinks.tables import Table, output_table
from adweave.sources.deliveries import iter_pending_deliveries
from adweave.sources.tables import read_feed, read_feeds

# Default start date of the second delivery.
SPLIT_DAY = date(2024, 12, 30)

_PROFILE_FIELDS = ("user_age", "user_gender", "user_interests", "user_location")


def append_spend_run(history: Table, bids: DataFrame, run_id: str) -> None:
    """Compute ``avg_spent`` over all ``bids`` and append it to ``history`` with the bid count."""
    bid_count = bids.agg(count("*")).scalar()
    history.append(
        metrics.avg_spent(clean_bids(bids)).withColumn("bids_seen", bid_count), run_id
    )


def get_latest_spend(history: Table) -> DataFrame:
    """Return the first and latest mean price and the version count per window and user."""
    return (
        history.read()
        .groupBy("window_start", "user_id")
        .agg(
            count("*").cast("int").alias("versions"),
            min_by("avg_spent", "bids_seen").alias("first_avg_spent"),
            max_by("avg_spent", "bids_seen").alias("avg_spent"),
        )
    )


def daily_runs_latest_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_days: Sequence[date] = (SPLIT_DAY, date(2025, 1, 3)),
) -> DataFrame:
    """Run the spend job for each of ``run_days``, then on all bids; return the latest values."""
    history = output_table(spark, out_dir, "avg_spent_history")
    bids = read_feed(spark, data_dir, BIDS)
    for day in run_days:
        append_spend_run(
            history, bids.filter(is_null_or_before(LANDED_AT, day)), f"before-{day}"
        )
    append_spend_run(history, bids, f"all-{bids.count()}")
    return get_latest_spend(history)


def campaign_windows(feeds: Feeds) -> DataFrame:
    """Compute ``campaign_ctr`` from raw ``feeds`` and add the ``window_date`` partition column."""
    return metrics.campaign_ctr(count_matches(clean_feeds(feeds))).select(
        "window_start",
        "ad_campaign_id",
        col("impressions").alias("unique_users"),
        "conversions",
        "ctr",
        to_date("window_start").alias("window_date"),
    )


def refresh_campaign_windows(
    table: Table, feeds: Feeds, new_feeds: Feeds, delivery_id: str
) -> None:
    """Recompute the windows affected by a delivery and overwrite only their date partitions.

    A new row in any feed can change only the windows in which its request has bids.

    Args:
        table: Target table, partitioned by ``window_date``.
        feeds: All rows received so far, including ``new_feeds``.
    """
    if table.holds(delivery_id):
        return
    if not table.exists():
        table.replace_partitions(campaign_windows(feeds), delivery_id)
        return

    new_requests = new_feeds.map(
        lambda df, _: filter_not_null(df, REQUEST_ID).select(REQUEST_ID)
    ).union()
    bids = filter_not_null(feeds.bids, EVENT_TIME).withColumn(
        "window_start", window_start(EVENT_TIME)
    )
    affected_bids = lookup_join(
        bids, new_requests.distinct(), [REQUEST_ID], "left_semi"
    )
    with scratch_folder(table.spark) as scratch_dir:
        affected_windows = materialize(
            affected_bids.select("window_start").distinct(), scratch_dir
        )
        affected_dates = affected_windows.agg(
            collect_set(to_date("window_start"))
        ).first()[0]
        if not affected_dates:
            return
        min_impression_ts = lit(min(affected_dates)).cast("timestamp") - lit(
            DEFAULT_RULE.grace
        )
        inputs = feeds._replace(
            impressions=feeds.impressions.filter(col(EVENT_TIME) >= min_impression_ts),
            bids=bids.join(affected_windows, "window_start", "left_semi").drop(
                "window_start"
            ),
        )
        existing_df = table.read().filter(col("window_date").isin(affected_dates))
        unchanged_df = existing_df.join(affected_windows, "window_start", "left_anti")
        table.replace_partitions(
            campaign_windows(inputs).unionByName(unchanged_df), delivery_id
        )


def incremental_campaign_windows_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_from: date = date(2025, 1, 4),
) -> DataFrame:
    """Build the campaign window table, then refresh only the windows affected by later rows."""
    table = output_table(spark, out_dir, "campaign_windows", partition_by="window_date")
    feeds = read_feeds(spark, data_dir)

    def filter_feeds(condition: Column) -> Feeds:
        return feeds.map(lambda df, _: df.filter(condition))

    landing_times = feeds.map(lambda df, _: df.select(LANDED_AT)).union()
    for delivery in iter_pending_deliveries(
        landing_times, table.write_ids(), [refresh_from]
    ):
        refresh_campaign_windows(
            table,
            filter_feeds(delivery.so_far),
            filter_feeds(delivery.own),
            delivery.id,
        )
    return table.read().drop("window_date")


def merge_profiles(
    profiles: Table, bids: DataFrame, delivery_id: str, compact_every: int = 16
) -> None:
    """Upsert user profiles from ``bids`` into ``profiles``.

    Each field is stored with its event time, so merging is a single aggregation in which late data
    cannot overwrite a newer value. Each delivery appends one row per user in that delivery. Every
    ``compact_every`` deliveries, the table is compacted to one row per user.
    """

    def with_event_time(field: str) -> Column:
        value = struct(col(EVENT_TIME).alias("as_of"), col(field).alias("value"))
        return when(isnotnull(field), value).alias(field)

    updates = filter_not_null(bids, "user_id", EVENT_TIME).select(
        "user_id",
        *map(with_event_time, _PROFILE_FIELDS),
        col(EVENT_TIME).alias("first_seen"),
        col(EVENT_TIME).alias("last_seen"),
        lit(1).alias("bids"),
    )
    if len(profiles.write_ids(current_only=True)) < compact_every:
        profiles.append(_aggregate_profiles(updates), delivery_id)
    else:
        profiles.replace(
            _aggregate_profiles(updates.unionByName(profiles.read())), delivery_id
        )


def _aggregate_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(
        *[F.max(field).alias(field) for field in _PROFILE_FIELDS],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("bids").alias("bids"),
    )


def current_profiles(profiles: Table) -> DataFrame:
    """Return the current profile for each user, without the per-field timestamps."""
    values = {field: col(field)["value"] for field in _PROFILE_FIELDS}
    return _aggregate_profiles(profiles.read()).withColumns(values)


def user_profile_upsert_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date = SPLIT_DAY,
) -> DataFrame:
    """Upsert two bid deliveries into the profile table and return each user's current profile."""
    profiles = output_table(spark, out_dir, "current_profiles")
    bids = read_feed(spark, data_dir, BIDS)
    for delivery in iter_pending_deliveries(bids, profiles.write_ids(), [split]):
        merge_profiles(profiles, bids.filter(delivery.own), delivery.id)
    return current_profiles(profiles)


def archive_bids(archive: Table, bids: DataFrame, delivery_id: str) -> None:
    """Append ``bids`` to ``archive``, which is partitioned by ``event_date``."""
    archive.append(bids.withColumn("event_date", to_date(EVENT_TIME)), delivery_id)


def compute_partition_statistics(archive: Table) -> DataFrame:
    price = finite_or_null("bid_price")
    return (
        archive.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_if(price.isNull()).alias("missing_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min(EVENT_TIME).alias("first_event"),
            F.max(EVENT_TIME).alias("last_event"),
            F.max(LANDED_AT).alias("last_landed"),
        )
    )


def bid_archive_partitions_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date = SPLIT_DAY,
) -> DataFrame:
    """Archive two bid deliveries by event date and return per-partition statistics."""
    archive = output_table(
        spark, out_dir, "bid_archive", partition_by="event_date", gather=False
    )
    bids = read_feed(spark, data_dir, BIDS)
    for delivery in iter_pending_deliveries(bids, archive.write_ids(), [split]):
        archive_bids(archive, bids.filter(delivery.own), delivery.id)
    return compute_partition_statistics(archive)


def final_bids(bids: DataFrame) -> DataFrame:
    """Deduplicate bids by request ID, recording each request's input row count in ``copies``.

    Keeps the row with the latest event time. Ties are broken by latest landing time, highest
    price, lowest campaign ID and lowest user ID, always with nulls last. Using ``min`` instead of
    a ranking window lets each task reduce a request's retries to one row before the shuffle.
    """
    df = filter_not_null(bids, REQUEST_ID).withColumn(
        "bid_price", finite_or_null("bid_price")
    )
    sort_keys = [
        -unix_micros(EVENT_TIME),
        -unix_micros(LANDED_AT),
        -col("bid_price"),
        col("ad_campaign_id"),
        col("user_id"),
    ]
    nulls_last_keys = [expr for key in sort_keys for expr in (key.isNull(), key)]
    row = struct(*df.drop(REQUEST_ID).columns).alias("row")
    return (
        df.groupBy(REQUEST_ID)
        .agg(
            F.min(struct(*nulls_last_keys, row)).alias("best"),
            count("*").alias("copies"),
        )
        .select(REQUEST_ID, "best.row.*", "copies")
    )


def dedup_bid_requests_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one deduplicated bid per request so that retries do not cause join fan-out."""
    table = output_table(spark, out_dir, "final_bids")
    table.replace(final_bids(read_feed(spark, data_dir, BIDS)))
    return table.read().select(
        REQUEST_ID,
        "user_id",
        "ad_campaign_id",
        "bid_price",
        EVENT_TIME,
        LANDED_AT,
        "copies",
    )
