"""Queries that replay the stored feeds as streams and return the resulting table.

Tables and checkpoints are written to ``out_dir``, or to a new directory under
``spark.checkpoint.dir``. Rerunning with the same ``out_dir`` resumes from the checkpoint and
processes newly added files. Replays with windows or stream-stream joins finalize their state at
the end of the input. For recurring runs, pass ``final=False`` to keep that state open; windowed
results of the join then also require a ``lookback``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, to_date

from adweave.feeds import (
    BIDS,
    CONVERSIONS,
    FEEDS,
    IMPRESSIONS,
    LANDED_AT,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.functions.numbers import finite_or_null
from adweave.functions.times import restore_timestamps
from adweave.models.prices import fit_price_model, with_predicted_price
from adweave.models.training import load_or_fit_model
from adweave.operators.cleaning import clean_bids
from adweave.sinks.folders import Location
from adweave.sinks.result_tables import result_table
from adweave.sinks.scratch import new_scratch_path
from adweave.sinks.tables import Table, output_table
from adweave.sources.deliveries import sort_delivery_ids, iter_pending_deliveries
from adweave.sources.files import (
    with_archive_metadata,
    list_input_files,
    read_whole_files,
    restore_files,
)
from adweave.sources.tables import read_archive, read_feed, read_feeds, get_stored_bytes
from adweave.streaming import lateness, monitors, outputs
from adweave.streaming.ingest import read_ledger, start_ingest
from adweave.streaming.joins import JoinSide, append_joined
from adweave.streaming.runs import StreamOptions, StreamRun

_FILLED_PRICE_COLUMNS = (
    REQUEST_ID,
    "user_id",
    BIDS.time_column,
    "bid_price",
    "was_missing",
)


@contextmanager
def replay(
    table: Table, data_dir: str, *inputs: str, final: bool = True
) -> Iterator[StreamRun]:
    """Yield a ``StreamRun`` over the ``inputs`` tables (all three feeds by default).

    Checkpoints are stored next to ``table``. On exit, waits for the queries to terminate.
    """
    input_bytes = get_stored_bytes(
        table.spark, data_dir, inputs or [feed.table for feed in FEEDS]
    )
    options = StreamOptions(final=final, total_bytes=input_bytes if final else None)
    with StreamRun(table.spark, f"{table.location}_checkpoints", options) as run:
        yield run
        run.wait()


def stream_avg_spent_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the banded mean price per user and window from the bid stream."""
    table = result_table(spark, out_dir, "avg_spent")
    with replay(table, data_dir, BIDS.table) as run:
        bids = read_feed(spark, data_dir, BIDS, streaming=True)
        outputs.start_spend(run, bids, lambda: read_feed(spark, data_dir, BIDS), table)
    return table.read()


def stream_user_profile_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Join the three streams and append the user profile for every impression."""
    return _replay_joined_result(
        spark, data_dir, out_dir, final, lookback, "user_profile"
    )


def stream_funnel_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Append each converting user's campaigns and conversion types as windows close."""
    return _replay_joined_result(spark, data_dir, out_dir, final, lookback, "funnel")


def stream_campaign_ctr_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Append each campaign's user count, conversion count and their ratio as windows close."""
    return _replay_joined_result(
        spark, data_dir, out_dir, final, lookback, "campaign_ctr"
    )


def stream_website_conversion_rate_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Append conversions per user for each website and conversion type as windows close."""
    return _replay_joined_result(
        spark, data_dir, out_dir, final, lookback, "website_conversion_rate"
    )


def stream_user_performance_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Append each user's conversions as windows close."""
    return _replay_joined_result(
        spark, data_dir, out_dir, final, lookback, "user_performance"
    )


def stream_attribution_bounded_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    final: bool = True,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Join the three streams with a bounded lookback, evicting state that can no longer match."""
    table = output_table(spark, out_dir, "attributed_impressions")
    with replay(table, data_dir, final=final) as run:
        streams = read_feeds(spark, data_dir, streaming=True)
        join_fn = partial(
            _build_attribution_stream, run, read_feeds(spark, data_dir), lookback
        )
        # Reject a changed lookback even if there is no new batch to join.
        outputs.get_or_create_match_rule(run, lookback)
        sides = [
            JoinSide(streams.impressions, ["user_id", "ad_campaign_id"]),
            JoinSide(streams.conversions, ["conversion_type"]),
            JoinSide(streams.bids, ["device_type"]),
        ]
        append_joined(run, "attribution", sides, join_fn, table)
    return table.read()


def stream_null_report_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain null counts per feed, landing date and column to detect faulty producers."""
    table = output_table(spark, out_dir, "daily_null_counts")
    with replay(table, data_dir) as run:
        counts = monitors.daily_null_counts(read_feeds(spark, data_dir, streaming=True))
        run.keep_current("null_counts", counts, table)
    return table.read()


def stream_impute_bid_price_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing prices in the bid stream with the mean price of the first landing date."""
    table = output_table(spark, out_dir, "cleaned_bids")
    static_bids = read_feed(spark, data_dir, BIDS)
    is_first_day = (
        to_date(LANDED_AT) == static_bids.agg(to_date(F.min(LANDED_AT))).scalar()
    )
    with replay(table, data_dir, BIDS.table) as run:
        fill_price = outputs.get_or_create_fill_price(
            run, lambda: static_bids.filter(is_first_day)
        )
        bids = read_feed(spark, data_dir, BIDS, streaming=True)
        run.append_to("clean_bids", _impute_and_flag_prices(bids, fill_price), table)
    return table.read().select(*_FILLED_PRICE_COLUMNS)


def stream_predict_bid_price_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing prices in the bid stream with the price model's prediction for each bid.

    The model is trained on the bids available at the first start and reused on restart.
    """
    table = output_table(spark, out_dir, "model_priced_bids")
    static_bids = read_feed(spark, data_dir, BIDS)
    model = load_or_fit_model(
        spark, f"{table.location}_model", lambda: fit_price_model(static_bids)
    )
    with replay(table, data_dir, BIDS.table) as run:
        bids = with_predicted_price(
            read_feed(spark, data_dir, BIDS, streaming=True), model
        )
        run.append_to(
            "price_bids", _impute_and_flag_prices(bids, col("predicted_price")), table
        )
    return table.read().select(*_FILLED_PRICE_COLUMNS)


def stream_ingest_files_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw files into one typed table per feed and return the file ledger.

    Archived files are first restored to each feed's streaming source directory.
    """
    out_dir = out_dir or new_scratch_path(spark)
    ledger = output_table(spark, out_dir, "file_ledger")
    with replay(ledger, data_dir, *[feed.archive for feed in FEEDS]) as run:
        for feed in FEEDS:
            landing_dir = Location(spark, f"{out_dir}/inbox/{feed.name}").make_folder()
            _restore_new_files(read_archive(spark, data_dir, feed), feed, landing_dir)
            feed_table = output_table(spark, out_dir, feed.name)
            start_ingest(
                run, str(landing_dir), feed, feed_table, ledger, with_archive_metadata
            )
    return read_ledger(ledger).select("feed", "file_id", "status", "records")


def stream_dedup_conversions_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the conversion stream, appending each conversion once."""
    table = output_table(spark, out_dir, "distinct_conversions")
    with replay(table, data_dir, CONVERSIONS.table) as run:
        conversions = read_feed(spark, data_dir, CONVERSIONS, streaming=True)
        run.append_to(
            "deduplicate",
            monitors.deduplicate_conversions(conversions),
            table,
            mode="update",
        )
    return table.read()


def stream_unserved_bids_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Append bids with no matching impression within 10 minutes (lost auctions and failed ads)."""
    table = output_table(spark, out_dir, "unserved_bids")
    with replay(table, data_dir, BIDS.table, IMPRESSIONS.table, final=final) as run:
        bids = read_feed(spark, data_dir, BIDS, streaming=True)
        impressions = read_feed(spark, data_dir, IMPRESSIONS, streaming=True)
        salt_grid = outputs.get_or_create_salt_grid(
            run, [read_feed(spark, data_dir, BIDS)]
        )
        sides = [
            JoinSide(bids, ["ad_campaign_id", "application", "bid_price"]),
            JoinSide(impressions),
        ]
        join_fn = partial(monitors.unserved_bids, run, grid=salt_grid)
        append_joined(run, "unserved_bids", sides, join_fn, table)
    return table.read()


def stream_sliding_campaign_bids_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Append campaign bid pacing metrics over a 1-hour window sliding every 10 minutes."""
    table = output_table(spark, out_dir, "campaign_pacing")
    with replay(table, data_dir, BIDS.table, final=final) as run:
        bids = read_feed(spark, data_dir, BIDS, streaming=True)
        run.append_to("pacing", monitors.campaign_pacing(run, bids), table)
    return table.read()


def stream_user_sessions_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, final: bool = True
) -> DataFrame:
    """Append each user's browsing sessions, using a 30-minute inactivity gap."""
    table = output_table(spark, out_dir, "user_sessions")
    with replay(table, data_dir, IMPRESSIONS.table, final=final) as run:
        impressions = read_feed(spark, data_dir, IMPRESSIONS, streaming=True)
        run.append_to("sessions", monitors.user_sessions(run, impressions), table)
    return table.read()


def stream_late_bids_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay bids one landing date at a time and count accepted and late bids per window."""
    out_dir = out_dir or new_scratch_path(spark)
    counts_table = output_table(spark, out_dir, "bid_window_counts")
    quarantine_table = output_table(spark, out_dir, "set_aside_bids")
    bids = read_feed(spark, data_dir, BIDS)
    staging_dir = Location(spark, f"{out_dir}/waiting_days")
    for delivery in iter_pending_deliveries(bids, staging_dir.names()):
        _split_by_landing_day(bids.filter(delivery.own), staging_dir / delivery.id)
    landing_dir = Location(spark, f"{out_dir}/delivered_days").make_folder()
    bid_stream = spark.readStream.schema(bids.schema).parquet(
        str(landing_dir), recursiveFileLookup=True
    )

    with StreamRun(
        spark, f"{counts_table.location}_checkpoints", StreamOptions(timedelta(0))
    ) as run:
        lateness.start_late_bid_watch(run, bid_stream, counts_table, quarantine_table)
        run.catch_up()
        for delivery_id in sort_delivery_ids(staging_dir.names()):
            for partition in (staging_dir / delivery_id).names("landing_date=*"):
                (landing_dir / f"{partition}.{delivery_id}").publish(
                    staging_dir / delivery_id / partition
                )
                run.catch_up()
    return lateness.bid_windows(counts_table)


def _build_attribution_stream(
    run: StreamRun, at_start: Feeds, lookback: timedelta, *sides: DataFrame
) -> DataFrame:
    streams = Feeds(*sides)
    joined = outputs.join_streams(run, streams, at_start, lookback)
    attributed = outputs.with_untimed_impressions(joined, streams.impressions).select(
        REQUEST_ID,
        "user_id",
        "ad_campaign_id",
        IMPRESSIONS.time_column,
        "conversion_type",
        "device_type",
        BIDS.time_column,
    )
    return restore_timestamps(attributed, BIDS.time_column)


def _impute_and_flag_prices(bids: DataFrame, fill_price: Column) -> DataFrame:
    return clean_bids(
        bids.withColumn("was_missing", finite_or_null("bid_price").isNull()), fill_price
    )


def _split_by_landing_day(rows: DataFrame, target_dir: Location) -> None:
    """Write ``rows`` partitioned by landing date. Empty input produces one empty partition."""
    temp_dir = target_dir.draft()
    if rows.isEmpty():
        rows.write.parquet(f"{temp_dir}/landing_date=none")
    else:
        dated_df = rows.withColumn("landing_date", to_date(LANDED_AT))
        writer = dated_df.hint("rebalance", "landing_date").write
        writer.parquet(str(temp_dir), partitionBy="landing_date")
    target_dir.publish(temp_dir)


def _restore_new_files(archive: DataFrame, feed: Feed, landing_dir: Location) -> None:
    input_files = list_input_files(
        read_whole_files(landing_dir.spark, str(landing_dir))
    )
    restored = with_archive_metadata(
        input_files.select(substring_index("path", "/", -1).alias("file_name"))
    )
    new_files = archive.join(restored, "file_id", "left_anti")
    restore_files(new_files, feed, f"{landing_dir}/delivery-{len(landing_dir.names())}")


def _replay_joined_result(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    final: bool,
    lookback: timedelta | None,
    name: str,
) -> DataFrame:
    table = result_table(spark, out_dir, name)
    with replay(table, data_dir, final=final) as run:
        streams = read_feeds(spark, data_dir, streaming=True)
        outputs.start_joined_results(run, streams, {name: table}, lookback)
    return table.read()
