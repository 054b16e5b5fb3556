"""Publishing and user data erasure for the six result tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from adweave.feeds import ANONYMOUS_USER, FEEDS, LANDED_AT, Feeds
from adweave.functions.times import is_null_or_before
from adweave.operators.cleaning import clean_feeds, mean_price
from adweave.operators.request_grid import RequestSaltGrid
from adweave.operators.skew import broadcast_if_small
from adweave.session import run_in_parallel, scoped_settings
from adweave.sinks.publishing import Publisher
from adweave.sinks.result_tables import (
    RESULT_TABLES,
    build_results,
    control_total,
    compute_control_totals,
    result_tables,
)
from adweave.sinks.scratch import (
    materialize,
    new_scratch_path,
    scratch_folder,
    working_copies,
)
from adweave.sinks.tables import Table, output_table
from adweave.sources.tables import read_feeds

log = logging.getLogger("adweave.erasure")

ADULT_AGE = 18

# Every erasure rewrites all nine tables, and Snappy compresses their ID-heavy data poorly.
_COMPACT_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


def publish_results(
    feeds: Feeds, publisher: Publisher, out_dir: str
) -> dict[str, StructType]:
    """Publish the result tables for raw ``feeds`` to ``out_dir/<name>``; return their schemas."""
    spark = feeds.bids.sparkSession
    with working_copies(spark):
        results = build_results(clean_feeds(feeds))

        def publish_table(name: str) -> StructType:
            partition_col = RESULT_TABLES[name].get("partition_by")
            return publisher.publish(results[name], f"{out_dir}/{name}", partition_col)

        return dict(zip(results, run_in_parallel(spark, publish_table, results)))


def publish_result_tables_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_format: str = "orc",
    first_until: date = date(2025, 1, 3),
) -> DataFrame:
    """Publish the result tables twice in ``table_format`` and return per-partition totals.

    The totals are computed by reading the output back with Spark's standard reader.
    """
    out_dir, publisher = out_dir or new_scratch_path(spark), Publisher(table_format)
    feeds = read_feeds(spark, data_dir)
    initial_feeds = feeds.map(
        lambda df, _: df.filter(is_null_or_before(LANDED_AT, first_until))
    )
    publish_results(initial_feeds, publisher, out_dir)
    schemas = publish_results(feeds, publisher, out_dir)

    def summarize_partitions(name: str) -> DataFrame:
        partition_col = RESULT_TABLES[name].get("partition_by")
        partition_value = (col(partition_col) if partition_col else lit(None)).cast(
            "string"
        )
        return (
            spark.read.load(f"{out_dir}/{name}", table_format, schemas[name])
            .groupBy(
                lit(name).alias("table_name"), partition_value.alias("partition_value")
            )
            .agg(
                count("*").alias("row_count"),
                control_total(name).alias("control_total"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_partitions, schemas))


def overwrite_all_tables(
    tables: Mapping[str, Table],
    feeds: Feeds,
    fill_price: Column,
    write_id: str,
    grid: RequestSaltGrid | None = None,
) -> None:
    """Overwrite the three feed tables with ``feeds`` and rebuild the six result tables.

    The results are built from the stored feeds, so ``feeds`` are computed only once. Pass a salt
    ``grid`` of their hot request IDs to skip hot key detection.
    """
    spark = feeds.bids.sparkSession
    if all(table.holds(write_id) for table in tables.values()):
        return

    def overwrite_tables(dfs: Mapping[str, DataFrame]) -> None:
        run_in_parallel(
            spark,
            lambda name: tables[name].replace(dfs[name], write_id, counted=True),
            dfs,
        )

    with working_copies(spark), scoped_settings(spark, _COMPACT_FILES):
        overwrite_tables({feed.table: df for feed, df in zip(FEEDS, feeds)})
        stored_feeds = Feeds.of(lambda feed: tables[feed.table].read())
        overwrite_tables(build_results(clean_feeds(stored_feeds, fill_price), grid))


def erase_users(
    tables: Mapping[str, Table],
    users: DataFrame,
    fill_price: Column,
    request_id: str,
    grid: RequestSaltGrid | None = None,
) -> list[str]:
    """Delete feed rows whose ``user_id`` is in ``users`` and rebuild the result tables.

    Each table is updated atomically. Retrying with the same ``request_id`` only completes the
    remaining writes, so ``users`` must not be read from the current version of these tables.

    Args:
        grid: Salt grid for the stored feeds' hot request IDs, if known. Erasure only deletes
            rows, so it cannot create new hot keys.

    Returns:
        The directories that still contain old versions. Versions written by these ``Table``
        instances are deleted; those from earlier runs are logged for the table owner to delete.
    """

    def read_retained_rows(name: str) -> DataFrame:
        df = tables[name].read()
        return df.join(users_to_erase, "user_id", "left_anti").select(*df.columns)

    with working_copies(users.sparkSession):
        user_ids = materialize(users.select("user_id"))
        users_to_erase = broadcast_if_small(user_ids, user_ids.count())
        feeds = Feeds.of(lambda feed: read_retained_rows(feed.table))
        overwrite_all_tables(tables, feeds, fill_price, request_id, grid)
    for table in tables.values():
        table.drop_old_versions(keep=1)
    stale_paths = [path for table in tables.values() for path in table.superseded()]
    if stale_paths:
        log.warning(
            "to complete %s, remove these old versions: %s", request_id, stale_paths
        )
    return stale_paths


def find_minors(bids: DataFrame) -> DataFrame:
    """Return users with an age under 18 on any bid, excluding the shared anonymous ID."""
    underage_bids = bids.filter(col("user_age").between(0, ADULT_AGE - 1))
    return (
        underage_bids.filter(col("user_id") != ANONYMOUS_USER)
        .select("user_id")
        .distinct()
    )


def user_erasure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed and result tables, erase minors' data, and return counts and totals."""
    out_dir = new_scratch_path(spark)
    feeds = read_feeds(spark, data_dir)
    tables = result_tables(spark, out_dir)
    tables |= {feed.table: output_table(spark, out_dir, feed.table) for feed in FEEDS}
    fill_price = lit(mean_price(feeds.bids).first()[0]).cast("double")

    def get_total_expr(name: str) -> Column:
        return (
            control_total(name) if name in RESULT_TABLES else count_distinct("user_id")
        )

    with scratch_folder(spark) as scratch_dir:
        grid = RequestSaltGrid.fit(clean_feeds(feeds, fill_price), scratch_dir)
        overwrite_all_tables(tables, feeds, fill_price, "build", grid)
        row_counts = compute_control_totals(tables, total_of=None)
        counts_before = materialize(
            row_counts.withColumnRenamed("row_count", "rows_before")
        )
        erase_users(tables, find_minors(feeds.bids), fill_price, "erase-minors", grid)
    return counts_before.join(
        compute_control_totals(tables, get_total_expr), "table_name"
    )
