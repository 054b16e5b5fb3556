"""Exactly-once ingestion of raw files into typed tables, with a ledger that tracks every file."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, when

from adweave.feeds import LANDED_AT, Feed
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import materialize, scratch_folder
from adweave.sinks.tables import Table
from adweave.sources.files import find_empty_files, read_whole_files
from adweave.sources.parsers import cut_long_files, inspect_files, read_records
from adweave.streaming.runs import MicroBatch, StreamRun

_LEDGER_SCHEMA = f"""feed string, file_id bigint, file_name string, {LANDED_AT} timestamp,
    digest string, status string, reason string, records bigint"""


def start_ingest(
    run: StreamRun,
    input_dir: str,
    feed: Feed,
    records_table: Table,
    ledger: Table,
    resolve_metadata: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Ingest new files from ``input_dir`` into ``records_table``, logging each in ``ledger``.

    A file is 'rejected' if it doesn't match the feed's format, 'resent' if it duplicates an earlier
    file's content, and 'loaded' otherwise. The ledger is written first and determines what is
    loaded, so a batch retried after a failure loads the same files.

    Args:
        resolve_metadata: Optional transform that overrides ``file_id`` and ``landed_at``, which
            default to a hash of the path and the file modification time.
    """
    query_name = f"ingest_{feed.name}"

    def validate_files(files_df: DataFrame) -> DataFrame:
        return inspect_files(files_df.withColumn("digest", sha2("content", 256)), feed)

    def load_batch(batch: MicroBatch) -> None:
        if not ledger.holds(batch.write_id):
            listing_df = run.files_taken(query_name, batch.number).withColumnRenamed(
                "modified", LANDED_AT
            )
            with scratch_folder(run.spark) as scratch_dir:
                validated_df = materialize(validate_files(batch.rows), scratch_dir)
                files_df = resolve_metadata(
                    validated_df.unionByName(
                        validate_files(find_empty_files(listing_df, validated_df))
                    )
                )
                ledger.append(
                    _build_ledger_entries(files_df, feed, ledger), batch.write_id
                )
        skipped_df = ledger.read(batch.write_id).filter(col("status") != "loaded")
        loaded_df = resolve_metadata(batch.rows).join(
            skipped_df, "file_id", "left_anti"
        )
        chunks_df = cut_long_files(loaded_df.drop("file_name"), feed).repartition(
            "file_id", "piece"
        )
        records_table.append(
            read_records(chunks_df.drop("piece"), feed), batch.write_id
        )

    run.start(
        query_name, read_whole_files(run.spark, input_dir, streaming=True), load_batch
    )


def read_ledger(ledger: Table) -> DataFrame:
    """Read the ledger, or return an empty DataFrame if it doesn't exist yet."""
    return (
        ledger.read()
        if ledger.exists()
        else ledger.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
    )


def _build_ledger_entries(
    validated_df: DataFrame, feed: Feed, ledger: Table
) -> DataFrame:
    arrival_order = struct(lit(True).alias("is_new"), LANDED_AT, "file_id")
    loaded_df = read_ledger(ledger).filter(
        (col("feed") == feed.name) & (col("status") == "loaded")
    )
    prior_matches_df = loaded_df.join(validated_df, "digest", "left_semi")
    arrivals_df = validated_df.select("digest", arrival_order.alias("arrival")).union(
        prior_matches_df.select("digest", arrival_order.withField("is_new", lit(False)))
    )
    first_arrivals_df = arrivals_df.groupBy("digest").agg(
        F.min("arrival").alias("first_arrival")
    )

    is_accepted = col("accepted")
    is_first = col("first_arrival") == arrival_order
    return lookup_join(validated_df, first_arrivals_df, ["digest"]).select(
        lit(feed.name).alias("feed"),
        "file_id",
        "file_name",
        LANDED_AT,
        "digest",
        when(~is_accepted, "rejected")
        .when(is_first, "loaded")
        .otherwise("resent")
        .alias("status"),
        when(~is_accepted, col("status")).alias("reason"),
        when(is_first, col("records")).otherwise(0).alias("records"),
    )
