"""Readers for feeds stored as Parquet in a data directory: parsed rows and raw file archives."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from adweave.feeds import LANDED_AT, Feed, Feeds
from adweave.session import (
    configure,
    scale_shuffle_partitions,
    estimate_partition_count,
)
from adweave.sinks.folders import Location
from adweave.sources.files import file_stream_reader
from adweave.sources.parsers import cut_long_files

_ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, content string"
)
_TEXT_BYTES_PER_STORED_BYTE = 4


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_stored_bytes(spark: SparkSession, data_dir: str, names: Iterable[str]) -> int:
    return sum(Location(spark, table_path(data_dir, name)).size() for name in names)


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, streaming: bool = False
) -> DataFrame:
    """Read a feed's declared columns and ``landed_at``. Naive timestamps are read as UTC."""
    return _read(
        spark, data_dir, feed.table, f"{feed.schema}, {LANDED_AT} timestamp", streaming
    )


def read_selected_feeds(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in feeds]


def read_feeds(spark: SparkSession, data_dir: str, streaming: bool = False) -> Feeds:
    return Feeds.of(lambda feed: read_feed(spark, data_dir, feed, streaming))


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived files, one row per file, with the full text in ``content``."""
    return _repartition_for_parsing(
        _read(spark, data_dir, feed.archive, _ARCHIVE_SCHEMA), data_dir, feed, "file_id"
    )


def read_archive_chunks(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read ``file_id`` and ``content`` for parsing, splitting large CSV files into chunks."""
    files_df = _read(spark, data_dir, feed.archive, _ARCHIVE_SCHEMA)
    chunks_df = cut_long_files(files_df.select("file_id", "content"), feed)
    return _repartition_for_parsing(chunks_df, data_dir, feed, "file_id", "piece").drop(
        "piece"
    )


def read_archives(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.of(lambda feed: read_archive(spark, data_dir, feed))


def _repartition_for_parsing(
    files_df: DataFrame, data_dir: str, feed: Feed, *keys: str
) -> DataFrame:
    """Repartition to even out skewed scan tasks, since parsing costs far more than a shuffle."""
    spark = files_df.sparkSession
    stored_bytes = get_stored_bytes(spark, data_dir, [feed.archive])
    num_partitions = estimate_partition_count(
        _TEXT_BYTES_PER_STORED_BYTE * stored_bytes
    )
    return files_df.repartition(
        max(spark.sparkContext.defaultParallelism, num_partitions), *keys
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: str, streaming: bool = False
) -> DataFrame:
    configure(spark)
    if streaming:
        # File streams treat a plain path as a directory. A glob can also match a single file.
        return (
            file_stream_reader(spark)
            .schema(schema)
            .parquet(table_path(data_dir, f"{{{name}}}"))
        )
    scale_shuffle_partitions(spark, get_stored_bytes(spark, data_dir, [name]))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
