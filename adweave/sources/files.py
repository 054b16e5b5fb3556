"""Landing directories, where producers deliver a feed's raw JSON and CSV files.

The readers scan a directory recursively and decompress files as needed. Spark skips zero-byte
files and names starting with ``_`` or ``.``, so a producer can upload under such a name and then
rename the file.
"""

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    repeat,
    replace,
    rtrim,
    split,
    struct,
    substring_index,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from adweave.feeds import LANDED_AT, Feed
from adweave.session import configure
from adweave.sinks.folders import Location
from adweave.sinks.scratch import materialize
from adweave.sources.parsers import parse_csv_lines, parse_files

# File extensions that Spark decompresses automatically.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def read_folder(
    spark: SparkSession, input_dir: str, feed: Feed, streaming: bool = False, **options
) -> DataFrame:
    """Read a feed's raw text from ``input_dir``, for use with ``parse_folder``.

    CSV is read line by line so that large files can be split across tasks. A JSON array can only
    be validated as a whole. Any ``options`` are passed to the Spark reader.
    """
    if feed.file_format == "json":
        return read_whole_files(spark, input_dir, streaming, **options).select(
            "file_id", "content"
        )
    return _read_text(spark, input_dir, streaming, lineSep="\n", **options).select(
        _file_id(),
        col("_metadata.file_block_start").alias("block"),
        rtrim("value", lit("\r")).alias("line"),
        (octet_length("value") + 1).alias("line_bytes"),
        when(
            ~col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN),
            col("_metadata.file_size"),
        ).alias("file_bytes"),
    )


def parse_folder(raw_df: DataFrame, feed: Feed, scratch_dir: str) -> DataFrame:
    """Parse ``read_folder`` output, or one batch of it, into the ``parsers.parse_files`` format.

    CSV takes two passes. A cheap first pass finds each file's first line and is materialized in
    ``scratch_dir``. The second parses the lines of the files that have the expected header.
    """
    if feed.file_format == "json":
        return parse_files(raw_df, feed)

    is_header = col("line") == feed.header
    # Lines within a block are read in file order.
    indexed_df = raw_df.withColumn(
        "place", struct("block", monotonically_increasing_id())
    )
    # The line reader silently strips a byte-order mark (BOM). Detect it as three bytes that are
    # unaccounted for, or two if the file has no trailing newline.
    has_bom = F.max("file_bytes") - F.sum("line_bytes") >= 2
    first_line = concat(when(has_bom, "\ufeff").otherwise(""), min_by("line", "place"))
    headers_df = indexed_df.groupBy("file_id").agg(
        first_line.alias("line"), count_if(is_header).cast("int").alias("headers")
    )
    headers_df = materialize(headers_df, scratch_dir)
    body_df = raw_df.filter(~is_header).join(
        headers_df.filter(~is_header), "file_id", "left_anti"
    )

    # Validate each header as a standalone file. Repeated headers are treated as ordinary records.
    header_text = when(is_header, repeat(lit(f"{feed.header}\n"), "headers"))
    header_text = header_text.otherwise(concat("line", lit("\n")))
    validated_df = parse_files(
        headers_df.select("file_id", header_text.alias("content")), feed
    )
    records_df = parse_csv_lines(body_df.select("file_id", "line"), feed)
    return validated_df.unionByName(records_df, allowMissingColumns=True)


def read_whole_files(
    spark: SparkSession, input_dir: str, streaming: bool = False, **options
) -> DataFrame:
    """Read one row per file, using the file archive schema."""
    return _read_text(spark, input_dir, streaming, wholetext=True, **options).select(
        _file_id(),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time").alias(LANDED_AT),
        col("value").alias("content"),
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a batch DataFrame, including empty files."""
    paths = pa.array(df.inputFiles(), pa.string())
    return df.sparkSession.createDataFrame(pa.table({"path": paths}))


def find_empty_files(listing_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return listed files with no rows in ``scanned_df``, with id, name and empty ``content``."""
    file_name = substring_index("path", "/", -1)
    file_columns = {
        "file_id": _file_id("path"),
        "file_name": file_name,
        "content": lit(""),
    }
    files_df = listing_df.withColumns(file_columns)
    return files_df.join(scanned_df.select("file_id"), "file_id", "left_anti").drop(
        "path"
    )


def with_empty_files(
    parsed_df: DataFrame, listing_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add an 'unreadable' row for each empty listed file to the materialized ``parsed_df``."""
    empty_files_df = find_empty_files(
        listing_df, parsed_df.filter(isnotnull("status"))
    ).select("file_id")
    status_df = empty_files_df.withColumns(
        {"status": lit("unreadable"), "is_record": lit(False)}
    )
    return parsed_df.unionByName(status_df, allowMissingColumns=True)


def with_archive_metadata(restored: DataFrame) -> DataFrame:
    """Parse the archived ``file_id`` and landing time from ``restore_files`` file names."""
    landed_micros, file_id = [
        split("file_name", r"\.")[i].cast("bigint") for i in (0, 1)
    ]
    return restored.withColumns(
        {"file_id": file_id, LANDED_AT: timestamp_micros(landed_micros)}
    )


def restore_files(archive_df: DataFrame, feed: Feed, out_dir: str) -> None:
    """Write archived files with their original content to the new directory ``out_dir``.

    The directory is published atomically, so a stream watching its parent sees all files at once.
    Files are named by landing time and id, since the original names may be neither unique nor
    safe, and are grouped into one subdirectory per landing date.
    """
    target_dir = Location(archive_df.sparkSession, out_dir)
    staging_dir = target_dir.draft().make_folder()
    uri = staging_dir.arrow_uri
    extension = feed.file_format

    def write_files(batches):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(uri)
        # Use a unique temp path so that concurrent task attempts can't truncate each other's files.
        temp_path = f"{root}/_{uuid4().hex}"
        for batch in batches:
            for day in batch["day"].unique():
                file_system.create_dir(f"{root}/{day}")
            for day, name, content in zip(*batch.columns):
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{day}/{name}.{extension}")
            yield batch.select(["name"])

    name = concat_ws(".", unix_micros(LANDED_AT), "file_id")
    files_df = archive_df.select(
        to_date(LANDED_AT).alias("day"), name.alias("name"), "content"
    )
    written_df = files_df.mapInArrow(write_files, "name string")
    written_df.write.format("noop").mode("append").save()
    target_dir.publish(staging_dir)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that doesn't skip files over a week older than the latest file."""
    return spark.readStream.option("maxFileAge", "36500d")


def _read_text(
    spark: SparkSession, input_dir: str, streaming: bool, **options
) -> DataFrame:
    configure(spark)
    reader = file_stream_reader(spark) if streaming else spark.read
    return reader.load(input_dir, "text", recursiveFileLookup=True, **options)


def _file_id(path_col: str = "_metadata.file_path") -> Column:
    """Hash the normalized path, since Spark reports the same URI with either ``:/`` or ``:///``."""
    return xxhash64(replace(path_col, lit(":///"), lit(":/"))).alias("file_id")
