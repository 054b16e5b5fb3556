"""Ingestion and validation of source files.

Besides returning their result, these queries append an audit report to ``out_dir``, or to a new
directory under ``spark.checkpoint.dir``: the readers write to ``rejected_files``, and the checks
write to ``validation``, with one outcome per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from adweave.feeds import (
    BIDS,
    CONVERSIONS,
    EVENT_TIME,
    FEEDS,
    IMPRESSIONS,
    REQUEST_ID,
    Feed,
    Feeds,
)
from adweave.operators import validation
from adweave.session import run_in_parallel
from adweave.sinks.scratch import materialize, new_scratch_path, scratch_folder
from adweave.sinks.tables import Table, output_table
from adweave.sources import parsers
from adweave.sources.recovery import recover_records
from adweave.sources.tables import (
    read_archive,
    read_archive_chunks,
    read_archives,
    read_feeds,
)


def read_impression_files_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read typed impressions from JSON, rejecting files that aren't a single array of objects."""
    return _read_files(spark, data_dir, out_dir, IMPRESSIONS)


def read_conversion_files_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read typed clicks and conversions from CSV, rejecting files with a mismatched header."""
    return _read_files(spark, data_dir, out_dir, CONVERSIONS)


def read_bid_files_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read typed bids from CSV. A malformed age, price or time becomes null; the row is kept."""
    return _read_files(spark, data_dir, out_dir, BIDS)


def check_file_schemas(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's schema status and its missing and unexpected columns."""
    return parsers.inspect_files(files, feed).select(
        lit(feed.name).alias("feed"),
        "file_id",
        "status",
        "missing_columns",
        "unexpected_columns",
    )


def file_schema_check_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each source file's columns against the declared schema."""
    schema_checks = materialize(
        read_archives(spark, data_dir).map(check_file_schemas).union()
    )

    def count_feed_violations(feed: Feed) -> DataFrame:
        files = schema_checks.filter(col("feed") == feed.name)
        return validation.count_violations(files, feed, validation.file_rules(feed))

    _report_findings(Feeds.of(count_feed_violations).union(), out_dir)
    return schema_checks


def check_column_types(files: DataFrame, feed: Feed) -> DataFrame:
    """Count type mismatches and affected files per declared column."""
    schema = feed.file_columns
    expected_types = map_from_arrays(lit(list(schema)), lit(list(schema.values())))
    type_mismatches = parsers.parse_files(files, feed).select(
        "file_id", explode_outer("misfits").alias("column_name")
    )
    return (
        type_mismatches.filter(isnotnull("column_name"))
        .withColumn("expected_type", expected_types[col("column_name")])
        .groupBy(lit(feed.name).alias("feed"), "column_name", "expected_type")
        .agg(count("*").alias("violations"), count_distinct("file_id").alias("files"))
    )


def file_type_check_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the source values that an unvalidated read would silently coerce or drop."""
    type_checks = materialize(
        _read_all_archive_chunks(spark, data_dir).map(check_column_types).union()
    )
    _report_findings(type_checks.withColumn("rule", lit("type_mismatches")), out_dir)
    return type_checks


def null_report_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count nulls per feed column before cleaning, omitting columns with no nulls."""
    null_counts = materialize(
        read_feeds(spark, data_dir).map(validation.null_counts).union()
    )
    finding_columns = {"rule": lit("null_values"), "violations": col("null_count")}
    _report_findings(null_counts.withColumns(finding_columns), out_dir)
    return null_counts


def feed_validation_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job's schema, type and null checks on the files and return the findings."""
    parsed = _read_all_archive_chunks(spark, data_dir).map(parsers.parse_files)
    findings = materialize(parsed.map(validation.findings_in).union().drop("row_count"))
    _report_findings(findings, out_dir)
    return findings


def recover_files(
    files: DataFrame, feed: Feed, records: Table, audit_table: Table
) -> None:
    """Recover rows from rejected files into ``records`` and log the files in ``audit_table``.

    Each append skips files already in its table, so the operation is idempotent and resumable.
    """

    def filter_new_files(table: Table, df: DataFrame) -> DataFrame:
        return df.join(table.read(), "file_id", "left_anti") if table.exists() else df

    with scratch_folder(files.sparkSession) as scratch_dir:
        new_files = filter_new_files(audit_table, files).withColumn(
            "text", col("content")
        )
        rejected = materialize(parsers.rejected_files(new_files, feed), scratch_dir)
        if audit_table.exists() and rejected.isEmpty():
            return
        pending_files = filter_new_files(records, rejected).withColumnRenamed(
            "text", "content"
        )
        records.append(recover_records(pending_files, feed))
        counts = records.read().groupBy("file_id").agg(count("*").alias("records"))
        audit_table.append(
            rejected.drop("text").join(counts, "file_id", "left").fillna({"records": 0})
        )


def rejected_file_recovery_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover records from CSV files with mismatched columns and from truncated JSON files."""
    out_dir = out_dir or new_scratch_path(spark)

    def recover_feed(feed: Feed) -> DataFrame:
        records = output_table(spark, out_dir, f"recovered_{feed.name}")
        audit_table = output_table(spark, out_dir, f"rejected_{feed.archive}")
        recover_files(read_archive(spark, data_dir, feed), feed, records, audit_table)
        null_count = sum(isnull(column).cast("int") for column in feed.columns)
        common_columns = [
            "file_id",
            REQUEST_ID,
            "user_id",
            "ad_campaign_id",
            EVENT_TIME,
        ]
        return records.read().select(
            lit(feed.name).alias("feed"),
            *common_columns,
            null_count.alias("null_columns"),
        )

    return Feeds(*run_in_parallel(spark, recover_feed, FEEDS)).union()


def _read_files(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    files = read_archive(spark, data_dir, feed)
    rejected = parsers.rejected_files(files, feed).withColumn("feed", lit(feed.name))
    output_table(spark, out_dir, "rejected_files").append(rejected.hint("rebalance"))
    return parsers.read_records(read_archive_chunks(spark, data_dir, feed), feed)


def _read_all_archive_chunks(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds.of(lambda feed: read_archive_chunks(spark, data_dir, feed))


def _report_findings(findings: DataFrame, out_dir: str | None) -> None:
    validation.report(
        findings, output_table(findings.sparkSession, out_dir, "validation")
    )
