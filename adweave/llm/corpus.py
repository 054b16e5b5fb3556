"""Corpus table readers and shared helpers for holdout splits, sampling and materialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from adweave.session import configure, scale_shuffle_partitions, scoped_settings
from adweave.sinks.scratch import materialize
from adweave.sources.tables import get_stored_bytes, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_HELD_OUT_FOLD = 2
_BATCH_BYTES = 7 << 19
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each histogram bucket in ``approx_top_k`` spans about 4% of its ranking value.
_LEVELS_PER_DOUBLING = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``: ``documents``, ``labels`` or ``embeddings``."""
    scale_shuffle_partitions(
        configure_small_batches(configure(spark)),
        get_stored_bytes(spark, data_dir, [name]),
    )
    return spark.read.parquet(table_path(data_dir, name))


def configure_small_batches(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to about one text block, since several copies of each are held in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return spark


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the sanitized ``text`` and the given ``columns`` for processing in Python workers."""
    configure_small_batches(docs.sparkSession)
    return docs.select(sanitize_text().alias("text"), *columns)


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` excluded from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(_HELD_OUT_FOLD)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


def approx_top_k(df: DataFrame, rank_by: Column, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` rows, preferring high values of ``rank_by``, which must be positive.

    ``orderBy().limit()`` would send that many rows from every partition to a single task. Instead,
    this builds a log-scale histogram of about a thousand buckets and selects whole buckets in
    descending order, skipping any that would exceed the limit.
    """
    bucket = floor(log2(rank_by) * _LEVELS_PER_DOUBLING)
    selected_buckets, remaining = [], max_rows
    for bucket_id, row_count in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        if row_count <= remaining:
            selected_buckets.append(bucket_id)
            remaining -= row_count
    return df.filter(bucket.isin(selected_buckets))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample nearly ``max_rows`` rows by the hash of ``key``, or return all rows if within the limit."""
    return approx_top_k(df, 1 / (shiftrightunsigned(xxhash64(key), 1) + 1.0), max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels``, join them to their texts and deduplicate."""
    sampled_labels = bounded_sample(labels, "doc_id", max_rows)
    return (
        select_texts(docs, "doc_id")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
