"""Required Spark configuration and SparkSession helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    # Feed timestamps are timezone-naive UTC. All dates and hours in the results are also UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default type, this has statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across a job's streaming queries and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs run unattended and do not need the Spark UI; the event log has the same information.
    "spark.ui.enabled": "false",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 64 << 20
_MAX_PARTITIONS = 100_000


def session_builder(app_name: str = "adweave") -> SparkSession.Builder:
    """Return a builder with the settings that must be applied before the session starts."""
    return SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to ``spark``. All readers call this automatically."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    if is_local(spark):
        for key, value in _local_defaults(spark).items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        # One listing task per directory is only worthwhile on a cluster.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # A small result can span many partition directories, which one task would write serially.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }


def estimate_partition_count(input_bytes: int) -> int:
    """Estimate the partitions needed to shuffle ``input_bytes`` of stored data without spilling."""
    return min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial partition count for batch shuffles."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count for large input. AQE coalesces small partitions."""
    if estimate_partition_count(input_bytes) > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, estimate_partition_count(input_bytes))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_cloned_session(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a clone of its session with the same settings.

    In Spark 4.1, using an ``Observation`` makes a session unserializable, so models trained in it
    fail at prediction time. Observing in a clone keeps the caller's session usable.
    """
    spark = df.sparkSession
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_jdf = dataset_cls.ofRows(
        spark._jsparkSession.cloneSession(), df._jdf.logicalPlan()
    )
    return DataFrame(cloned_jdf, spark)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
