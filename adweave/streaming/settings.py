"""Spark configuration applied when starting streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adweave.session import estimate_partition_count
from adweave.sinks.folders import Location

_MIN_INPUT_BYTES_PER_STATE_PARTITION = 512 << 10

_STREAMING = "org.apache.spark.sql.execution.streaming"

# These optimizer rules prune a source from any batch in which it has no new data. That can change
# the columns a join retains, making them incompatible with its checkpointed state schema.
_EXCLUDED_RULES = (
    "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
    "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation",
)

# Keep state on executor disks and upload only the changelog for each batch.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, the default checkpoint file manager spawns a process for each rename,
# and Hadoop already writes checksums.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def stream_settings(
    checkpoint_dir: Location, total_bytes: int | None
) -> dict[str, str]:
    """Return Spark settings for queries that read ``total_bytes`` of input (None if unbounded).

    Uses the RocksDB state store regardless of size, unless the session sets another provider.
    """
    spark = checkpoint_dir.spark
    excluded_rules = spark.conf.get("spark.sql.optimizer.excludedRules", "")
    defaults = {
        # Merge session windows before the shuffle to reduce skew from hot user keys.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **_ROCKSDB_SETTINGS,
        **(
            _LOCAL_CHECKPOINT_SETTINGS if checkpoint_dir.uri.startswith("file:") else {}
        ),
    }
    return {
        "spark.sql.optimizer.excludedRules": ",".join(
            [*_EXCLUDED_RULES, excluded_rules]
        ),
        "spark.sql.shuffle.partitions": str(
            _estimate_state_partitions(spark, total_bytes)
        ),
        **{key: spark.conf.get(key, value) for key, value in defaults.items()},
    }


def _estimate_state_partitions(spark: SparkSession, total_bytes: int | None) -> int:
    """Estimate the number of state partitions from the input size.

    Each partition writes several files per batch, and adaptive execution can't coalesce them.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if total_bytes is None:
        return shuffle_partitions
    cores = spark.sparkContext.defaultParallelism
    size_based_cap = 1 + total_bytes // _MIN_INPUT_BYTES_PER_STATE_PARTITION
    return max(
        estimate_partition_count(total_bytes),
        min(shuffle_partitions, cores, size_based_cap),
    )
