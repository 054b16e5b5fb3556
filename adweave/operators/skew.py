"""Utilities for detecting and handling data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from adweave.sinks.scratch import materialize

# Session setting: a key with more rows than this is spread over several tasks.
HOT_ROWS_SETTING = "spark.adweave.hotKeyRows"
_DEFAULT_HOT_ROWS = 20_000

# Maximum number of hot keys to broadcast. Larger sets use a regular join.
_MAX_BROADCAST_KEYS = 500_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if its ``row_count`` is within the broadcast limit."""
    return broadcast(keys_df) if row_count <= _MAX_BROADCAST_KEYS else keys_df


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the values of ``keys`` that have too many rows for one task, if any.

    Hot keys affect only how work is distributed across tasks, never query results.
    """

    keys: Sequence[str]
    hashes: DataFrame | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ) -> HotKeys:
        """Detect hot keys by running a small job on a sample of the key columns of ``df``.

        A key with more than about ``max_rows`` rows is hot regardless of the session setting.
        """
        threshold = min(get_hot_key_threshold(df.sparkSession), max_rows)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        counts = (
            df.sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("hot_hash"))
            .count()
        )
        hot_hashes = counts.filter(col("count") > threshold * fraction).select(
            "hot_hash"
        )
        num_hot = hot_hashes.count()
        return cls(
            keys,
            broadcast_if_small(materialize(hot_hashes), num_hot) if num_hot else None,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        is_hot = xxhash64(*self.keys) == col("hot_hash")
        return df.join(self.hashes, is_hot, "anti"), df.join(
            self.hashes, is_hot, "semi"
        )


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` with the partition id, so duplicates across partitions get different salts.

    Unlike ``rand()``, this doesn't depend on row order, so a task retried after an executor
    failure sends every row to the same shuffle partition.
    """
    return xxhash64(*columns, spark_partition_id())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, using null-safe equality.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, which
    isn't the case when ``lookup`` was just aggregated on the join keys. Null-safe equality
    shuffles on expressions other than the bare keys, which keeps the join splittable.
    """
    aliases = {key: f"looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
