"""Publish tables in any format the cluster supports, for consumers that don't use this library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StringType, StructType

from adweave.sinks.tables import UPDATED_TS, encode_unsafe_partition_values

# Formats where an overwrite commits a new table version without deleting existing files.
VERSIONED_FORMATS = ("delta", "iceberg", "paimon")


class Publisher:
    """Publishes full tables using the Spark writer for ``table_format``.

    Overwriting a plain file format such as ORC deletes the target directory's contents, so it is
    allowed only for paths created by this instance; any other existing path raises an error. To
    publish on a schedule, use a versioned format or a new path for each run.
    """

    def __init__(self, table_format: str) -> None:
        self._format = table_format
        self._own_places: set[str] = set()

    def publish(
        self, df: DataFrame, path: str, partition_by: str | None = None
    ) -> StructType:
        """Overwrite ``path`` with ``df`` plus an update timestamp, and return the read schema.

        String partition values that are unsafe as directory names go to the null partition and
        are preserved in a separate column.
        """
        if partition_by and isinstance(df.schema[partition_by].dataType, StringType):
            df = encode_unsafe_partition_values(df, partition_by)
        updated_ts = (
            col(UPDATED_TS) if UPDATED_TS in df.columns else current_timestamp()
        )
        output_df = df.withColumn(UPDATED_TS, updated_ts)
        can_overwrite = (
            path in self._own_places or self._format.lower() in VERSIONED_FORMATS
        )
        output_df.hint("rebalance", *filter(None, [partition_by])).write.save(
            path,
            self._format,
            "overwrite" if can_overwrite else "errorifexists",
            partition_by,
            partitionOverwriteMode="static",
        )
        self._own_places.add(path)
        return output_df.schema
