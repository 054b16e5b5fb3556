"""Parquet tables with atomic, idempotent writes.

Spark writes to a hidden staging directory, which is then committed by renaming it to
``<table>/write=<number>-<kind>-<write id>``. As a result, readers never see a partial write, a
write whose id is already committed is skipped, and batch and streaming jobs can share a table.
The file system must support atomic directory renames.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_count,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from adweave.session import with_cloned_session
from adweave.sinks.folders import Location
from adweave.sinks.scratch import new_scratch_path

log = logging.getLogger("adweave.tables")

UPDATED_TS = "updated_ts"

# The upsert key used by ``Table.revise``. It is dropped on read.
REVISION_KEY = "revision_key"

_APPEND = "append"
_REPLACE = "replace"
_PARTITIONS = "partitions"
_REVISE = "revise"
_REVISED_KEYS = "_revised/keys"
_WRITE_ID = re.compile(r"[\w.-]+", re.ASCII)
_SCHEMA_FILE = "_schema.json"
_ROW_COUNT_FILE = "_row_count.json"

# Rows whose partition value isn't a valid directory name go to the null partition. The original
# value is preserved in a column named after the partition column, with this prefix.
_UNSAFE_VALUE_PREFIX = "unnamed__"
_MAX_NAME_BYTES = 255

# Characters that are percent-encoded to three bytes in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


class _Write(NamedTuple):
    number: int
    kind: str
    write_id: str

    @property
    def folder(self) -> str:
        return f"write={self.number:010d}-{self.kind}-{self.write_id}"

    @classmethod
    def of_folder(cls, name: str) -> _Write:
        number, kind, write_id = name.removeprefix("write=").split("-", 2)
        return cls(int(number), kind, write_id)


class Table:
    """A directory of committed Parquet writes, optionally partitioned by one column.

    Each written row gets an ``updated_ts`` timestamp. Write methods are no-ops if their
    ``write_id`` is already committed; without one, every call is a new write. They return the id.

    Args:
        gather: Whether to rebalance by the partition column to reduce the number of output files.
            Not worth the shuffle if each task already writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.partition_by = partition_by
        self._gather = gather
        self._own_versions: list[Location] = []

    def exists(self) -> bool:
        return self._last_write() is not None

    def holds(self, write_id: str) -> bool:
        return bool(self._writes(write_id))

    def write_ids(self, current_only: bool = False) -> list[str]:
        """Return write ids, oldest first. ``current_only`` starts at the last full overwrite."""
        writes = self._writes()
        return [
            write.write_id
            for write in (_get_active_writes(writes) if current_only else writes)
        ]

    def superseded(self) -> list[str]:
        """Return paths of old versions, which new readers don't need and their owner may delete."""
        writes = self._writes()
        return [
            f"{self.location}/{write.folder}"
            for write in writes[: -len(_get_active_writes(writes))]
        ]

    def known_row_count(self) -> int | None:
        """Return the row count if there is exactly one active write and it recorded a count."""
        writes = _get_active_writes(self._writes())
        if len(writes) != 1:
            return None
        count_file = self.location / f"{writes[0].folder}/{_ROW_COUNT_FILE}"
        return count_file.read_json() if count_file.exists() else None

    def append(
        self,
        df: DataFrame,
        write_id: str | None = None,
        order_by: Sequence[Column] = (),
    ) -> str:
        """Append ``df``, optionally sorted by ``order_by`` within each partition."""
        return self._write(df, _APPEND, write_id, order_by)

    def replace(
        self,
        df: DataFrame,
        write_id: str | None = None,
        order_by: Sequence[Column] = (),
        counted: bool = False,
    ) -> str:
        """Overwrite the table with ``df``. In-flight reads of the old version are unaffected.

        Args:
            counted: Whether to record the row count during the write, for ``known_row_count``.
        """
        return self._write(df, _REPLACE, write_id, order_by, counted=counted)

    def revise(
        self, df: DataFrame, keys_df: DataFrame, write_id: str | None = None
    ) -> str:
        """Replace rows whose ``revision_key`` is in ``keys_df`` with ``df`` (merge-on-read)."""
        return self._write(df, _REVISE, write_id, revised_keys=keys_df)

    def fold(self) -> None:
        """Compact the current rows into one new version, so reads don't have to merge revisions."""
        self._write(
            self._rows_of(self._writes()), _REPLACE, None, stamp=col(UPDATED_TS)
        )

    def replace_partitions(self, df: DataFrame, write_id: str | None = None) -> str:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.location} isn't partitioned")
        return self._write(df, _PARTITIONS, write_id)

    def drop_old_versions(self, keep: int) -> None:
        """Delete the versions this instance wrote with ``replace``, except the latest ``keep``."""
        while len(self._own_versions) > max(keep, 1):
            self._own_versions.pop(0).remove()

    def read(self, write_id: str | None = None, stamped: bool = False) -> DataFrame:
        """Read the current snapshot or a single write. ``stamped`` includes ``updated_ts``."""
        df = self._rows_of(self._writes(write_id)).drop(REVISION_KEY)
        return df if stamped else df.drop(UPDATED_TS)

    def read_stream(self) -> DataFrame:
        """Stream every row ever appended to an unpartitioned table."""
        if self.partition_by:
            raise ValueError(
                f"{self.location} is partitioned and can't be read as a stream"
            )
        reader = self.spark.readStream.schema(self._schema(self._last_write()))
        return reader.option("recursiveFileLookup", True).parquet(str(self.location))

    def _rows_of(self, writes: list[_Write]) -> DataFrame:
        writes = _get_active_writes(writes)
        schema = self._schema(writes[-1] if writes else None)
        reader = self.spark.read.schema(schema).option("basePath", str(self.location))
        df = reader.parquet(*self._visible_folders(writes))
        if revisions := [write for write in writes[1:] if write.kind == _REVISE]:
            key_paths = [
                f"{self.location}/{write.folder}/{_REVISED_KEYS}" for write in revisions
            ]
            key_schema = StructType([schema[REVISION_KEY]]).add("revised_by", "long")
            keys_df = self.spark.read.schema(key_schema).parquet(
                *key_paths, recursiveFileLookup=True
            )
            is_later = col("revised_by") > substring_index("write", "-", 1).cast(
                "bigint"
            )
            same_key = df[REVISION_KEY] == keys_df[REVISION_KEY]
            df = df.join(keys_df, same_key & is_later, "left_anti")
        df = df.select(*schema.names)
        for name in schema.names:
            if name.startswith(_UNSAFE_VALUE_PREFIX):
                df = _decode_unsafe_partition_values(
                    df, name.removeprefix(_UNSAFE_VALUE_PREFIX)
                )
        return df

    def _writes(self, write_id: str | None = None) -> list[_Write]:
        """List all committed writes, oldest first, or only the one with ``write_id``."""
        if write_id is not None and not _WRITE_ID.fullmatch(write_id):
            raise ValueError(
                f"a write id takes letters, digits, '_', '.' and '-': {write_id!r}"
            )
        writes = map(_Write.of_folder, self.location.names(f"write=*{write_id or ''}"))
        return [write for write in writes if write_id in (None, write.write_id)]

    def _last_write(self) -> _Write | None:
        name = self.location.last_name("write=*")
        return _Write.of_folder(name) if name else None

    def _schema(self, write: _Write | None) -> StructType:
        if write is None:
            raise FileNotFoundError(f"no such write in {self.location}")
        return StructType.fromJson(
            (self.location / f"{write.folder}/{_SCHEMA_FILE}").read_json()
        )

    def _visible_folders(self, writes: list[_Write]) -> list[str]:
        visible_paths: list[str] = []
        overwritten: set[str] = set()
        for write in reversed(writes):
            path = f"{self.location}/{write.folder}"
            if overwritten or write.kind == _PARTITIONS:
                partitions = {
                    name for name in Location(self.spark, path).names() if "=" in name
                }
                visible_paths += [f"{path}/{name}" for name in partitions - overwritten]
                if write.kind == _PARTITIONS:
                    overwritten |= partitions
            else:
                visible_paths.append(path)
        return visible_paths

    def _write(
        self,
        df: DataFrame,
        kind: str,
        write_id: str | None,
        order_by: Sequence[Column] = (),
        revised_keys: DataFrame | None = None,
        stamp: Column | None = None,
        counted: bool = False,
    ) -> str:
        if write_id is None:
            write_id = uuid4().hex
        elif self.holds(write_id):
            log.info("%s already holds %s", self.location, write_id)
            return write_id

        stamp = current_timestamp() if stamp is None else stamp
        output_df = self._arrange(df, order_by).withColumn(UPDATED_TS, stamp)
        if counted:
            # Observe after the last shuffle so that retried tasks aren't double-counted.
            observation = Observation()
            output_df = with_cloned_session(output_df).observe(
                observation, count("*").alias("rows")
            )
        last_write = self._last_write()
        write = _Write(last_write.number + 1 if last_write else 0, kind, write_id)
        target_dir = self.location / write.folder
        staging_dir = target_dir.draft()
        try:
            output_df.write.parquet(str(staging_dir), partitionBy=self.partition_by)
            if revised_keys is not None:
                revised_by = lit(write.number).cast("bigint").alias("revised_by")
                versioned_keys_df = revised_keys.select(REVISION_KEY, revised_by)
                versioned_keys_df.write.parquet(f"{staging_dir}/{_REVISED_KEYS}")
            # Save the schema: empty writes have no data files, and partition paths carry no type.
            (staging_dir / _SCHEMA_FILE).write_json(output_df.schema.jsonValue())
            if counted:
                (staging_dir / _ROW_COUNT_FILE).write_json(observation.get["rows"])
            target_dir.publish(staging_dir)
        except Exception:
            staging_dir.remove()
            raise
        log.info("wrote %s", target_dir)
        if kind == _REPLACE:
            self._own_versions.append(target_dir)
        return write_id

    def _arrange(self, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        partition_col = self.partition_by
        if partition_col and isinstance(df.schema[partition_col].dataType, StringType):
            df = encode_unsafe_partition_values(df, partition_col)
        if order_by:
            return (
                df.orderBy(partition_col, *order_by)
                if partition_col
                else df.orderBy(*order_by)
            )
        # Unlike repartition, rebalance can split a skewed partition across multiple tasks.
        return (
            df.hint("rebalance", partition_col)
            if partition_col and self._gather
            else df
        )


def output_table(
    spark: SparkSession, out_dir: str | None, name: str, **table_options
) -> Table:
    """Return table ``name`` under ``out_dir``, defaulting to a new shared scratch directory."""
    return Table(spark, f"{out_dir or new_scratch_path(spark)}/{name}", **table_options)


def _get_active_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes from the last full overwrite onward."""
    overwrite_indices = [i for i, write in enumerate(writes) if write.kind == _REPLACE]
    return writes[max(overwrite_indices, default=0) :]


def encode_unsafe_partition_values(df: DataFrame, partition_col: str) -> DataFrame:
    """Move partition values that are unsafe as directory names to a separate column.

    Spark reads an empty partition value back as null, and fails to write a very long one.
    """
    value = col(partition_col)
    name_bytes = (
        len(f"{partition_col}=")
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
    )
    is_safe = (
        (value != "")
        & (name_bytes <= _MAX_NAME_BYTES)
        & ~value.contains("\0")
        & (value != "__HIVE_DEFAULT_PARTITION__")
    )
    return df.withColumns(
        {
            partition_col: when(is_safe, value),
            _UNSAFE_VALUE_PREFIX + partition_col: when(~is_safe, value),
        }
    )


def _decode_unsafe_partition_values(df: DataFrame, partition_col: str) -> DataFrame:
    """Restore unsafe values, reading the null partition separately to keep partition pruning."""
    decoded_df = df.filter(isnull(partition_col)).withColumn(
        partition_col, col(_UNSAFE_VALUE_PREFIX + partition_col)
    )
    return (
        df.filter(isnotnull(partition_col))
        .unionByName(decoded_df)
        .drop(_UNSAFE_VALUE_PREFIX + partition_col)
    )
