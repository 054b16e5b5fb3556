"""Grid salting that distributes the left join of a hot request id across tasks.

Adaptive execution can't split the right side of a left outer join, the second of two joins on the
same key, or a streaming join, so a placeholder id or a retry storm would land in one task. Each
hot id gets a salt grid with one axis per side of the join (the "shares" scheme of Afrati and
Ullman, 2010). A row gets one salt on its own side's axis and is replicated along the others, so
that every combination of rows is joined in exactly one cell. All other ids have a single cell.

A left row must be emitted as unmatched exactly once, and only if none of its replicas matches.
Salt 0 of a split axis therefore also gets *witnesses*: marker rows whose timestamps represent all
rows on that axis. The replica with salt 0 is unmatched if and only if no witness matches it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zip_with,
)

from adweave.feeds import REQUEST_ID
from adweave.functions.times import window_start
from adweave.operators.cleaning import filter_not_null
from adweave.operators.skew import get_hot_key_threshold, broadcast_if_small, salt
from adweave.session import get_shuffle_partitions
from adweave.sinks.scratch import materialize


@dataclass(frozen=True)
class RequestSaltGrid:
    """Salt grids for the hot request ids, if any. Axis 0 is the left side of the join.

    Attributes:
        hot: The materialized output of ``hot_requests``, which may be of any size.
        longest: The maximum length of each axis.
    """

    hot: DataFrame | None = None
    longest: Sequence[int] = ()

    @classmethod
    def fit(
        cls, sides: Sequence[DataFrame], scratch_dir: str | None = None
    ) -> RequestSaltGrid:
        """Find the ids that would give one task too many rows, and size a grid for each."""
        # Check hashes first: usually no id is hot, and short hashes are faster to count than ids.
        # A hash collision can only cause an unnecessary exact count.
        hashed = [
            filter_not_null(df, REQUEST_ID).select(F.hash(REQUEST_ID)) for df in sides
        ]
        if not _find_oversized_requests([df.toDF(REQUEST_ID) for df in hashed]).count():
            return cls()
        return cls.of(materialize(hot_requests(sides), scratch_dir))

    @classmethod
    def of(cls, hot_ids: DataFrame) -> RequestSaltGrid:
        """Build the grid from materialized hot ids and their ``axis_lengths``."""
        lengths = hot_ids.select(posexplode("axis_lengths").alias("axis", "length"))
        axis_stats = sorted(
            lengths.groupBy("axis").agg(F.max("length"), F.count("*")).collect()
        )
        if not axis_stats:
            return cls()
        _, max_lengths, (id_count, *_) = zip(*axis_stats)
        return cls(broadcast_if_small(hot_ids, id_count), max_lengths)

    @property
    def cells(self) -> list[str]:
        """The salt columns ``spread`` adds to the join key: one per axis, none if no id is hot."""
        return [f"cell_{axis}" for axis in range(len(self.longest))]

    def spread(
        self,
        df: DataFrame,
        axis: int,
        time_col: str,
        join_window: timedelta | None = None,
    ) -> DataFrame:
        """Salt ``df`` on its own ``axis`` and replicate it along the other axes.

        Args:
            join_window: The length of the time range in which a left row can match, or None if
                that range has no lower bound.
        """
        if not self.cells:
            return df
        salt_col = self.cells[axis]
        num_salts = _axis_length(axis)
        with_lengths = self._with_axis_lengths(df)
        salted = with_lengths.withColumn(
            salt_col, pmod(salt(time_col), num_salts).cast("int")
        )
        if self._has_witnesses(axis):
            witnesses = self._with_axis_lengths(
                _get_bucket_boundary_times(
                    with_lengths.filter(num_salts > 1), time_col, join_window
                )
            )
            witnesses = witnesses.withColumns(
                {salt_col: lit(0), "is_witness": lit(True)}
            )
            salted = salted.unionByName(witnesses, allowMissingColumns=True)
        return self._copied(salted)

    def copy_to_all_cells(self, df: DataFrame) -> DataFrame:
        """Replicate ``df`` to every cell, for a join side that has no axis of its own."""
        return self._copied(self._with_axis_lengths(df)) if self.cells else df

    def settle(self, joined: DataFrame, axis: int, matched: Column) -> DataFrame:
        """Drop witness rows and redundant unmatched replicas after the left join to ``axis``."""
        if not self._has_witnesses(axis):
            return joined
        keep_row = when(matched, isnull("is_witness")).otherwise(
            col(self.cells[axis]) == 0
        )
        return joined.filter(keep_row).drop("is_witness")

    def _has_witnesses(self, axis: int) -> bool:
        return axis > 0 and bool(self.longest) and self.longest[axis] > 1

    def _with_axis_lengths(self, df: DataFrame) -> DataFrame:
        return df.join(self.hot.select(REQUEST_ID, "axis_lengths"), REQUEST_ID, "left")

    def _copied(self, df: DataFrame) -> DataFrame:
        """Replicate ``df`` along each axis for which it has no salt column yet."""
        for axis, salt_col in enumerate(self.cells):
            if salt_col not in df.columns:
                df = df.withColumn(
                    salt_col, explode(sequence(lit(0), _axis_length(axis) - 1))
                )
        return df.drop("axis_lengths")


def hot_requests(sides: Sequence[DataFrame]) -> DataFrame:
    """Return ``sizes`` and ``axis_lengths`` for ids whose join size exceeds the hot key threshold.

    The axis with the most rows per salt is repeatedly doubled until the cells are small enough.
    """
    spark = sides[0].sparkSession

    def double_busiest_axis(lengths: Column, _: Column) -> Column:
        rows_per_salt = zip_with("sizes", lengths, lambda size, length: size / length)
        busiest = array_position(rows_per_salt, array_max(rows_per_salt)) - 1
        return transform(
            lengths, lambda n, axis: when(axis == busiest, 2 * n).otherwise(n)
        )

    max_cells = lit(4 * get_shuffle_partitions(spark))
    target_cells = least(
        2 * col("joined_rows") / get_hot_key_threshold(spark), max_cells
    )
    iterations = sequence(lit(1), ceil(log2(target_cells)))
    lengths = aggregate(iterations, lit([1] * len(sides)), double_busiest_axis)
    return _find_oversized_requests(sides).select(
        REQUEST_ID, "sizes", lengths.alias("axis_lengths")
    )


def _find_oversized_requests(sides: Sequence[DataFrame]) -> DataFrame:
    """Find ids for which the product of the per-side row counts exceeds the hot key threshold.

    Counts are exact, since sampling would miss ids with few rows on each of several sides.
    """
    id_dfs = [
        df.select(REQUEST_ID, lit(axis).alias("axis")) for axis, df in enumerate(sides)
    ]
    counts = [count_if(col("axis") == axis) for axis in range(len(sides))]
    sizes = [greatest(count, lit(1.0)) for count in counts]
    return (
        filter_not_null(reduce(DataFrame.union, id_dfs), REQUEST_ID)
        .groupBy(REQUEST_ID)
        .agg(array(*sizes).alias("sizes"), math.prod(sizes).alias("joined_rows"))
        .filter(col("joined_rows") > get_hot_key_threshold(sides[0].sparkSession))
    )


def _axis_length(axis: int) -> Column:
    return coalesce(get("axis_lengths", axis), lit(1))


def _get_bucket_boundary_times(
    df: DataFrame, time_col: str, width: timedelta | None
) -> DataFrame:
    """Return each id's earliest and latest ``time_col`` in every bucket of length ``width``.

    A time range of that length includes the start or end of each bucket it overlaps. If it
    contains any of the id's timestamps, it therefore contains one of those returned here.
    """
    bucket = lit(0) if width is None else unix_micros(window_start(time_col, width))
    micros = unix_micros(time_col)
    times = filter_not_null(df, time_col).select(
        REQUEST_ID, bucket.alias("slot"), micros.alias("first"), micros.alias("last")
    )
    keys = [REQUEST_ID, "slot"]

    def aggregate_partition(batches):
        acc = None
        for batch in map(pa.table, batches):
            combined = batch if acc is None else pa.concat_tables([acc, batch])
            acc = combined.group_by(keys).aggregate([("first", "min"), ("last", "max")])
            columns = acc.select([*keys, "first_min", "last_max"]).columns
            acc = pa.table(columns, schema=batch.schema)
        if acc is not None:
            yield from acc.to_batches()

    if df.isStreaming:
        # A streaming aggregation would delay a bucket's witnesses until the watermark passes it.
        bounds = times.mapInArrow(aggregate_partition, times.schema)
    else:
        bounds = times.groupBy(keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    boundary_times = array(timestamp_micros("first"), timestamp_micros("last"))
    return bounds.select(REQUEST_ID, explode(boundary_times).alias(time_col))
