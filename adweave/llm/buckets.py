"""Pairwise comparison of rows within buckets, and grouping of matches into connected components.

Candidate pairs are generated only inside tasks, in bounded chunks. An oversized bucket is split
into tiles that together cover each of its pairs exactly once, so no task gets an unbounded group
and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from adweave.llm.arrays import (
    offsets_to_run_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
    run_sums,
)
from adweave.llm.corpus import store
from adweave.operators.components import connected_components
from adweave.operators.skew import lookup_join
from adweave.session import get_shuffle_partitions

TILE_ROWS = 512

# A row's role in its tile's pairs: left side only, either side, or right side only.
_FIRST, _EITHER, _SECOND = range(3)

_PAIRS_PER_CHUNK = 1 << 19


def assign_tiles(
    members: DataFrame, scratch_dir: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign ``members`` to tiles with at most about ``tile_rows`` rows per side.

    Args:
        members: ``bucket``, ``vertex`` (both long), ``is_visitor`` and any extra columns. Visitors
            are probe-only: they pair with the bucket's other rows (hosts), but not with each other.
        scratch_dir: Temporary directory that must exist until the result has been consumed.

    Returns:
        The rows with ``tile`` and ``role`` added. Rows in oversized buckets are replicated.
    """
    sizes = members.groupBy("bucket").agg(
        count_if(~col("is_visitor")).alias("hosts"),
        count_if("is_visitor").alias("visitors"),
    )
    oversized_df = store(
        sizes.filter(col("hosts") + col("visitors") > tile_rows), scratch_dir
    )

    # Visitor blocks are numbered after host blocks. A bucket within the size limit is one block.
    host_blocks = greatest(ceil(col("hosts") / tile_rows), lit(1))
    visitor_blocks = zeroifnull(ceil(col("visitors") / tile_rows))
    salt = xxhash64("vertex")
    is_visitor = col("is_visitor")
    block_id = when(
        is_visitor & (visitor_blocks > 0), host_blocks + pmod(salt, visitor_blocks)
    )
    blocks_to_compare = host_blocks + when(is_visitor, 0).otherwise(visitor_blocks)
    exploded_df = members.join(oversized_df, "bucket", "left").select(
        *members.columns,
        block_id.otherwise(pmod(salt, host_blocks)).alias("own"),
        explode(sequence(lit(0), blocks_to_compare - 1)).alias("other"),
    )
    own, other = col("own"), col("other")
    is_second = is_visitor | (other < own)
    tile = when(is_second, shiftleft(other, 32) + own).otherwise(
        shiftleft(own, 32) + other
    )
    role = when(is_second, _SECOND).when(other == own, _EITHER).otherwise(_FIRST)
    return exploded_df.withColumns({"tile": tile, "role": role}).drop(
        "own", "other", "is_visitor"
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete tiles, suitable for ``iter_tile_pairs``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            rows = pa.concat_batches([pending, batch]) if pending else batch
            last_tile_start = _tile_offsets(rows)[-2]
            pending = rows[last_tile_start:]
            if last_tile_start:
                yield func(rows[:last_tile_start])
        if pending:
            yield func(pending)

    # Use a fixed partition count, since a small input can still generate many pairs.
    shuffled_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "bucket", "tile"
    )
    return shuffled_df.sortWithinPartitions("bucket", "tile", "role").mapInArrow(
        process_partition, schema
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of the candidate pairs, in chunks."""
    offsets = _tile_offsets(tiles)
    roles = tiles["role"].to_numpy()
    tile_ids = offsets_to_run_ids(offsets)
    rows = np.arange(len(roles))
    right_starts = offsets[:-1] + run_sums(roles == _FIRST, offsets)
    starts = np.maximum(rows + 1, right_starts[tile_ids])
    num_pairs = np.where(roles == _SECOND, 0, offsets[1:][tile_ids] - starts)
    for chunk in chunk_slices(num_pairs, _PAIRS_PER_CHUNK):
        yield np.repeat(rows[chunk], num_pairs[chunk]), concat_ranges(
            starts[chunk], num_pairs[chunk]
        )


def _tile_offsets(tiles: pa.RecordBatch) -> np.ndarray:
    return np.union1d(
        *[run_offsets(tiles[key].to_numpy()) for key in ("bucket", "tile")]
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find ``roots`` of linked rows in place, so one edge per row is enough."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def with_component_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``least_id`` in each vertex's connected component."""
    component = coalesce("component", "vertex")
    labelled_df = vertices.join(connected_components(edges), "vertex", "left")
    labelled_df = labelled_df.withColumn("component", component)
    min_ids_df = labelled_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(labelled_df, min_ids_df, ["component"]).drop("component")
