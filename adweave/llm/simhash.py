"""SimHash near-duplicate detection using a grid index on the popcounts of fingerprint segments.

Each of a fingerprint's 32 two-bit segments has 0, 1 or 2 bits set, which maps it to a point in 32
dimensions. The Manhattan distance between two points is at most the Hamming distance between their
fingerprints, so a range join on the points has no false negatives.

The axes are split across ``max_distance // 2 + 1`` grids. Points in range are at most one step
apart on some grid, so each point is only compared within its own cell and the next on each axis.
"""

from __future__ import annotations

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
)

from adweave.llm.buckets import (
    TILE_ROWS,
    map_tiles,
    iter_tile_pairs,
    assign_tiles,
    union_roots,
    with_component_ids,
)
from adweave.llm.corpus import read_table, store
from adweave.llm.texts import map_texts
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555_5555_5555_5555


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full ``text``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hashes of over half the shingles, counting duplicates. A text shorter than a shingle is treated
    as one shingle; a null text or one without words has fingerprint 0.
    """

    def simhash(text: bytes) -> bytes:
        words = text.lower().split()
        offsets = range(min(shingle_words, len(words)))
        shingles = map(b" ".join, zip(*[words[offset:] for offset in offsets]))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_block(texts: pa.Array) -> list[pa.Array]:
        fingerprint_bytes = b"".join(
            map(simhash, texts.cast(pa.large_binary()).to_pylist())
        )
        return [pa.array(np.frombuffer(fingerprint_bytes, ">i8").astype(np.int64))]

    return map_texts(docs, hash_block, "fingerprint long")


def group_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster ``doc_id``, ``fingerprint`` rows, linking those at most ``max_distance`` bits apart.

    Fingerprints are deduplicated first, so exact duplicates add no search cost. ``fingerprints`` is
    read twice. See ``find_near_duplicates`` for the output columns.
    """
    if not 0 <= max_distance < 2 * _NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    doc_vertices = fingerprints.select("doc_id", col("fingerprint").alias("vertex"))
    distinct_vertices = store(
        doc_vertices.groupBy("vertex").agg(F.min("doc_id").alias("least_id"))
    )
    with scratch_folder(doc_vertices.sparkSession) as scratch_dir:
        tiles = assign_tiles(
            _assign_grid_cells(distinct_vertices, max_distance), scratch_dir, tile_rows
        )
        edges = map_tiles(
            tiles,
            lambda batch: _build_spanning_edges(batch, max_distance),
            "a long, b long",
        )
        components = with_component_ids(distinct_vertices, store(edges, scratch_dir))
    return lookup_join(doc_vertices, components, ["vertex"]).select(
        "doc_id",
        col("vertex").alias("fingerprint"),
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _assign_grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Assign each point to its cell in every grid and replicate it to the next cell on each axis."""
    num_grids = max(2, max_distance // 2 + 1)
    boundaries = [_NUM_SEGMENTS * grid // num_grids for grid in range(num_grids + 1)]
    base_cells = [
        struct(
            (_bit_counts(col("vertex"), start, end) + (grid << 32)).alias("home"),
            lit([0, *(4**axis for axis in range(end - start))]).alias("steps"),
        )
        for grid, (start, end) in enumerate(pairwise(boundaries))
    ]
    base_cell = col("home")
    step = col("step").cast("long")
    cells = points.select("vertex", inline(array(*base_cells)))
    cells = cells.withColumn("step", explode("steps"))
    valid_cells = cells.filter(base_cell.bitwiseAND(2 * step) == 0)
    return valid_cells.select(
        (base_cell + step).alias("bucket"), "vertex", (step > 0).alias("is_visitor")
    )


def _bit_counts(fingerprint: Column, start: int, end: int) -> Column:
    """Pack the popcounts of segments ``[start, end)`` as base-4 digits."""
    low_bit_mask = _SEGMENT_LOW_BIT_MASK % 4 ** (end - start)
    low, high = [shiftrightunsigned(fingerprint, 2 * start + bit) for bit in (0, 1)]
    return low.bitwiseAND(low_bit_mask) + high.bitwiseAND(low_bit_mask)


def unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment popcounts as 00, 01 and 11, so Hamming distance gives Manhattan distance."""
    low, high = [fingerprints >> bit & _SEGMENT_LOW_BIT_MASK for bit in (0, 1)]
    return low | high | (low & high) << 1


def _build_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges with the same connected components as all matching pairs in these tiles."""
    vertices = tiles["vertex"].to_numpy()
    fingerprints = vertices.view(np.uint64)
    points = unary_counts(fingerprints)
    roots = np.arange(len(vertices))
    for left, right in iter_tile_pairs(tiles):
        in_range = np.bitwise_count(points[left] ^ points[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_roots(roots, left[is_match], right[is_match])
    is_non_root = vertices != vertices[roots]
    return pa.record_batch(
        {"a": vertices[is_non_root], "b": vertices[roots][is_non_root]}
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    The search is exact. Null and empty texts have fingerprint 0 and are matched like any other.

    Returns:
        One row per input row, with only ``doc_id``, ``fingerprint``, ``component_id`` (the minimum
        id in its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).
        Duplicate rows get identical results. A null id is kept only if its component has no other.
    """
    return group_by_hamming_distance(
        store(compute_simhashes(docs, shingle_words)), max_distance
    )


def simhash_near_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
