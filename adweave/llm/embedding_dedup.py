"""Near-duplicate embedding detection: binary codes generate candidates, exact cosine verifies them.

The Hamming hash tables hold only short codes. Full vectors are fetched only for entries that have
a candidate, and tasks return counts and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adweave.llm.arrays import chunk_slices
from adweave.llm.binary_codes import (
    HEAD_TABLES,
    BinaryQuantizer,
    fit_quantizer,
    l2_normalize,
)
from adweave.llm.buckets import (
    TILE_ROWS,
    map_tiles,
    iter_tile_pairs,
    assign_tiles,
    union_roots,
    with_component_ids,
)
from adweave.llm.corpus import bounded_sample, read_table, store
from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import scratch_folder

_ROWS_PER_BUCKET = 8
_MIN_WIDTH = 8
_ELEMENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings.

    Attributes:
        min_cosine: Minimum cosine similarity for linking two vectors, computed in double precision.
        recall: Target recall for pairs exactly at ``min_cosine``. It is higher for closer pairs.
        max_sample: Maximum number of vectors used to train the quantizer. All vectors are indexed.
        tile_rows: Buckets with more rows than this are split across tasks.
    """

    min_cosine: float = 0.9
    recall: float = 0.99
    max_sample: int = 8_192
    tile_rows: int = TILE_ROWS


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group similar rows of ``embeddings`` (``vec_id`` and ``embedding``) into connected components.

    Links have no false positives, and identical vectors are always linked. Vectors that are null,
    empty or zero, or contain a null or non-finite value, are never linked. Vectors of different
    dimensions are never linked to each other.

    Returns:
        One row per row of ``embeddings``, whose other columns are ignored: ``vec_id``, ``n_links``
        (the number of other rows linked directly, including duplicates), ``component_id`` (the
        minimum id in the component) and ``kept`` (whether ``vec_id`` equals ``component_id``). A
        null id is kept only if its component has no non-null id.
    """
    vector = col("embedding")
    digest = when(_is_valid_vector(vector), struct(xxhash64(vector), F.hash(vector)))
    hashed = embeddings.select("vec_id", vector, digest.alias("digest"))
    grouped = hashed.filter(isnotnull("digest")).groupBy("digest", "embedding")
    deduplicated = store(
        grouped.agg(
            F.min("vec_id").alias("least_id"), count("*").alias("copies")
        ).withColumn("vertex", monotonically_increasing_id())
    )

    spark = embeddings.sparkSession
    with scratch_folder(spark) as scratch_dir:
        edges = spark.range(0).select(
            *[col("id").alias(name) for name in ("a", "b", "partners")]
        )
        dim_counts = deduplicated.groupBy(size(vector)).count().filter(col("count") > 1)
        for dim, n_vectors in dim_counts.collect():
            vectors = deduplicated.filter(size(vector) == dim)
            edges = edges.union(
                _build_similarity_edges(
                    vectors,
                    _train_quantizer(vectors, n_vectors, config),
                    config,
                    scratch_dir,
                )
            )
        edges = store(edges)

    neighbor_counts = edges.groupBy(col("a").alias("vertex")).agg(
        F.sum("partners").alias("partners")
    )
    components = with_component_ids(deduplicated.drop("embedding"), edges).join(
        neighbor_counts, "vertex", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(hashed.drop("embedding"), components, ["digest"]).select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_null = size(array_compact(vector)) == size(vector)
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    return has_no_null & (max_abs > 0) & (max_abs < math.inf)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _train_quantizer(
    vectors: DataFrame, n_vectors: int, config: SearchConfig
) -> BinaryQuantizer:
    """Fit a quantizer on a sample, scaling substring width with ``n_vectors`` to keep buckets small."""
    # Sampling selects whole histogram buckets, so a tiny limit may yield no rows. Fall back to any vector.
    sample = (
        bounded_sample(vectors, "embedding", config.max_sample)
        .select("embedding")
        .toArrow()
    )
    sample = sample or vectors.select("embedding").limit(1).toArrow()
    unit_vectors = l2_normalize(
        np.unique(_to_matrix(sample["embedding"].combine_chunks()), axis=0)
    )
    width = max(_MIN_WIDTH, round(math.log2(n_vectors / _ROWS_PER_BUCKET)))
    return fit_quantizer(unit_vectors, width, config.min_cosine, config.recall)


def _build_similarity_edges(
    vectors: DataFrame,
    quantizer: BinaryQuantizer,
    config: SearchConfig,
    scratch_dir: str,
) -> DataFrame:
    """Build edges (``a``, ``b``) spanning each component. ``partners`` sums to the link count of ``a``."""
    tiles = assign_tiles(
        _build_hash_table_entries(vectors, quantizer), scratch_dir, config.tile_rows
    )
    candidates = map_tiles(
        tiles, lambda batch: _filter_candidate_rows(batch, quantizer), tiles.schema
    )
    candidate_vectors = candidates.join(
        vectors.select("vertex", "embedding", "copies"), "vertex"
    )
    schema = "a long, b long, partners long"
    return map_tiles(
        candidate_vectors,
        lambda batch: _rerank_candidates(batch, quantizer, config.min_cosine),
        schema,
    )


def _build_hash_table_entries(
    vectors: DataFrame, quantizer: BinaryQuantizer
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                np.full(len(batch), sum(quantizer.planes.shape)), _ELEMENTS_PER_CHUNK
            ):
                codes = quantizer.substrings(
                    l2_normalize(_to_matrix(batch["embedding"][chunk]))
                )
                offsets = np.arange(0, codes.size + 1, quantizer.tables)
                code_array = pa.ListArray.from_arrays(offsets, codes.ravel())
                yield pa.record_batch(
                    {"vertex": batch["vertex"][chunk], "code": code_array}
                )

    embeddings = vectors.select("vertex", "embedding")
    encoded = embeddings.mapInArrow(encode, "vertex long, code array<long>")
    entries = encoded.select(
        "vertex", "code", posexplode("code").alias("table", "substring")
    )
    return entries.select(
        (col("table").cast("long") * (1 << quantizer.width) + col("substring")).alias(
            "bucket"
        ),
        "vertex",
        lit(False).alias("is_visitor"),
        F.slice("code", 1, HEAD_TABLES).alias("head"),
    )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, substrings: np.ndarray, quantizer: BinaryQuantizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs whose code prefixes are within the Hamming radius.

    Pairs are skipped if the given ``substrings`` show that they collided in an earlier table.
    """
    table_ids = tiles["bucket"].to_numpy() >> quantizer.width
    keys_by_table = substrings.T.copy()
    for left, right in iter_tile_pairs(tiles):
        for table_id, keys in enumerate(keys_by_table):
            is_new = (keys[left] != keys[right]) | (table_ids[left] <= table_id)
            left, right = left[is_new], right[is_new]
        distances = np.zeros(len(left), np.int32)
        for keys in keys_by_table[:HEAD_TABLES]:
            distances += np.bitwise_count(keys[left] ^ keys[right])
        yield left[distances <= quantizer.radius], right[distances <= quantizer.radius]


def _filter_candidate_rows(
    tiles: pa.RecordBatch, quantizer: BinaryQuantizer
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(
        tiles, _to_matrix(tiles["head"]), quantizer
    ):
        has_candidate[left] = has_candidate[right] = True
    return tiles.filter(has_candidate)


def _rerank_candidates(
    tiles: pa.RecordBatch, quantizer: BinaryQuantizer, min_cosine: float
) -> pa.RecordBatch:
    unit_vectors = l2_normalize(_to_matrix(tiles["embedding"]))
    copy_counts = tiles["copies"].to_numpy()
    roots = np.arange(len(tiles))
    neighbor_counts = np.zeros(len(tiles), np.int64)
    for left_indices, right_indices in _iter_candidate_pairs(
        tiles, quantizer.substrings(unit_vectors), quantizer
    ):
        for chunk in chunk_slices(
            np.full(len(left_indices), unit_vectors.shape[1]), _ELEMENTS_PER_CHUNK
        ):
            left = left_indices[chunk]
            right = right_indices[chunk]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= min_cosine
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(neighbor_counts, left, copy_counts[right])
            np.add.at(neighbor_counts, right, copy_counts[left])
            union_roots(roots, left, right)
    vertices = tiles["vertex"].to_numpy()
    edges = pa.record_batch(
        {"a": vertices, "b": vertices[roots], "partners": neighbor_counts}
    )
    return edges.filter(neighbor_counts > 0)


def embedding_near_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and flag one per cluster to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
