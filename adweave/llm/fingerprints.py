"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the ``size`` smallest hashes of a text's distinct shingles.
Sketches are mergeable, so pages can be rolled up into documents and documents into sources
without rereading the text. Estimates are exact for sets with fewer than ``size`` shingles, and
otherwise have an error of about ``1 / sqrt(size)``.

Sketches that are compared or merged must use the same ``size`` and shingle length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    isnull,
    lpad,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from adweave.llm.arrays import (
    sizes_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    splitmix64,
)
from adweave.llm.corpus import sanitize_text
from adweave.llm.texts import block_slices, hash_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HASH_RANGE = float(1 << 63)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def sketch(
    column: str, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full text in ``column``, as an array of longs.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle; a null text or one without words yields an empty sketch. Identical texts have
    identical sketches. Like any column expression, this is independent of other rows and columns.
    """

    @arrow_udf("array<long>")
    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        blocks = [
            _compute_sketches(texts[block_slice], size, shingle_words)
            for block_slice in block_slices(texts)
        ]
        return pa.chunked_array(blocks, pa.list_(pa.int64())).combine_chunks()

    return compute_bottom_k(sanitize_text(column))


def _compute_sketches(texts: pa.Array, size: int, shingle_words: int) -> pa.Array:
    word_hashes, offsets = hash_words(texts)
    words_remaining = offsets[1:][offsets_to_run_ids(offsets)] - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes.copy()
    for shift in range(1, shingle_words):
        hashes *= _HASH_MULTIPLIER
        hashes[:-shift] += word_hashes[shift:] * (words_remaining[:-shift] > shift)
    hashes = (splitmix64(hashes) >> 1).view(np.int64)

    sketches = []
    for start, end in pairwise(offsets.tolist()):
        n_shingles = min(end - start, max(1, end - start - shingle_words + 1))
        sorted_hashes = np.sort(hashes[start : start + n_shingles])
        sketches.append(sorted_hashes[run_offsets(sorted_hashes)[:-1][:size]])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, sketches))), np.concatenate(sketches)
    )


def merge_sketches(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, size)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Group ``df`` by ``keys`` and merge each group's ``sketch`` values. Null is a valid key.

    Each task emits at most ``size`` hashes per key, regardless of how many rows the key has. A null
    sketch is treated as empty.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= size)
    sketches = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return sketches.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both sketches are empty."""
    union_sketch = merge_sketches(left, right, size)
    intersection = array_intersect(array_intersect(left, right), union_sketch)
    return when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.size(intersection) / F.size(union_sketch)
    )


def estimate_containment(
    query: Column, reference: Column, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that are contained in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that none of
    ``query``'s hashes fall within the range its sketch covers.
    """
    threshold = get(reference, size - 1)
    sample = F.filter(query, lambda value: isnull(threshold) | (value <= threshold))
    containment = try_divide(F.size(array_intersect(query, reference)), F.size(sample))
    return when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
    estimate = (size - 1) * _HASH_RANGE / (get(hashes, size - 1) + 1.0)
    return coalesce(estimate, F.size(hashes))


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as a string with 16 hexadecimal digits per hash."""
    hex_strings = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return array_join(hex_strings, "")
