"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adweave.operators.skew import lookup_join
from adweave.sinks.scratch import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of the undirected ``edges`` (columns ``a`` and ``b``) by component.

    Each iteration merges every vertex into the neighbour with the smallest hash, itself included.
    This removes a constant fraction of the vertices on average, so even a long path needs few
    iterations, each cheaper than the last. Every step is an aggregation or a splittable join, and
    each iteration is materialized, so only the current one is recomputed if an executor is lost.

    Returns:
        A DataFrame of ``vertex`` and ``component``, where the label is one of the component's
        vertices. Vertices with no edge to another vertex are omitted.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        edges = materialize(_simplify_edges(edges), scratch)
        merge_maps = []
        for seed in count():
            merge_maps.append(materialize(_find_merge_targets(edges, seed), scratch))
            contracted = _relabel_vertices(
                _relabel_vertices(edges, "a", merge_maps[-1]), "b", merge_maps[-1]
            )
            edges = materialize(_simplify_edges(contracted), scratch)
            if edges.isEmpty():
                break

        labels = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            labels = _relabel_vertices(merge_map, "component", labels)
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("name"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("vertex"), least(*endpoints).alias("end")
    )
    return candidates.groupBy("vertex").agg(F.min("end")["name"].alias("component"))


def _relabel_vertices(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its merge target, if it has one."""
    joined = lookup_join(df, merge_map.toDF(column, "merged_into"), [column])
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
