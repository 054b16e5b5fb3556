"""Expected visits in a sparse absorbing Markov chain, computed without a dense matrix inverse."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adweave.session import get_shuffle_partitions

# Maximum number of distinct transitions. Every task receives all of them, at 16 bytes each.
MAX_STEPS = 20_000_000

_ELEMENTS_PER_CHUNK = 1 << 21
_CONVERGENCE_TOLERANCE = 1e-15


def expected_visits(transition_probs: DataFrame, n_states: int) -> DataFrame:
    """Compute expected visits from each ``state`` to ``itself`` (counting the start) and ``state_0``.

    Each task takes blocks of target states and sums the probabilities of being in them after
    0, 1, 2, ... steps until convergence. Only the higher-degree endpoint of each transition is a
    target, so the targets form a vertex cover. Any other state is entered only from targets, so
    its return visits can be derived from its visits to them.

    Args:
        transition_probs: Sparse transition matrix with ``row``, ``column`` and probability
            (``chance``), for states 0 to ``n_states - 1``. Every walk must be able to terminate.
    """
    transitions = transition_probs.select(
        col("row").cast("int"), col("column").cast("int"), "chance"
    )
    sort_keys = [("row", "ascending"), ("column", "ascending")]
    transitions = transitions.limit(MAX_STEPS + 1).toArrow().sort_by(sort_keys)
    if len(transitions) > MAX_STEPS:
        raise ValueError(f"the chain has more than {MAX_STEPS} different steps")
    source, target, probs = [column.to_numpy() for column in transitions.columns]

    # Sum self-loops in closed form, since iterating over them can converge very slowly.
    off_diagonal = source != target
    holding_time = 1 / (
        1 - np.bincount(source[~off_diagonal], probs[~off_diagonal], n_states)
    )
    source, target, probs = (
        source[off_diagonal],
        target[off_diagonal],
        probs[off_diagonal],
    )
    degree = np.bincount(np.append(source, target), minlength=n_states)
    cover_states = np.union1d(
        0, np.where(degree[source] > degree[target], source, target)
    )
    block_size = max(1, min(64, _ELEMENTS_PER_CHUNK // max(n_states, len(probs))))

    def compute_visits_to(block_states: np.ndarray) -> np.ndarray:
        source_states, row_offsets = np.unique(source, return_index=True)
        weights = (holding_time[source] * probs)[:, None]
        total, delta = np.zeros((2, n_states, len(block_states)))
        delta[block_states, np.arange(len(block_states))] = holding_time[block_states]
        while delta.max() > _CONVERGENCE_TOLERANCE:
            total += delta
            next_delta = np.add.reduceat(weights * delta[target], row_offsets)
            delta[:] = 0
            delta[source_states] = next_delta
        return total

    def solve_partition(batches):
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            block_states = cover_states[start : start + block_size]
            visits = compute_visits_to(block_states)
            exits_cover = np.isin(source, block_states) & ~np.isin(target, cover_states)
            return_visits = (
                visits[
                    target[exits_cover],
                    np.searchsorted(block_states, source[exits_cover]),
                ]
                * probs[exits_cover]
            )
            self_visits = holding_time * np.bincount(
                target[exits_cover], return_visits, n_states
            )
            self_visits[block_states] = (
                visits[block_states, np.arange(len(block_states))]
                - holding_time[block_states]
            )
            # The first block also contributes each walk's initial holding time and the visits to state 0.
            partials = [
                np.arange(n_states),
                self_visits + holding_time * (start == 0),
                visits[:, 0] * (start == 0),
            ]
            yield pa.record_batch(partials, ["state", "itself", "state_0"]).filter(
                partials[1] > 0
            )

    spark = transition_probs.sparkSession
    n_partitions = min(
        -(-len(cover_states) // block_size), get_shuffle_partitions(spark)
    )
    block_starts = spark.range(0, len(cover_states), block_size, n_partitions)
    partials = block_starts.mapInArrow(
        solve_partition, "state bigint, itself double, state_0 double"
    )
    return partials.groupBy("state").agg(
        *[F.sum(name).alias(name) for name in ("itself", "state_0")]
    )
