"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j``
of a source with weight ``w`` is released at slot ``floor(j / w)`` and has the exclusive deadline
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. No
deadline is missed, so after any number of slots each source is less than one block from its share.

The schedule is periodic, so only one period is computed and then joined to all blocks. Sources
with the same number of slots per period (``turns``) have the same scheduling windows, so they are
grouped into one stream and served round-robin. A period of ``p`` slots has at most ``sqrt(2 p)``
streams, regardless of the number of sources.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from adweave.llm.arrays import concat_ranges
from adweave.llm.corpus import read_table, store, sanitize_text
from adweave.operators.ordered import with_running_totals
from adweave.operators.skew import lookup_join
from adweave.session import get_shuffle_partitions

BLOCK_SIZE = 4_096

# For scheduling, weights are rounded to fractions with a denominator no larger than this.
MAX_PERIOD = 100_000

# Longer periods are computed on the executors, in chunks of this many slots.
_SLOTS_PER_CHUNK = 1 << 17

_SCHEDULE_COLUMNS = ("stream", "turn", "slot_in_period")


@dataclass(frozen=True)
class SourceWeights:
    """Target source weights, which need not be normalized.

    Attributes:
        named: Weights by source name. The key None matches rows with a null source.
        others: Combined weight of all remaining sources, which are mixed as a single source.
    """

    named: Mapping[str | None, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        values = [*self.named.values(), self.others]
        if not all(0 <= value < math.inf for value in values) or not any(values):
            raise ValueError("weights must be finite, not negative, and not all 0")

    def shares(self) -> list[Fraction]:
        """Return the weights normalized to sum to 1: named sources in order, then ``others``."""
        values = [Fraction(value) for value in (*self.named.values(), self.others)]
        total = sum(values)
        return [value / total for value in values]


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (character count plus one end marker)."""
    size = length(sanitize_text()).cast("long") + 1
    return store(
        docs.select("doc_id", col("source").cast("string"), size.alias("size"))
    )


def compute_unimax_weights(doc_sizes: DataFrame, budget: float = 0.9) -> DataFrame:
    """Compute the most uniform weights that use a ``budget`` fraction of the corpus without repeats.

    Small sources are used in full and large ones are capped at a common size (UniMax: Chung et
    al., 2023).

    Returns:
        A materialized table of each ``source`` and its ``weight``, the amount to sample from it.
    """
    source_sizes = store(
        _with_sizes(doc_sizes).groupBy("source").agg(F.sum("size").alias("size"))
    )
    n_sources, total = source_sizes.agg(F.count("*"), zeroifnull(F.sum("size"))).first()
    size, count = col("size"), col("count")
    aggregations = {"n_smaller": (F.sum, count), "smaller": (F.sum, size * count)}
    size_counts = source_sizes.groupBy("size").count()
    bucket = floor(log2(size))
    cumulative_df = with_running_totals(
        size_counts, bucket, [], ["size"], aggregations, include_current=False
    )
    # For each size, use all smaller sources in full and split the remaining budget evenly.
    # The largest resulting share is the cap.
    share = (budget * total - zeroifnull("smaller")) / (
        n_sources - zeroifnull("n_smaller")
    )
    size_cap = cumulative_df.agg(zeroifnull(F.max(share))).first()[0]
    return source_sizes.select("source", least(size, lit(size_cap)).alias("weight"))


def shares_to_slot_counts(shares: Sequence[Fraction]) -> list[int]:
    """Convert ``shares`` to proportional integer slot counts. Positive shares get at least 1."""
    rounded_shares = [share.limit_denominator(MAX_PERIOD) for share in shares]
    period = min(MAX_PERIOD, math.lcm(*[share.denominator for share in rounded_shares]))
    if any(share and not rounded for share, rounded in zip(shares, rounded_shares)):
        period = MAX_PERIOD
    return [max(1, round(share * period)) if share else 0 for share in shares]


def earliest_deadline_first(
    slot_counts: Sequence[int],
    source_counts: Sequence[int] = (),
    block_counts: Sequence[int] = (),
    slots: range | None = None,
) -> list[tuple[int, int]]:
    """Return the ``(stream, block)`` pair scheduled in each slot of a period.

    Deadline ties are broken by the lower stream index.

    Args:
        slot_counts: For each stream, the number of slots per source in one period.
        source_counts: Number of sources in each stream. Defaults to one each.
        block_counts: Blocks scheduled per stream before ``slots``, when computing a partial period.
    """
    source_counts, block_counts = source_counts or [1] * len(
        slot_counts
    ), block_counts or [0] * len(slot_counts)
    period = sum(
        n_slots * n_sources for n_slots, n_sources in zip(slot_counts, source_counts)
    )

    def make_queue_entry(stream: int, block: int) -> tuple[int, int, int]:
        return (
            block // source_counts[stream] * period // slot_counts[stream],
            stream,
            block,
        )

    pending = sorted(
        make_queue_entry(i, block)
        for i, block in enumerate(block_counts)
        if slot_counts[i]
    )
    ready, schedule = [], []
    for slot in slots or range(period):
        while pending and pending[0][0] <= slot:
            _, stream, block = heapq.heappop(pending)
            deadline = -(
                -(block // source_counts[stream] + 1) * period // slot_counts[stream]
            )
            heapq.heappush(ready, (deadline, stream, block))
        _, stream, block = heapq.heappop(ready)
        schedule.append((stream, block))
        heapq.heappush(pending, make_queue_entry(stream, block + 1))
    return schedule


def count_scheduled_blocks(
    slot_counts: Sequence[int],
    source_counts: Sequence[int],
    block_counts: Sequence[int],
    slots: range,
) -> list[int]:
    """Return ``block_counts`` as of the end of ``slots``, without simulating each slot.

    The result matches ``earliest_deadline_first``. Blocks due within ``slots`` are counted first.
    The remaining slots go to blocks whose windows extend past the end, at most one per source.
    """
    period = int(np.dot(slot_counts, source_counts))
    n_slots = np.array(slot_counts)
    n_sources = np.array(source_counts)
    n_due = _mul_div(n_slots, slots.stop, period)
    new_counts = np.maximum(n_due * n_sources, block_counts)
    stream_ids = np.repeat(np.arange(len(slot_counts)), new_counts - block_counts)
    blocks = (
        concat_ranges(np.array(block_counts), new_counts - block_counts)
        // n_sources[stream_ids]
    )
    releases = np.maximum(
        _mul_div(blocks, period, n_slots[stream_ids]) - slots.start, 0
    )
    slack = np.cumsum(1 - np.bincount(releases, minlength=len(slots)))
    cumulative_free = np.maximum.accumulate(np.append(0, slack))

    next_releases = np.clip(
        _mul_div(n_due, period, n_slots) - slots.start, 0, len(slots)
    )
    release_order = np.argsort(next_releases)
    ready = []
    free_slot_counts = np.diff(
        cumulative_free[next_releases[release_order]], append=cumulative_free[-1]
    )
    deadlines = (-_mul_div(-n_due - 1, period, n_slots)).tolist()
    new_counts = new_counts.tolist()
    max_counts = ((n_due + 1) * n_sources).tolist()
    for stream, n_free in zip(release_order.tolist(), free_slot_counts.tolist()):
        heapq.heappush(ready, (deadlines[stream], stream))
        while n_free:
            next_stream = ready[0][1]
            n_assigned = min(n_free, max_counts[next_stream] - new_counts[next_stream])
            new_counts[next_stream] += n_assigned
            n_free -= n_assigned
            if new_counts[next_stream] == max_counts[next_stream]:
                heapq.heappop(ready)
    return new_counts


def _mul_div(values: np.ndarray, factor: int, divisor: np.ndarray | int) -> np.ndarray:
    """Compute ``values * factor // divisor``.

    Overflow in the product is harmless because it is only used to compute the remainder.
    """
    estimate = (values * (factor / divisor)).astype(np.int64)
    return estimate + (values * factor - estimate * divisor) // divisor


def mix(
    doc_sizes: DataFrame,
    weights: SourceWeights | DataFrame,
    total: int | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample and interleave documents so that every prefix of the mix matches the target weights.

    Args:
        doc_sizes: ``doc_id``, ``source`` and ``size`` in any unit, such as characters or tokens.
            Sizes that are null or below 1 count as 1. Duplicate rows are separate documents, other
            columns are ignored, and empty input yields an empty mix. Scanned multiple times.
        weights: Weights by source name, or a DataFrame of any size with one row of ``source`` and
            ``weight`` per source, in the unit of ``size``. Sources without a row have weight 0.
        total: Size of the mix. Sources too small for their share are repeated and reshuffled for
            each epoch. Defaults to the largest mix without repeats, or to the sum of the weights
            if they are given as a DataFrame.

    Returns:
        One row per document chunk (split at block boundaries), with ``doc_id``, ``source`` and:

        - ``epoch``: zero-based index of the pass over the source.
        - ``start``, ``length``: the chunk's range within the document.
        - ``selected``: whether the document starts within its source's share of ``total``.
        - ``weight``, ``block``, ``release``, ``deadline``, ``slot``: the source's scheduled
          weight, the block's index in the source, its scheduling window and its slot in the mix.
        - ``position``: the chunk's start offset in the mix. Sort by it to read the mix in order.

        Each document from a zero-weight source has one unselected row with null schedule columns.
    """
    if isinstance(weights, SourceWeights):
        planned_df, slot_counts, source_counts = _plan_from_named_weights(
            _with_sizes(doc_sizes), weights, total
        )
    else:
        planned_df, slot_counts, source_counts = _plan_from_weight_table(
            _with_sizes(doc_sizes), weights, total, block_size
        )

    chunks_df = _split_into_blocks(
        _with_source_offsets(planned_df.filter("turns > 0"), seed), block_size
    )
    zero_weight_df = planned_df.filter("turns = 0").select(
        "doc_id",
        "source",
        lit(0).alias("epoch"),
        lit(0).alias("start"),
        col("size").alias("length"),
        lit(False).alias("selected"),
    )
    scheduled_df = _schedule_blocks(chunks_df, slot_counts, source_counts, block_size)
    return scheduled_df.unionByName(zero_weight_df, allowMissingColumns=True)


def _with_sizes(doc_sizes: DataFrame) -> DataFrame:
    size = greatest(col("size").cast("long"), lit(1))
    return doc_sizes.select("doc_id", "source", size.alias("size"))


def _plan_from_named_weights(
    docs: DataFrame, weights: SourceWeights, total: int | None
) -> tuple[DataFrame, list[int], list[int]]:
    """Return the documents joined to their sampling plan, plus slot and source counts per stream."""
    docs = _with_streams(docs, list(weights.named))
    shares = weights.shares()
    stream_sizes = dict(docs.groupBy("stream").agg(F.sum("size")).collect())
    if total is None:
        total = min(
            (size / shares[i] for i, size in stream_sizes.items() if shares[i]),
            default=0,
        )
    slot_counts = shares_to_slot_counts(shares)
    quotas = {stream: round(shares[stream] * total) for stream in stream_sizes}
    rows = [
        (i, slot_counts[i], quota, max(1, -(-quota // stream_sizes[i])))
        for i, quota in quotas.items()
    ]
    streams_df = _to_broadcast_df(
        docs.sparkSession, rows, "stream", "turns", "quota", "epochs"
    )
    planned_df = docs.join(streams_df, "stream").withColumns(
        {"member": lit(0), "members": lit(1)}
    )
    return planned_df, slot_counts, [1] * len(slot_counts)


def _plan_from_weight_table(
    docs: DataFrame, weights: DataFrame, total: int | None, block_size: int
) -> tuple[DataFrame, list[int], list[int]]:
    """Like ``_plan_from_named_weights``, but collect only streams to the driver, never sources.

    The period is roughly as long as the mix or longer, so rounding a weight to a whole number of
    slots introduces less than one block of error.
    """
    weight = col("weight")
    weights = weights.select("source", weight.cast("double")).filter(weight > 0)
    weight_sum = weights.agg(F.sum(weight)).first()[0] or 1
    total = weight_sum if total is None else total
    n_slots = max(MAX_PERIOD, round(total / block_size))
    source_sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    quota = bround(weight * (total / weight_sum)).cast("long")
    sources_df = lookup_join(source_sizes, weights, ["source"], "inner").withColumns(
        {
            "turns": greatest(
                bround(weight / weight_sum * n_slots).cast("long"), lit(1)
            ),
            "quota": quota,
            "epochs": greatest(ceil(quota / col("size")), lit(1)),
            "draw": xxhash64("source"),
        }
    )
    bucket = struct("size", shiftright("draw", 58))
    order_cols = ["size", "draw", "source"]
    ranked_df = with_running_totals(
        sources_df, bucket, ["turns"], order_cols, {"rank": (F.sum, lit(1))}
    )
    member_index = (col("rank") - 1).alias("member")
    sources_df = store(
        ranked_df.select("source", "turns", "quota", "epochs", member_index)
    )

    streams = sorted(sources_df.groupBy("turns").count().collect())
    rows = [(i, *stream) for i, stream in enumerate(streams)]
    planned_df = lookup_join(docs, sources_df, ["source"]).fillna({"turns": 0})
    streams_df = _to_broadcast_df(docs.sparkSession, rows, "stream", "turns", "members")
    slot_counts, source_counts = [[stream[i] for stream in streams] for i in range(2)]
    return planned_df.join(streams_df, "turns", "left"), slot_counts, source_counts


def _to_record_batch(
    rows: Sequence[Sequence[int]], column_names: Sequence[str]
) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return pa.record_batch(columns, names=column_names)


def _to_broadcast_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    """Broadcast a small table, with one row per stream or per slot of a short period."""
    return broadcast(
        spark.createDataFrame(
            pa.Table.from_batches([_to_record_batch(rows, column_names)])
        )
    )


def _with_streams(docs: DataFrame, source_names: Sequence[str | None]) -> DataFrame:
    """Add ``stream``, the source's index in ``source_names``. All other sources share one stream."""
    stream_ids = pa.array(range(len(source_names)), pa.int64())
    table = pa.table(
        {"name": pa.array(source_names, pa.string()), "stream": stream_ids}
    )
    streams_df = broadcast(docs.sparkSession.createDataFrame(table))
    joined_df = docs.join(streams_df, col("source").eqNullSafe(col("name")), "left")
    return joined_df.drop("name").fillna({"stream": len(source_names)})


def _with_source_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``first`` and ``end`` offsets within the shuffled source, using a bucketed running sum."""
    epochs_df = docs.withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
    epochs_df = epochs_df.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "doc_id", "size")
    )
    bucket_bits = (2 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucket = shiftleft("epoch", bucket_bits) + shiftright("draw", 64 - bucket_bits)
    order_cols = ["draw", "doc_id", "source"]
    offsets_df = with_running_totals(
        epochs_df,
        bucket,
        ["stream", "member"],
        order_cols,
        {"end": (F.sum, col("size"))},
    )
    return offsets_df.withColumn("first", col("end") - col("size"))


def _split_into_blocks(docs: DataFrame, block_size: int) -> DataFrame:
    blocks = expr(f"sequence(first div {block_size}, (end - 1) div {block_size})")
    block_start = col("block") * block_size
    start = greatest("first", block_start)
    end = least("end", block_start + block_size)
    return docs.withColumn("block", explode(blocks)).withColumns(
        {
            "start": start - col("first"),
            "length": end - start,
            "offset": start - block_start,
        }
    )


def _build_period_schedule(
    spark: SparkSession, slot_counts: Sequence[int], source_counts: Sequence[int]
) -> DataFrame:
    """Return the ``stream`` and ``turn`` assigned to each ``slot_in_period``."""
    period = int(np.dot(slot_counts, source_counts))

    def get_chunk_slots(start: int) -> range:
        return range(start, min(start + _SLOTS_PER_CHUNK, period))

    def schedule_chunk(
        start: int, block_counts: Sequence[int]
    ) -> list[tuple[int, int, int]]:
        schedule = earliest_deadline_first(
            slot_counts, source_counts, block_counts, get_chunk_slots(start)
        )
        return [(*assignment, slot) for slot, assignment in enumerate(schedule, start)]

    def schedule_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block_counts in zip(*batch.columns):
                yield _to_record_batch(
                    schedule_chunk(start.as_py(), block_counts.as_py()),
                    _SCHEDULE_COLUMNS,
                )

    if period <= _SLOTS_PER_CHUNK:
        return _to_broadcast_df(spark, schedule_chunk(0, ()), *_SCHEDULE_COLUMNS)
    starts = range(0, period, _SLOTS_PER_CHUNK)
    states = [np.zeros(len(slot_counts), np.int64)]
    for start in starts[:-1]:
        states.append(
            np.array(
                count_scheduled_blocks(
                    slot_counts, source_counts, states[-1], get_chunk_slots(start)
                )
            )
        )
    states_df = spark.createDataFrame(pa.table({"start": starts, "taken": states}))
    repartitioned_df = states_df.repartition(
        min(len(starts), get_shuffle_partitions(spark))
    )
    return store(
        repartitioned_df.mapInArrow(
            schedule_partition, "stream long, turn long, slot_in_period long"
        )
    )


def _schedule_blocks(
    chunks_df: DataFrame,
    slot_counts: Sequence[int],
    source_counts: Sequence[int],
    block_size: int,
) -> DataFrame:
    period = int(np.dot(slot_counts, source_counts))
    schedule_df = _build_period_schedule(
        chunks_df.sparkSession, slot_counts, source_counts
    )
    turn = expr("block % turns * members + member")
    scheduled_df = chunks_df.withColumn("turn", turn).join(
        schedule_df, ["stream", "turn"]
    )
    # Use a decimal because the block index times a long period can overflow 64 bits.
    decimal_period = f"cast({period} as decimal(17))"
    slot = expr(f"block div turns * {period} + slot_in_period")
    return scheduled_df.select(
        "doc_id",
        "source",
        "epoch",
        "start",
        "length",
        (col("first") < col("quota")).alias("selected"),
        (col("turns") / period).alias("weight"),
        "block",
        expr(f"block * {decimal_period} div turns").alias("release"),
        expr(f"((block + 1) * {decimal_period} + turns - 1) div turns").alias(
            "deadline"
        ),
        slot.alias("slot"),
        (slot * block_size + col("offset")).alias("position"),
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents into a mix using UniMax weights and a budget of 90% of the corpus."""
    doc_sizes = document_sizes(read_table(spark, data_dir, "documents"))
    return mix(doc_sizes, compute_unimax_weights(doc_sizes))
