"""Append a stream-stream join to a table, using a state store only when rows must be buffered.

The state store writes, looks up and deletes each row individually, which costs several times more
than the join itself. A run that is final from its first start receives all rows in one micro-batch
and needs no state beyond it, so the same join is executed as a batch join instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from adweave.feeds import EVENT_TIME, REQUEST_ID
from adweave.operators.cleaning import filter_not_null
from adweave.session import (
    estimate_partition_count,
    scoped_settings,
    get_shuffle_partitions,
)
from adweave.sinks.scratch import materialize, scratch_folder
from adweave.sinks.tables import Table
from adweave.streaming.runs import MicroBatch, StreamRun

# Spark prefers a shuffled hash join to sort-merge if no partition on one side exceeds this size.
_MAX_HASH_JOIN_PARTITION_SIZE = "8m"


class JoinSide(NamedTuple):
    """A raw feed stream and the ``columns`` a join needs besides the request id and event time."""

    rows: DataFrame
    columns: Sequence[str] = ()

    @property
    def used(self) -> list[str]:
        return [REQUEST_ID, EVENT_TIME, *self.columns]

    def as_events(self, side_id: int) -> DataFrame:
        """Select the required columns and tag each row with ``side_id``.

        Spark can't prune unused columns once a micro-batch has been passed to the sink.
        """
        return self.rows.select(*self.used, lit(side_id).alias("side"))

    def from_events(self, events_df: DataFrame, side_id: int) -> DataFrame:
        """Extract this side's rows and restore the feed schema, with nulls in unused columns."""
        columns = [
            name if name in self.used else lit(None).cast(dtype).alias(name)
            for name, dtype in self.rows.dtypes
        ]
        return events_df.filter(col("side") == side_id).select(*columns)


def append_joined(
    run: StreamRun,
    query_name: str,
    sides: Sequence[JoinSide],
    join_fn: Callable[..., DataFrame],
    table: Table,
) -> None:
    """Start a query that joins ``sides`` and appends the result to ``table`` exactly once.

    Args:
        sides: The join inputs. In a final run, their sources must not limit the batch size, since
            everything after the first batch is treated as late.
        join_fn: Takes one DataFrame per side. Must support both streaming and batch input.
    """
    if not run.options.final or run.was_started(query_name):
        run.append_to(query_name, join_fn(*[side.rows for side in sides]), table)
        return

    query_name, settings = _resolve_query_name(run, query_name, table), _batch_settings(
        run
    )
    indexed_sides = list(enumerate(sides, start=1))
    tagged_dfs = [side.as_events(side_id) for side_id, side in indexed_sides]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )

    @contextmanager
    def join_batch(batch: MicroBatch) -> Iterator[DataFrame]:
        events_df = _drop_late_rows(run, query_name, batch)
        with scoped_settings(events_df.sparkSession, settings), scratch_folder(
            run.spark
        ) as scratch_dir:
            # Materialize so that each side scans only its own rows instead of the whole batch.
            if len(sides) > 2:
                events_df = materialize(events_df, scratch_dir)
            yield join_fn(
                *[
                    side.from_events(events_df, side_id)
                    for side_id, side in indexed_sides
                ]
            )

    # The end-of-stream marker belongs to no side. It triggers a first batch, which creates the
    # table even if there are no input files.
    run.append_to(
        query_name, run.with_end_mark(union_df, EVENT_TIME), table, result_of=join_batch
    )


def _resolve_query_name(run: StreamRun, base_name: str, table: Table) -> str:
    """Return the name of the query to start or resume.

    A query that committed nothing isn't resumed, since files added in the meantime would be late.
    """
    committed_queries = {write_id.split(".")[0] for write_id in table.write_ids()}
    candidates = (f"{base_name}_at_once_{attempt}" for attempt in count())
    return next(
        name
        for name in candidates
        if name in committed_queries or not run.was_started(name)
    )


def _batch_settings(run: StreamRun) -> dict[str, str]:
    """Return Spark settings for the batch join.

    Streams use few shuffle partitions to limit state overhead. A batch needs the usual number.
    """
    num_partitions = max(
        get_shuffle_partitions(run.spark),
        estimate_partition_count(run.options.total_bytes or 0),
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _MAX_HASH_JOIN_PARTITION_SIZE,
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _MAX_HASH_JOIN_PARTITION_SIZE,
    }


def _drop_late_rows(run: StreamRun, query_name: str, batch: MicroBatch) -> DataFrame:
    """Count and drop late rows.

    The streams end with the first batch, so every subsequent row with an event time is late.
    """
    if batch.number == 0:
        return batch.rows
    run.count_dropped(query_name, filter_not_null(batch.rows, EVENT_TIME).count())
    return batch.rows.filter(isnull(EVENT_TIME))
