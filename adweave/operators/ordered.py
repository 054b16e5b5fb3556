"""Order-dependent computations that never sort a hot key, or a whole table, in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from adweave.functions.times import TICK, window_start
from adweave.operators.skew import HotKeys
from adweave.sinks.scratch import materialize

# Maps each output column name to an aggregate function and its input. The function must be able
# to merge its own partial results, as F.sum, F.min and F.max can.
RunningTotalSpecs = Mapping[str, tuple[Callable[[str], Column], Column]]

HOT_KEY_BUCKET_WIDTH = timedelta(minutes=1)


def with_running_totals(
    df: DataFrame,
    bucket: Column | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: RunningTotalSpecs,
    include_current: bool = True,
) -> DataFrame:
    """Add the running totals in ``specs`` per key, equivalent to an unbounded preceding window.

    Args:
        bucket: Splits a key's rows into independently sorted buckets, each seeded with one extra
            row holding the totals of all earlier buckets. It must be non-decreasing along
            ``order_by``, and ``df`` is read twice. If None, a plain window is used.
        include_current: Whether a row counts toward its own totals.
    """

    def accumulate(
        frame: DataFrame, partition: Sequence[str], order: Sequence[str], end: int
    ):
        window = Window.partitionBy(*partition).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, end)
        return frame.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in specs.items()}
    values_df = df.withColumns({name: value for name, (_, value) in specs.items()})
    frame_end = Window.currentRow if include_current else -1
    if bucket is None:
        return accumulate(values_df, keys, order_by, frame_end)

    bucketed = values_df.withColumns({"piece": bucket, "is_data": lit(True)})
    subtotals = bucketed.groupBy(*keys, "piece").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    seed_rows = accumulate(subtotals, keys, ["piece"], end=-1).withColumn(
        "is_data", lit(False)
    )
    seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    result = accumulate(seeded, [*keys, "piece"], ["is_data", *order_by], frame_end)
    return result.filter("is_data").drop("piece", "is_data")


def sweep_timelines(
    events: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    sweep: Callable[[DataFrame, Column | None], DataFrame],
) -> DataFrame:
    """Apply ``sweep(df, bucket)`` to the events of every key, handling hot keys separately.

    ``sweep`` should forward ``bucket`` to ``with_running_totals``. Regular keys are not bucketed
    and cost one shuffle. Hot keys are bucketed by minute. Bucketing can't separate duplicate
    events, so they are merged first: each row represents ``copies`` events.
    """
    if hot_keys.hashes is None:
        return sweep(events.withColumn("copies", lit(1)), None)
    regular_df, hot_df = hot_keys.split(events)
    merged = materialize(hot_df.groupBy(events.columns).agg(count("*").alias("copies")))
    regular_result = sweep(regular_df.withColumn("copies", lit(1)), None)
    return regular_result.unionByName(
        sweep(merged, window_start(time_col, HOT_KEY_BUCKET_WIDTH))
    )


def with_running_totals_by_time(
    events: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    specs: RunningTotalSpecs,
    include_current: bool = True,
) -> DataFrame:
    """Add running totals, bucketing hot keys by time. ``order_by[0]`` must be the time column."""

    def add_totals(df: DataFrame, bucket: Column | None) -> DataFrame:
        return with_running_totals(
            df, bucket, hot_keys.keys, order_by, specs, include_current
        )

    return sweep_timelines(events, hot_keys, order_by[0], add_totals)


def sum_covering_interval_weights(
    points: DataFrame, intervals: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """For each point in time, sum the weights of the same key's intervals that contain it.

    Uses a sweep line: each weight is added at its interval's start and subtracted after its end,
    so a running sum gives the result without a range join.

    Args:
        points: The key columns, ``time`` and any additional columns.
        intervals: The key columns, ``first`` and ``last`` (both inclusive), and ``weight``, which
            must be a whole number so that it cancels exactly.
        hot_keys: The key columns and the skewed values to spread across tasks.

    Returns:
        The points with their ``weight``, 0 if uncovered. Each row represents ``copies`` points.
    """
    endpoints = array(
        struct(col("first").alias("time"), col("weight").alias("change")),
        struct(
            (col("last") + lit(TICK)).alias("time"), (-col("weight")).alias("change")
        ),
    )
    deltas = intervals.select(
        *hot_keys.keys, inline(endpoints), lit(False).alias("is_point")
    )
    point_events = points.withColumns({"is_point": lit(True), "change": lit(0)})
    events = point_events.unionByName(deltas, allowMissingColumns=True)
    specs = {"weight": (F.sum, col("change") * col("copies"))}
    totals = with_running_totals_by_time(events, hot_keys, ["time", "is_point"], specs)
    return totals.filter("is_point").select(*points.columns, "copies", "weight")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``.

    Rows are sorted globally, numbered within each partition, and offset by the sizes of earlier
    partitions. The sort is materialized first, as Spark picks new partition boundaries each run.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    materialized = materialize(sorted_df)
    window = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        materialized.groupBy("task")
        .agg(count("*").alias("rows"), F.min("serial").alias("first"))
        .select(
            "task",
            (zeroifnull(F.sum("rows").over(window)) - col("first")).alias("shift"),
        )
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    joined = materialized.join(broadcast(offsets), "task")
    return joined.select(
        (col("serial") + col("shift") + 1).alias(output_col), *df.columns
    )
