"""Lifecycle management for a group of streaming queries."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from adweave.functions.times import to_interval_string, to_stream_clock
from adweave.session import configure, scoped_settings
from adweave.sinks.folders import Location
from adweave.sinks.scratch import materialize, scratch_folder
from adweave.sinks.tables import Table
from adweave.streaming.progress import DroppedRowCounter
from adweave.streaming.settings import stream_settings

log = logging.getLogger("adweave.streams")

# Timestamp of the end-of-stream sentinel in epoch seconds, later than any four-digit year.
END_OF_TIME = 300_000_000_000

# Spark drops rows exactly at the watermark. This extra delay makes them count as on time.
_WATERMARK_STEP = timedelta(milliseconds=1)


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a group of streaming queries.

    Attributes:
        trigger: Processing-time trigger interval; the queries run indefinitely. If None, process
            the available data and stop, keeping window and join state open for the next run.
        final: Whether the input is complete. If so, process the available data, then finalize
            all open windows and joins. Rows that arrive afterwards are late.
        max_files: Maximum number of raw files per feed per batch, oldest first. Files in the
            same backlog never cause each other's rows to be treated as late.
        total_bytes: Total compressed input size over the lifetime of the streams, if known.
            Used to size state partitions instead of ``spark.sql.shuffle.partitions``.
    """

    trigger: timedelta | None = None
    final: bool = False
    max_files: int | None = None
    total_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.final and self.trigger is not None:
            raise ValueError("a final run stops by itself and takes no trigger")


class MicroBatch(NamedTuple):
    """A streaming micro-batch. After a failure it is retried with the same number and write ID."""

    rows: DataFrame
    number: int
    write_id: str


class StreamRun:
    """A group of streaming queries that share a checkpoint directory and fail together.

    Restarting with the same directory resumes them. As a context manager, stops them on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        options: StreamOptions = StreamOptions(),
    ) -> None:
        self.spark = configure(spark)
        self.options = options
        self.queries: dict[str, StreamingQuery] = {}
        self._dropped = DroppedRowCounter()
        self._is_listening = False
        self._dropped_by_handlers: Counter[str] = Counter()
        self._folder = Location(spark, checkpoint_dir)
        self._id = self.pinned("id", lambda: uuid4().hex[:12])
        if options.final:
            self.pinned("marks/end", lambda: END_OF_TIME)

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def is_pinned(self, name: str) -> bool:
        return (self._folder / f"pinned/{name}.json").exists()

    def pinned(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a JSON value persisted with the checkpoint, computing it on first use."""
        path = self._folder / f"pinned/{name}.json"
        if not path.exists():
            temp_path = path.draft()
            temp_path.write_json(compute())
            path.publish(temp_path)
        return path.read_json()

    def pinned_rows(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a DataFrame persisted with the checkpoint, computing it on first use."""
        table = self.saved_table(name)
        if not table.exists():
            table.append(compute())
        return table.read()

    def saved_table(self, name: str) -> Table:
        """Return a table stored in the checkpoint directory."""
        return Table(self.spark, str(self._folder / f"pinned/{name}"))

    def was_started(self, name: str) -> bool:
        """Return whether a checkpoint exists for the named query."""
        return (self._folder / name).exists()

    def with_end_mark(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the stream ``df``, plus a sentinel row at ``END_OF_TIME`` in a final run.

        The watermark only advances when later rows arrive, so without the sentinel the last
        windows would never close. The sentinel has no nulls, because filters pushed down below
        the watermark would otherwise drop it too early.
        """
        exprs = {name: f"CAST(0 AS {dtype})" for name, dtype in df.dtypes}
        exprs[time_column] = "timestamp_seconds(CAST(value AS BIGINT))"
        return df.union(self._marks.selectExpr(*exprs.values()))

    def watermarked(
        self, df: DataFrame, time_column: str, delay: timedelta
    ) -> DataFrame:
        """Apply a watermark with the given ``delay`` and drop rows with a null event time.

        ``time_column`` is shifted to the stream clock, so pass columns derived from it to
        ``restore_timestamps``. A final run advances the watermark past all rows. Rows in a batch
        DataFrame are never late.
        """
        if df.isStreaming:
            df = self.with_end_mark(df, time_column)
            if not self._is_listening:
                self.spark.streams.addListener(self._dropped)
                self._is_listening = True
        return (
            df.withColumn(time_column, to_stream_clock(time_column))
            .withWatermark(time_column, to_interval_string(delay + _WATERMARK_STEP))
            .filter(
                col(time_column) < to_stream_clock(timestamp_seconds(lit(END_OF_TIME)))
            )
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[MicroBatch], Any],
        mode: str = "append",
    ) -> None:
        """Start a query that passes each micro-batch of ``df`` to ``handler``.

        If ``df`` is stateful, ``handler`` must consume the entire batch, or state isn't committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, but the handler runs
            # ordinary batch queries on the micro-batch output.
            with scoped_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(MicroBatch(batch_df, batch_id, f"{name}.{self._id}.{batch_id}"))

        interval = self.options.trigger
        trigger_kwargs = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": to_interval_string(interval)}
        )
        writer = (
            df.writeStream.queryName(f"{name}_{self._id}")
            .outputMode(mode)
            .option("checkpointLocation", str(self._folder / name))
            .trigger(**trigger_kwargs)
            .foreachBatch(process_batch)
        )
        # A query retains the session settings it was started with.
        with scoped_settings(
            self.spark, stream_settings(self._folder, self.options.total_bytes)
        ):
            self.queries[name] = writer.start()

    def append_to(
        self,
        name: str,
        df: DataFrame,
        table: Table,
        mode: str = "append",
        result_of: (
            Callable[[MicroBatch], AbstractContextManager[DataFrame]] | None
        ) = None,
    ) -> None:
        """Start a query that appends each micro-batch of ``df`` to ``table`` exactly once.

        Args:
            result_of: Returns a context manager that yields the DataFrame to append in place of
                the batch's rows. The context stays open for the duration of the write.
        """

        def append_batch(batch: MicroBatch) -> None:
            if table.holds(batch.write_id):
                _save_state_only(batch)
                return
            with (
                result_of(batch) if result_of else nullcontext(batch.rows)
            ) as result_df:
                table.append(result_df, batch.write_id)

        self.start(name, df, append_batch, mode)

    def keep_current(
        self,
        name: str,
        aggregated_df: DataFrame,
        table: Table,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        order_by: Sequence[Column] = (),
        versions_to_keep: int = 10,
    ) -> None:
        """Start a query that overwrites ``table`` with ``transform(aggregated_df)`` every batch."""

        def overwrite_table(batch: MicroBatch) -> None:
            if table.holds(batch.write_id):
                _save_state_only(batch)
                return
            with scratch_folder(self.spark) as scratch_dir:
                # Sorting reads its input twice, so materialize it to commit state only once.
                batch_df = (
                    materialize(batch.rows, scratch_dir) if order_by else batch.rows
                )
                table.replace(transform(batch_df), batch.write_id, order_by)
            table.drop_old_versions(keep=versions_to_keep)

        self.start(name, aggregated_df, overwrite_table, "complete")

    def files_taken(self, name: str, batch_id: int) -> DataFrame:
        """Return the ``path`` and ``modified`` time of each input file in a micro-batch.

        The query must be stateless and read a single directory. Zero-byte files produce no rows,
        so they only appear in the query's file source log.
        """
        log_file = (
            str(self._folder / f"{name}/sources/0")
            + f"/{{{batch_id},{batch_id}.compact}}"
        )
        entries = self.spark.read.json(
            log_file, "path string, timestamp long, batchId long"
        )
        batch_entries = entries.filter(col("batchId") == batch_id)
        return batch_entries.select(
            "path", timestamp_millis("timestamp").alias("modified")
        )

    def catch_up(self, *names: str) -> None:
        """Wait for the named queries (default: all, in start order) to process available data."""
        for name in names or self.queries:
            self.queries[name].processAllAvailable()

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(self.queries.values())
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        for name, dropped in self.dropped_rows().items():
            if dropped:
                log.warning("%s dropped %d rows that came too late", name, dropped)

    def stop(self) -> None:
        for query in self.queries.values():
            if query.isActive:
                query.stop()
        if self._is_listening:
            self.spark.streams.removeListener(self._dropped)
            self._is_listening = False

    def count_dropped(self, name: str, row_count: int) -> None:
        """Record ``row_count`` late rows dropped by the named query's batch handler."""
        self._dropped_by_handlers[name] += row_count

    def dropped_rows(self) -> dict[str, int]:
        """Return the number of late rows each query has dropped across all batches of this run."""
        return {
            name: self._dropped.total(query) + self._dropped_by_handlers[name]
            for name, query in self.queries.items()
        }

    @cached_property
    def _marks(self) -> DataFrame:
        sentinel_dir = (self._folder / "pinned/marks").make_folder()
        if sentinel_dir.names("end*") and not self.options.final:
            raise ValueError(
                f"the streams in {self._folder} have ended; new rows would be late"
            )
        return self.spark.readStream.text(str(sentinel_dir))


def _save_state_only(batch: MicroBatch) -> None:
    """Run a retried, already written batch through the noop sink to commit its state."""
    batch.rows.write.format("noop").mode("append").save()
