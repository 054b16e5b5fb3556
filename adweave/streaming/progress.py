"""Cumulative metrics across all micro-batches, since Spark only retains recent progress."""

from collections import defaultdict

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)


class DroppedRowCounter(StreamingQueryListener):
    """Counts rows dropped by watermarks, storing one count per batch that drops rows."""

    def __init__(self) -> None:
        self._per_batch: dict[str, dict[int, int]] = defaultdict(dict)

    def total(self, query: StreamingQuery) -> int:
        """Return the number of rows ``query`` has dropped since it started."""
        # Listener events are asynchronous, so the latest batches may not be recorded yet.
        for progress in query.recentProgress:
            self._note(progress)
        return sum(self._per_batch[str(query.runId)].values())

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._note(event.progress)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass

    def _note(self, progress: StreamingQueryProgress) -> None:
        if dropped := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            self._per_batch[str(progress.runId)][progress.batchId] = dropped
