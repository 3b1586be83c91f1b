"""Streams that fail when Spark drops rows behind the watermark.

Spark counts such rows in each micro-batch's progress report but keeps only
the last reports.  A listener adds them up over the whole run.
"""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

#: Seconds to wait for a stopped stream's last report.
LAST_REPORT = 60


class LateRowsError(RuntimeError):
    """Raised when rows were lost because they arrived behind the watermark."""


class _DroppedRows(StreamingQueryListener):
    """Counts the rows that each run of a stream dropped, and stops a stream that drops any."""

    def __init__(self, streams) -> None:
        self.streams, self.dropped, self.ended = streams, {}, {}

    def end_of(self, run_id: str) -> threading.Event:
        return self.ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run_id = str(event.progress.runId)
        late = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self.dropped[run_id] = self.dropped.get(run_id, 0) + late
        if late:
            for query in self.streams.active:
                if str(query.runId) == run_id:
                    query.stop()

    def onQueryTerminated(self, event) -> None:
        self.end_of(str(event.runId)).set()


class WatchedQuery:
    """A running stream; waiting for its end raises :class:`LateRowsError` if it lost rows."""

    def __init__(self, query: StreamingQuery, streams, listener: _DroppedRows, delay: str) -> None:
        self.query, self._streams, self._listener, self._delay = query, streams, listener, delay

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """True once the stream has ended; after ``timeout`` seconds False."""
        if timeout is None:
            self.query.awaitTermination()
        elif not self.query.awaitTermination(timeout):
            return False
        run_id = str(self.query.runId)
        self._listener.end_of(run_id).wait(LAST_REPORT)
        self._streams.removeListener(self._listener)
        late = self._listener.dropped.get(run_id, 0)
        if late:
            raise LateRowsError(f"{late} rows arrived more than {self._delay} late; rerun with a longer delay")
        return True

    def stop(self) -> None:
        """Stop the stream and check what it lost."""
        self.query.stop()
        self.awaitTermination()


def start_watched(spark, writer, delay: str) -> WatchedQuery:
    """Start ``writer``'s stream under watch; ``delay`` is its watermark's."""
    listener = _DroppedRows(spark.streams)
    spark.streams.addListener(listener)
    return WatchedQuery(writer.start(), spark.streams, listener, delay)
