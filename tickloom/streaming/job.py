"""A streaming job that is defined once and can be restarted from its checkpoint."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.settings import applied

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class StreamJob:
    """A stream ``writer`` checkpointed under ``folder``; ``read`` returns its output so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_interval: str = "10 seconds") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=trigger_interval)

    def follow(self, trigger_interval: str = "10 seconds") -> int:
        """Like :meth:`start`, but await termination and report late rows like :meth:`catch_up`."""
        return self._watch(self.start(trigger_interval))

    def catch_up(self) -> int:
        """Process all input that has arrived since the last run, then stop.

        Logs and returns the number of late rows, or merged sessions, dropped by a watermark.
        """
        return self._watch(self._start(availableNow=True))

    def _watch(self, query: StreamingQuery) -> int:
        dropped_by_batch: dict[int, int] = {}
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                n_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if n_dropped and progress.batchId not in dropped_by_batch:
                    dropped_by_batch[progress.batchId] = n_dropped
                    log.warning(
                        "%s dropped %d rows that came too late", self.folder, n_dropped
                    )
        return sum(dropped_by_batch.values())

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        # A query copies the session config on start, so the original can be restored immediately.
        with applied(self.spark, self.settings):
            writer = self.writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            return writer.trigger(**trigger_options).start()
