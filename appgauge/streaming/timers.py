"""Event-time timers for streams that must evict expired state without dropping late data.

A watermark makes Spark's stateful operators discard late rows, so only the timer branch is
watermarked. Timers keep state for active keys and emit each key on expiry, even if it receives no
further events. The events themselves bypass the timers and go to the batch function, which updates
the stored result no matter how late they arrive.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from appgauge.functions.clock import SECOND
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.sinks.store import Store, Table, Write
from appgauge.streaming.arrivals import ProgressMarkers, start_micro_batch_query

log = logging.getLogger(__name__)

STREAM_STATE = Table(
    "stream_state",
    "stream string, batch bigint, stream_time bigint, held bigint",
    partition="concat(stream, '-', batch div 1000)",
)

# The year 2255, in epoch microseconds. Adding a duration to it cannot overflow.
_MAX_TIMESTAMP_MICROS = 9 * 10**15
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class Progress(NamedTuple):
    """Stream progress after a ``batch``: the maximum event time seen and the state size."""

    batch: int = -1
    time: int | None = None
    held: int = 0

    def advanced(self, event_time: int | None) -> Progress:
        timestamps = [ts for ts in (self.time, event_time) if ts is not None]
        return self._replace(time=max(timestamps, default=None))

    def has_passed(self, column: str, duration_micros: int) -> Column:
        """Return whether stream time is at least ``duration_micros`` past the time in ``column``."""
        return (
            lit(False)
            if self.time is None
            else col(column) <= self.time - duration_micros
        )


def inactivity_timeouts(
    events: DataFrame, keys: Sequence[str], gap_micros: int
) -> DataFrame:
    """Emit ``keys`` after ``gap_micros`` of inactivity, once per session window."""
    watermarked = events.withColumn("at", _event_time()).withWatermark(
        "at", "0 seconds"
    )
    sessions = watermarked.groupBy(
        *keys, session_window("at", f"{gap_micros // SECOND} seconds")
    )
    return sessions.count().select(*keys)


def fixed_duration_timers(
    events: DataFrame, keys: Sequence[str], is_start: Column, duration_micros: int
) -> DataFrame:
    """Emit the ``keys`` of each start event after ``duration_micros``. Duplicates share a timer.

    A later start event for the same key does not reset an earlier timer. A start event that is
    already older than the duration when it arrives may never fire.
    """
    # Every event must advance the watermark, so the filter must not be pushed below it.
    watermarked = (
        events.withColumn("at", _event_time())
        .withWatermark("at", f"{duration_micros // SECOND} seconds")
        .select(*keys, "at", alias_without_pushdown(starts=is_start))
    )
    # The watermark lags by the duration, and Spark emits a group once it passes the start time.
    return watermarked.filter("starts").groupBy(*keys, "at").count().select(*keys)


def _event_time() -> Column:
    return timestamp_micros(
        least(greatest("event_timestamp", lit(0)), lit(_MAX_TIMESTAMP_MICROS))
    )


def start_timer_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Progress], tuple[Sequence[Write], Progress]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query over events and timers that appends a row to `STREAM_STATE` after each batch.

    ``process_batch`` takes a micro-batch and the progress so far, with the current batch id, and
    returns its writes and the updated progress. A timer fires in the batch after the one that
    advanced the watermark past it; Spark runs that batch even if no new files have arrived.
    """
    spark = store.spark
    progress_key = f"{name}.progress"

    def handle_batch(
        batch: DataFrame, batch_id: int
    ) -> tuple[Sequence[Write], ProgressMarkers]:
        # The streaming SparkSession has only as many shuffle partitions as its state, and no AQE.
        # A union uses the session of its first DataFrame, so this moves the batch to the caller's.
        batch = spark.createDataFrame([], batch.schema).limit(0).unionByName(batch)
        writes, progress = process_batch(
            batch, Progress(*store.mark(progress_key, ()))._replace(batch=batch_id)
        )
        log.info("%s holds %d after batch %d", name, progress.held, batch_id)
        metrics = {
            "stream": name,
            "batch": batch_id,
            "stream_time": progress.time,
            "held": progress.held,
        }
        metrics_df = spark.range(0, 1, 1, 1).select(
            *alias_columns(**{k: lit(v) for k, v in metrics.items()})
        )
        existing_df = store.read(STREAM_STATE, [f"{name}-{batch_id // 1000}"])
        return [*writes, STREAM_STATE.replace(existing_df.unionByName(metrics_df))], {
            progress_key: progress
        }

    # Merge session windows before the shuffle, so a cloned id sends only a few rows to its task.
    previous_value = spark.conf.get(_MERGE_BEFORE_SHUFFLE)
    spark.conf.set(_MERGE_BEFORE_SHUFFLE, True)
    try:
        return start_micro_batch_query(
            stream, "append", store, name, handle_batch, every
        )
    finally:
        spark.conf.set(_MERGE_BEFORE_SHUFFLE, previous_value)
