"""File stream sources, and exactly-once commits of micro-batch results to a store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import scratch_scope
from appgauge.sinks.store import Store, Write

ProgressMarkers = Mapping[str, Any]


@dataclass(frozen=True)
class FileStreamSource:
    """A folder monitored recursively for new files, with a limit on files per micro-batch."""

    folder: str
    file_format: str = "parquet"
    files_per_batch: int = 1_000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.readStream.load(
            self.folder,
            self.file_format,
            schema,
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            mode="FAILFAST",
            # By default, Spark ignores files more than a week older than the newest file.
            maxFileAge="36500d",
        )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    build_writes: Callable[[DataFrame, int], Sequence[Write]],
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that commits ``build_writes(batch_df, batch_id)`` per batch."""
    return start_micro_batch_query(
        stream, "update", store, name, lambda *args: (build_writes(*args), {}), every
    )


def start_micro_batch_query(
    stream: DataFrame,
    output_mode: str,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], tuple[Sequence[Write], ProgressMarkers]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes and markers from ``process_batch(batch_df, batch_id)``.

    ``every`` is the trigger interval, such as ``5 minutes``. If omitted, the query processes the
    available data and stops. The next run resumes from the checkpoint, which is kept in the store.

    The batch ID is committed with the rows, so a batch replayed after a restart is not applied
    twice. It is still evaluated, because Spark needs that to rebuild the streaming state.
    """
    marker_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(marker_key, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            writes, markers = process_batch(batch_df, batch_id)
            store.commit(*writes, marks={**markers, marker_key: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{store.root}/checkpoints/{name}")
    )
