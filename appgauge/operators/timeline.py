"""Per-user event timelines with sequence numbers and the time gaps between events.

A per-user window is enough for most users. However, an ID shared by cloned devices can account for
a third of the log, and its window would run in one task. Such heavy users are range-partitioned
into chunks that are numbered in parallel and then offset by the row counts of preceding chunks.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from appgauge.execution import broadcast_if_small, materialize
from appgauge.functions.columns import alias_columns
from appgauge.functions.text import short_user_hash
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import USER_KEY

HEAVY_USER_EVENT_THRESHOLD = 100_000

_SORT_COLUMNS = ("event_timestamp", "event_name", "step", "pct", "secs_since_install")


def user_timeline(
    events: DataFrame,
    tags: Collection[str] | None = None,
    day: date | None = None,
    heavy_user_events: int = HEAVY_USER_EVENT_THRESHOLD,
) -> DataFrame:
    """Build user timelines, optionally filtered by short user hash (``tags``) and shard date."""
    events = filter_events_with_user(events)
    if tags is not None:
        events = events.filter(short_user_hash("user_pseudo_id").isin(*tags))
    if day is not None:
        events = events.filter(col("table_date") == day)
    user_events = events.select(*USER_KEY, *_SORT_COLUMNS)
    event_counts = user_events.groupBy(*USER_KEY).count()
    heavy_users = broadcast_if_small(
        event_counts.filter(col("count") > heavy_user_events).select(*USER_KEY)
    )
    if heavy_users.isEmpty():
        sequenced = _sequence_events(user_events)
    else:
        regular, skewed = (
            user_events.join(heavy_users, list(USER_KEY), how)
            for how in ("anti", "semi")
        )
        sequenced = _sequence_events(regular).unionByName(
            _sequence_events_in_chunks(skewed)
        )
    return sequenced.select(
        "app",
        "user_pseudo_id",
        *alias_columns(
            seq=col("seq").cast("bigint"), tag=short_user_hash("user_pseudo_id")
        ),
        *_SORT_COLUMNS,
        (col("event_timestamp") - col("previous")).alias("gap_micros"),
        "user_events",
        "name_events",
        "span_micros",
    )


def _sequence_events(events: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy(*USER_KEY).orderBy(*_SORT_COLUMNS)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_ts = col("event_timestamp")
    return events.select(
        "*",
        *alias_columns(
            seq=row_number().over(ordered_window),
            previous=lag(event_ts).over(ordered_window),
            user_events=count("*").over(unbounded_window),
            span_micros=F.max(event_ts).over(unbounded_window)
            - F.min(event_ts).over(unbounded_window),
        ),
    ).withColumn(
        "name_events", count("*").over(Window.partitionBy(*USER_KEY, "event_name"))
    )


def _sequence_events_in_chunks(events: DataFrame) -> DataFrame:
    # The row ID lets identical rows be split across partitions. Materialize the result so that the
    # chunk sizes and the row numbering use the same partition boundaries.
    chunks = materialize(
        events.withColumn("row_id", monotonically_increasing_id())
        .repartitionByRange(*USER_KEY, *_SORT_COLUMNS, "row_id")
        .select(*USER_KEY, *_SORT_COLUMNS, spark_partition_id().alias("piece"))
    )
    event_ts = col("event_timestamp")
    user_window = Window.partitionBy(*USER_KEY)
    offset_window = user_window.orderBy("piece")
    chunk_offsets = (
        chunks.groupBy(*USER_KEY, "piece")
        .agg(
            *alias_columns(size=count("*"), first=F.min(event_ts), last=F.max(event_ts))
        )
        .select(
            *USER_KEY,
            "piece",
            *alias_columns(
                rows_before=F.sum("size").over(offset_window) - col("size"),
                time_before=lag("last").over(offset_window),
                user_events=F.sum("size").over(user_window),
                span_micros=F.max("last").over(user_window)
                - F.min("first").over(user_window),
            ),
        )
    )
    event_name_counts = chunks.groupBy(*USER_KEY, "event_name").agg(
        count("*").alias("name_events")
    )
    chunk_window = Window.partitionBy(*USER_KEY, "piece").orderBy(*_SORT_COLUMNS)
    return (
        chunks.join(broadcast_if_small(event_name_counts), [*USER_KEY, "event_name"])
        .join(chunk_offsets, [*USER_KEY, "piece"])
        .select(
            "*",
            *alias_columns(
                seq=col("rows_before") + row_number().over(chunk_window),
                previous=coalesce(lag(event_ts).over(chunk_window), "time_before"),
            ),
        )
        .drop("piece", "rows_before", "time_before")
    )
