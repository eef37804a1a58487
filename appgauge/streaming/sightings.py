"""Exact streaming deduplication of observations, with state limited to recent days.

Spark's state holds each key's observations for recent days, so an on-time row costs one state
lookup. A watermark evicts older days. It also makes Spark drop their late rows, so every row is
additionally sent through a stateless branch. A key with no result from state is late, and is looked
up in its day's `EvidenceLog` partition. Both branches pre-aggregate the rows of a cloned user ID
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    current_timestamp,
    first,
    flatten,
    greatest,
    least,
    lit,
    size,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import run_concurrently, materialize
from appgauge.functions.columns import alias_columns
from appgauge.operators.shaping import union_all
from appgauge.sinks.store import Store, Write
from appgauge.streaming.arrivals import start
from appgauge.streaming.evidence import EvidenceLog

# A row can land in a shard dated three days later, which takes two more days to be finalized.
STATE_RETENTION_DAYS = 7

# The year 2243, in days since 1970. Caps outlier dates that would overflow a timestamp.
_MAX_EPOCH_DAY = 100_000
_SECONDS_PER_DAY = 86_400


def start_observation_stream(
    observations: DataFrame,
    store: Store,
    name: str,
    build_writes: Callable[[DataFrame], Sequence[Write]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits ``build_writes(new_observations)`` for each non-empty batch.

    Args:
        observations: The observed value (``sighting``) and its key columns, including ``day``. All
            must be non-null. A key may have many rows, but must have few distinct values.
        build_writes: Receives the keys that have ``new`` observations, with their previous ones in
            ``before``. Both columns are arrays of distinct values.
    """
    keys = observations.drop("sighting").columns
    evidence_log = EvidenceLog(store, history_folder(name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> Sequence[Write]:
        aggregations = alias_columns(
            given=collect_set("sighting"), before=first("before", ignorenulls=True)
        )
        observations_by_key = materialize(batch_df.groupBy(*keys).agg(*aggregations))
        late_day = when(col("before").isNull(), col("day").cast("string"))
        key_count, late_days = observations_by_key.agg(
            count("*"), collect_set(late_day)
        ).first()
        if not key_count:
            return []
        if late_days:
            history = evidence_log.read(
                late_days,
                _to_history_rows(
                    _filter_new_observations(observations_by_key), batch_id
                ).schema,
            )
            observations_by_key = materialize(
                _join_late_key_history(
                    observations_by_key, keys, history.filter(col("batch") < batch_id)
                )
            )
        new_observations = _filter_new_observations(observations_by_key)
        writes, _ = run_concurrently(
            store.spark,
            lambda: build_writes(new_observations),
            lambda: evidence_log.append(_to_history_rows(new_observations, batch_id)),
        )
        return writes

    return start(
        union_all([observations, _remembered(observations, keys)]),
        store,
        name,
        process_batch,
        every,
    )


def history_folder(name: str) -> str:
    """Return the store folder holding the named stream's observation history for late rows."""
    return f"{name}_evidence"


def _remembered(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each batch key's previous observations as ``before``, unless its day was evicted."""
    # The timestamp identifies the batch, because Spark logs it and reuses it on replay.
    batch_ts = unix_micros(current_timestamp())
    state = (
        _with_event_time(observations)
        .withColumn("batch", batch_ts)
        .groupBy(*keys, "at")
        .agg(collect_set(struct("batch", "sighting")).alias("seen"))
    )
    previous = F.filter("seen", lambda obs: obs["batch"] != batch_ts)
    return state.select(*keys, array_distinct(previous["sighting"]).alias("before"))


def _with_event_time(df: DataFrame) -> DataFrame:
    """Add the watermarked event-time column ``at``, derived from ``day``.

    A day that has not started in any time zone is kept in state but does not advance the watermark.
    Otherwise, a single incorrect clock would permanently make all subsequent rows late.
    """
    epoch_day = least(greatest(unix_date("day"), lit(0)), lit(_MAX_EPOCH_DAY)).cast(
        "long"
    )
    epoch_seconds = epoch_day * _SECONDS_PER_DAY
    now = unix_seconds(current_timestamp())
    valid_seconds = when(
        epoch_seconds <= now + _SECONDS_PER_DAY, epoch_seconds
    ).otherwise(0)
    timestamped = df.withColumn("clock", timestamp_seconds(valid_seconds))
    watermarked = timestamped.withWatermark("clock", f"{STATE_RETENTION_DAYS} days")
    # Spark identifies the watermark column by its metadata.
    event_time = timestamp_seconds(epoch_seconds).alias(
        "at", metadata=watermarked.schema["clock"].metadata
    )
    return watermarked.select(*df.columns, event_time)


def _join_late_key_history(
    observations_by_key: DataFrame, keys: Sequence[str], history: DataFrame
) -> DataFrame:
    """Populate ``before`` for late keys from the stored ``history``."""
    is_late = col("before").isNull()
    matches = (
        observations_by_key.filter(is_late)
        .join(history, list(keys), "left")
        .groupBy(*keys)
    )
    previous = array_distinct(flatten(collect_list("new")))
    late_observations = matches.agg(
        *alias_columns(given=first("given"), before=previous)
    )
    return late_observations.unionByName(observations_by_key.filter(~is_late))


def _filter_new_observations(observations_by_key: DataFrame) -> DataFrame:
    with_new_values = observations_by_key.withColumn(
        "new", array_except("given", "before")
    )
    return with_new_values.filter(size("new") > 0).drop("given")


def _to_history_rows(new_observations: DataFrame, batch_id: int) -> DataFrame:
    return new_observations.drop("before").withColumn(
        "batch", lit(batch_id).cast("long")
    )
