"""Load exported daily shards into a single flat event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit, when

from appgauge.execution import create_small_split_session
from appgauge.functions.columns import holds, alias_columns
from appgauge.operators.shards import is_human
from appgauge.settings import DayRange, Settings
from appgauge.sinks.shard_tables import (
    list_partitions,
    read_partitions,
    replace_shards,
    define_shard_table,
)
from appgauge.sinks.store import Store
from appgauge.sources import schemas
from appgauge.sources.events import flatten_events, with_parameters
from appgauge.sources.shard_folders import Shard, list_shards, read_shards
from appgauge.sources.shard_sources import EventRows, create_folder_parts_df

# Robot traffic and superseded intraday shards are excluded from the event table. They are retained
# in separate partitions because purchases, refunds and live reports still count them.
LOADED_SHARDS = define_shard_table("loaded_shards", schemas.FLAT_EVENTS, clustered=True)

_PEOPLE, _ROBOTS = "people", "robots"
_STAMPS_KEY = f"{LOADED_SHARDS.name}.stamps"


def load_event_shards(
    store: Store,
    base_path: str,
    settings: Settings,
    dates: DayRange | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load new or changed shard folders under ``base_path``, optionally limited to ``dates``.

    Each shard is read and written once, without a shuffle or a scan of existing rows. Folders whose
    file sizes and modification times match the previous load are skipped. Returns the total and
    robot row counts loaded per app.
    """
    spark = store.spark
    stored_fingerprints = store.mark(_STAMPS_KEY, {})
    fingerprints = list_shards(spark, base_path, dates)
    changed_shards = [
        shard
        for shard, fingerprint in fingerprints.items()
        if stored_fingerprints.get(shard.folder) != fingerprint
    ]
    changed_keys = {shard.key for shard in changed_shards}
    if changed_shards:
        raw_events = read_shards(
            create_small_split_session(spark, file_format),
            base_path,
            changed_shards,
            file_format,
        )
        flat_events = flatten_events(raw_events, settings.zone)
        subset = when(is_human(), _PEOPLE).otherwise(_ROBOTS)
        store.commit(
            replace_shards(store, LOADED_SHARDS, flat_events, changed_keys, subset),
            marks={
                _STAMPS_KEY: stored_fingerprints
                | {shard.folder: fingerprints[shard] for shard in changed_shards}
            },
        )
    written_partitions = (
        partition
        for partition in list_partitions(store, LOADED_SHARDS)
        if partition.key in changed_keys
    )
    by_app = read_partitions(store, LOADED_SHARDS, written_partitions).groupBy("app")
    return by_app.agg(
        *alias_columns(events=count("*"), robots=count_if(~holds(is_human())))
    )


def read_event_table(store: Store) -> DataFrame:
    """Read non-robot events, preferring a non-empty final shard over intraday per app and date.

    All other partitions are pruned, so their files are not opened.
    """
    partitions = list_partitions(store, LOADED_SHARDS)
    superseded_keys = {
        (p.app, p.table_date, True) for p in partitions if not p.is_intraday
    }
    selected = (
        p for p in partitions if p.subset == _PEOPLE and p.key not in superseded_keys
    )
    return read_partitions(store, LOADED_SHARDS, selected)


def read_event_log(store: Store) -> DataFrame:
    """Read all loaded events, unfiltered. Jobs get the same results as with raw events."""
    return with_parameters(read_partitions(store, LOADED_SHARDS))


def loaded_shards(store: Store) -> EventRows:
    """Expose `read_event_log` as a shard source for incremental jobs."""
    fingerprints = {
        Shard.in_folder(folder): fingerprint
        for folder, fingerprint in store.mark(_STAMPS_KEY, {}).items()
    }
    return EventRows(
        read_event_log(store), create_folder_parts_df(store.spark, fingerprints)
    )


def event_overview(events: DataFrame) -> DataFrame:
    """Select scalar columns and a parameter count from flat events for browsing."""
    return events.select(
        "app",
        "table_date",
        col("is_intraday").alias("provisional"),
        "user_pseudo_id",
        "event_name",
        "event_timestamp",
        "event_day",
        "first_touch_day",
        "country",
        "version",
        "install_source",
        "device_model",
        "os_version",
        coalesce(array_size("event_params.key"), lit(0)).alias("param_count"),
    )
