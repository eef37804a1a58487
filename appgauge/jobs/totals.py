"""Maintain exact all-time user counts per app, reading only new or changed shards.

A distinct count cannot be updated from the count alone, so the job stores each shard's users and
assigns every user to one shard that contains them, their *reference shard*. Returning users keep
their assignment, so a run rewrites only the affected month partitions, not the whole user table.
When a shard is restated or replaced, its users are reassigned. Nearly all appear in the new rows;
only the rest are looked up in older shards, and users found in no shard are no longer counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, lit, struct, when

from appgauge.execution import materialize
from appgauge.functions.columns import holds, alias_columns
from appgauge.jobs.shard_feed import REMOVED, ShardChanges, ShardChangeFeed
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import SHARD_KEY, is_human, filter_events_with_user
from appgauge.operators.user_facts import USER_KEY
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write, by_month
from appgauge.sources.events import normalize_events
from appgauge.sources.shard_sources import Apps
from appgauge.sources.tables import Tables

CONSUMER = "totals"

_USER_SHARD_SCHEMA = (
    "app string, table_date date, is_intraday boolean, user_pseudo_id string"
)

# Written without repartitioning: a shuffle by month would send all of a month's users to one task.
USERS = Table(
    "all_time_users", _USER_SHARD_SCHEMA, by_month("table_date"), clustered=True
)
SHARD_USERS = Table(
    "shard_users", _USER_SHARD_SCHEMA, by_month("table_date"), clustered=True
)
SHARDS = Table(
    "counted_shards",
    "app string, table_date date, is_intraday boolean, event_date string, removed boolean",
)


def update_totals(
    store: Store, tables: Tables, settings: Settings, apps: Apps = None
) -> DataFrame:
    """Update the all-time users from new or changed shards and return the total per app."""
    changes = ShardChangeFeed(store, tables.shards).scan(apps).unread(CONSUMER, apps)
    update_user_totals(store, changes, settings)
    return store.read(USERS).groupBy("app").agg(count("*").alias("total_users"))


def update_user_totals(store: Store, changes: ShardChanges, settings: Settings) -> None:
    """Apply ``changes`` to `USERS`, counting human users in both final and intraday shards.

    An intraday shard that was removed and superseded by a final shard no longer counts. Any other
    removed shard is treated as expired, and its users are retained.
    """
    if not changes:
        return
    human_cols = {
        name: when(is_human(), col(name)) for name in ("user_pseudo_id", "event_date")
    }
    events = normalize_events(changes.events(), settings.zone)
    user_activity = materialize(
        events.select(*SHARD_KEY, *alias_columns(**human_cols)).distinct()
    )
    shards = materialize(
        _merge_counted_shards(store.read(SHARDS), changes.shards, user_activity)
    )
    months = store.touched(SHARD_USERS, shards.filter("is_fresh OR is_void"))
    stale_shards = shards.filter("is_void")
    incoming = filter_events_with_user(user_activity).drop("event_date").distinct()
    unchanged = store.read(SHARD_USERS, months).join(
        stale_shards, list(SHARD_KEY), "anti"
    )
    store.commit(
        _build_users_write(store, incoming, stale_shards, months),
        SHARD_USERS.replace(incoming.unionByName(unchanged), months),
        SHARDS.overwrite(shards.filter("NOT is_void")),
        marks=changes.marks,
    )


def read_user_shards(store: Store) -> DataFrame:
    """Return the counted users and shards in the format that `data_status` expects."""
    return union_all(
        [store.read(USERS).select(*USER_KEY), store.read(SHARDS).drop("removed")]
    )


def _build_users_write(
    store: Store, incoming: DataFrame, stale_shards: DataFrame, months: list[str]
) -> Write:
    """Build the `USERS` write that replaces ``stale_shards``, all in ``months``, with new rows."""

    def read_valid_rows(table: Table, partitions: list[str] | None = None) -> DataFrame:
        return store.read(table, partitions).join(stale_shards, list(SHARD_KEY), "anti")

    if not store.folders(USERS):
        return USERS.replace(_deduplicate_users(incoming))
    orphaned_users = store.read(USERS, months).join(
        stale_shards, list(SHARD_KEY), "semi"
    )
    unmatched_users = materialize(orphaned_users.join(incoming, list(USER_KEY), "anti"))
    if not unmatched_users.isEmpty():
        incoming = incoming.unionByName(
            read_valid_rows(SHARD_USERS).join(unmatched_users, list(USER_KEY), "semi")
        )
    # Materializing tells Spark this table's size; if it is small, stored users are not shuffled.
    candidates = materialize(_deduplicate_users(incoming))
    existing = read_valid_rows(USERS).join(candidates, list(USER_KEY), "semi")
    inserts = materialize(candidates.join(existing, list(USER_KEY), "anti"))
    months = [*months, *store.touched(USERS, inserts)]
    return USERS.replace(inserts.unionByName(read_valid_rows(USERS, months)), months)


def _deduplicate_users(user_shards: DataFrame) -> DataFrame:
    """Keep each user's earliest shard, preferring final ones as intraday ones are soon replaced."""
    reference_shard = F.min(struct("is_intraday", "table_date")).alias("witness")
    return (
        user_shards.groupBy(*USER_KEY)
        .agg(reference_shard)
        .select(*USER_KEY, "witness.*")
    )


def _merge_counted_shards(
    existing: DataFrame, changed: DataFrame, user_activity: DataFrame
) -> DataFrame:
    """Combine already counted shards with new non-empty ones, flagging stale ones ``is_void``."""
    kind = col("kind")
    previous_shards = existing.join(changed, list(SHARD_KEY), "left").withColumns(
        {"removed": col("removed") | holds(kind == REMOVED), "is_fresh": lit(False)}
    )
    new_shards = user_activity.groupBy(*SHARD_KEY).agg(
        array_min(collect_set("event_date")).alias("event_date"),
        *alias_columns(removed=lit(False), is_fresh=lit(True)),
    )
    is_outdated = holds(kind != REMOVED)
    app_date_window = Window.partitionBy("app", "table_date")
    has_final = F.max(~col("is_intraday") & ~is_outdated).over(app_date_window)
    is_replaced = col("is_intraday") & col("removed") & has_final
    return union_all([previous_shards, new_shards]).withColumn(
        "is_void", is_outdated | is_replaced
    )
