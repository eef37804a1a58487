"""Maintain a rollup with one row per user and day, preserving history after the exports expire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.execution import materialize
from appgauge.functions.columns import alias_columns
from appgauge.jobs.shard_feed import ShardChanges, ShardChangeFeed, get_shard_dates
from appgauge.operators.merges import upsert
from appgauge.operators.profiles import user_days
from appgauge.operators.shards import exclude_robots
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.events import normalize_events
from appgauge.sources.shard_sources import Apps
from appgauge.sources.tables import Tables

CONSUMER = "rollup"

USER_DAYS = Table(
    "user_days",
    """app string, table_date date, user_pseudo_id string, provisional boolean, events bigint,
    first_opens bigint, sessions bigint, ad_impressions bigint, purchases bigint, first_ts bigint,
    last_ts bigint, minutes double, progress double, country string, version string,
    stage_mask bigint""",
    partition="table_date",
    prunable=True,
)
ROLLED_UP_SHARDS = Table(
    "user_day_shards", "app string, table_date date, is_final boolean, content string"
)

_APP_DATE_KEYS = ["app", "table_date"]


def roll_up_user_days(
    store: Store, tables: Tables, settings: Settings, apps: Apps = None
) -> DataFrame:
    """Roll up new or changed shards and return them. No other shards are read."""
    changes = ShardChangeFeed(store, tables.shards).scan(apps).unread(CONSUMER, apps)
    return roll_up_changes(store, changes, settings)


def roll_up_changes(
    store: Store, changes: ShardChanges, settings: Settings
) -> DataFrame:
    """Apply ``changes`` to `USER_DAYS` and return the shards that were rolled up.

    A non-empty final shard permanently replaces the intraday rows for its date. Rows from removed
    shards are retained, and dates without a new shard are not rewritten.
    """
    shard_cols = alias_columns(is_final=~col("is_intraday"), content="stamp")
    existing = store.read(ROLLED_UP_SHARDS)
    incoming = changes.report.filter("events > 0").select(*_APP_DATE_KEYS, *shard_cols)
    merged = materialize(upsert(existing, incoming, _APP_DATE_KEYS, "is_final"))
    changed = merged.join(existing, existing.columns, "anti")
    shards_to_process = changed.select(
        *_APP_DATE_KEYS, (~col("is_final")).alias("is_intraday")
    )
    if changes:
        partitions = [day.isoformat() for day in get_shard_dates(shards_to_process)]
        human_events = exclude_robots(
            normalize_events(changes.events(shards_to_process), settings.zone)
        )
        unchanged = store.read(USER_DAYS, partitions).join(
            shards_to_process, _APP_DATE_KEYS, "anti"
        )
        store.commit(
            USER_DAYS.replace(
                user_days(human_events, settings.ladder).unionByName(unchanged),
                partitions,
            ),
            ROLLED_UP_SHARDS.overwrite(merged),
            marks=changes.marks,
        )
    return shards_to_process
