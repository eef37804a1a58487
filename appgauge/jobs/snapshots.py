"""Maintain a snapshot of each user's lifetime profile, partitioned by the day they joined."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.execution import materialize
from appgauge.operators.merges import aggregate_fingerprint, row_hash
from appgauge.operators.profiles import (
    PROFILE_FACTS,
    pseudonymize_users,
    profile_index,
    user_profiles,
)
from appgauge.operators.shards import settled
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

log = logging.getLogger(__name__)

SNAPSHOTS = Table(
    "user_snapshots", partition="joined_day", prunable=True, newest_first="joined_at"
)
INDEX = Table("profile_index")

_FINGERPRINTS_KEY = "user_snapshots.fingerprints"
_LAST_RUN_KEY = "user_snapshots.last_run"


class SnapshotRun(NamedTuple):
    """The computed profiles, with raw ids, and the ``joined_day`` partitions that changed."""

    profiles: DataFrame
    rewritten: list[str]
    removed: list[str]


def snapshot_users(store: Store, tables: Tables, settings: Settings) -> SnapshotRun:
    """Recompute all profiles and rewrite only the ``joined_day`` partitions that changed.

    Most old cohorts are inactive, so most partitions are not rewritten. Input with no users is
    treated as an outage and leaves the snapshots unchanged.
    """
    events = settled(tables.events(settings))
    users = materialize(
        compute_user_facts(events, *PROFILE_FACTS, ladder=settings.ladder)
    )
    profiles = user_profiles(users, settings.zone, settings.ladder)
    pseudonymized = pseudonymize_users(profiles)
    partition_col = col("joined_day").cast("string")
    # One fingerprint per partition.
    current = dict(
        pseudonymized.groupBy(partition_col)
        .agg(aggregate_fingerprint(row_hash(*pseudonymized.columns)))
        .collect()
    )
    if not current:
        log.warning("No users found; the snapshots are left as they are")
        return SnapshotRun(profiles, [], [])

    previous = store.mark(_FINGERPRINTS_KEY, {})
    rewritten = sorted(day for day in current if current[day] != previous.get(day))
    removed = sorted(previous.keys() - current.keys())
    writes = []
    if rewritten or removed:
        writes = [
            SNAPSHOTS.replace(
                pseudonymized.filter(partition_col.isin(rewritten)), removed
            ),
            INDEX.overwrite(profile_index(users, settings.zone)),
        ]
    run_stats = {
        "days": len(current),
        "rewritten": len(rewritten),
        "removed": len(removed),
    }
    store.commit(*writes, marks={_FINGERPRINTS_KEY: current, _LAST_RUN_KEY: run_stats})
    log.info("User snapshots: %s", run_stats)
    return SnapshotRun(profiles, rewritten, removed)
