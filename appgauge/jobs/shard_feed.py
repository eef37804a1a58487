"""A change feed of added, restated and removed daily shards, shared by any number of jobs.

A *scan* compares a source's listing with the previous one and appends the differences to
`CHANGES`. A *consumer* is a job that checkpoints the last scan it processed. It gets the net
changes since then, reads only those shards, and commits its new checkpoint with its results.
Consumers can therefore run on any schedule and stop at any point without missing a backfill or
double counting.

    feed = ShardChangeFeed(store, ShardFolders(spark, exports))
    feed.scan()
    if changes := feed.unread("my job"):
        store.commit(MY_TABLE.replace(summarize(changes.events())), marks=changes.marks)
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from appgauge.execution import materialize
from appgauge.functions.columns import lookup, alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.merges import find_changed_values, aggregate_fingerprint
from appgauge.operators.shards import SHARD_KEY
from appgauge.operators.user_facts import is_event
from appgauge.sinks.shard_tables import ShardKey
from appgauge.sinks.store import Store, Table
from appgauge.sources.shard_sources import PARTS_SCHEMA, Apps, ShardSource, is_in_apps

ADDED = "added"
RESTATED = "restated"
REMOVED = "removed"

CHANGES = Table(
    "shard_changes",
    """scan int, app string, table_date date, is_intraday boolean, kind string, old_stamp string,
    new_stamp string""",
    partition="scan div 100",
)
LISTING = Table("shard_listing", PARTS_SCHEMA)

_LAST_SCAN_KEY = "shard_feed.scan"


@dataclass(frozen=True)
class ShardChangeFeed:
    """A change feed for ``source``, persisted in ``store``."""

    store: Store
    source: ShardSource

    def scan(self, apps: Apps = None) -> ShardChangeFeed:
        """Record the changes since the last scan, for all apps or at least for ``apps``."""
        previous_listing = self.store.read(LISTING)
        scan_id = self.store.mark(_LAST_SCAN_KEY, 0) + 1
        listing = materialize(self.source.parts(previous_listing, apps))
        changed = find_changed_values(
            _fingerprint_shards(previous_listing),
            _fingerprint_shards(listing),
            SHARD_KEY,
            "stamp",
        )
        if not changed.isEmpty():
            change_records = changed.select(
                "*", *alias_columns(scan=lit(scan_id), kind=_change_type())
            )
            self.store.commit(
                self.store.merge(
                    CHANGES,
                    change_records,
                    lambda existing, new: existing.unionByName(new),
                ),
                LISTING.overwrite(listing),
                marks={_LAST_SCAN_KEY: scan_id},
            )
        return self

    def unread(
        self, consumer: str, apps: Apps = None, store: Store | None = None
    ) -> ShardChanges:
        """Return the net changes between the checkpoint of ``consumer`` and the latest scan.

        Args:
            apps: Read only these apps' changes. The others stay unread.
            store: The store for the consumer's results and checkpoint. Defaults to the feed's.
        """
        checkpoint_key = f"shard_feed.read_by.{consumer}"
        last_scan = self.store.mark(_LAST_SCAN_KEY, 0)
        checkpoint = (store or self.store).mark(
            checkpoint_key, {"scan": 0, "ahead": {}}
        )
        pending = self.store.read(CHANGES).filter(
            is_in_apps(apps) & (col("scan") > checkpoint["scan"])
        )
        if app_offsets := checkpoint["ahead"]:
            app_offset = lookup(
                lit([*app_offsets]), lit([*app_offsets.values()]), col("app")
            )
            pending = pending.filter(col("scan") > zero_if_null(app_offset))
        net_changes = pending.groupBy(*SHARD_KEY).agg(
            *alias_columns(
                old_stamp=min_by("old_stamp", "scan"),
                new_stamp=max_by("new_stamp", "scan"),
            )
        )
        change_cols = alias_columns(kind=_change_type(), stamp="new_stamp")
        changed = net_changes.filter("NOT old_stamp <=> new_stamp").select(
            *SHARD_KEY, *change_cols
        )
        next_checkpoint = {"scan": last_scan, "ahead": {}}
        if apps is not None:
            next_checkpoint = checkpoint | {
                "ahead": app_offsets | dict.fromkeys(apps, last_scan)
            }
        listing = self.store.read(LISTING)
        return ShardChanges(
            materialize(changed),
            {checkpoint_key: next_checkpoint},
            self.source,
            listing,
            apps,
        )


@dataclass
class ShardChanges:
    """The changes a consumer has not processed yet. Falsy when empty.

    Attributes:
        shards: ``app``, ``table_date``, ``is_intraday``, the ``kind`` of change and the new
            ``stamp``. Excludes shards that were added and then removed since the checkpoint.
        marks: The new checkpoint, to be committed with the consumer's results.
    """

    shards: DataFrame
    marks: dict[str, dict]
    _source: ShardSource
    _listing: DataFrame
    _apps: Apps

    def __bool__(self) -> bool:
        return bool(self.kinds)

    @cached_property
    def kinds(self) -> dict[ShardKey, str]:
        """The change ``kind`` by shard key. Collects at most two rows per app and day."""
        return {
            tuple(key): kind
            for *key, kind in self.shards.select(*SHARD_KEY, "kind").collect()
        }

    @property
    def dates(self) -> list[date]:
        return sorted({day for _, day, _ in self.kinds})

    @property
    def parts(self) -> DataFrame:
        """The source listing entries for the added and restated shards."""
        return self._listing.join(self.shards, list(SHARD_KEY), "semi")

    def events(self, selected_shards: DataFrame | None = None) -> DataFrame:
        """Return events from added and restated shards, limited to ``selected_shards`` if given."""
        return (
            self._events
            if selected_shards is None
            else self._events.join(selected_shards, list(SHARD_KEY), "semi")
        )

    @cached_property
    def report(self) -> DataFrame:
        """`shards` with ``events`` and ``purchases`` counts, which are null for removed shards."""
        count_exprs = {
            "events": count("*"),
            "purchases": count_if(is_event("purchase")),
        }
        counts = self.events().groupBy(*SHARD_KEY).agg(*alias_columns(**count_exprs))
        filled_counts = {
            name: when(col("kind") != REMOVED, zero_if_null(name))
            for name in count_exprs
        }
        return materialize(
            self.shards.join(counts, list(SHARD_KEY), "left").withColumns(filled_counts)
        )

    @cached_property
    def _events(self) -> DataFrame:
        rows = self._source.rows(self.parts, self._apps)
        date_filtered = rows.filter(col("table_date").isin(self.dates))
        return date_filtered.join(self.shards, list(SHARD_KEY), "semi").drop(
            "part", "stamp"
        )


def get_shard_dates(shards: DataFrame) -> list[date]:
    """Return the distinct ``table_date`` values in ``shards``."""
    return [day for (day,) in shards.select("table_date").distinct().collect()]


def _fingerprint_shards(listing: DataFrame) -> DataFrame:
    return listing.groupBy(*SHARD_KEY).agg(
        aggregate_fingerprint(xxhash64("part", "stamp")).alias("stamp")
    )


def _change_type() -> Column:
    was_absent = col("old_stamp").isNull()
    is_absent = col("new_stamp").isNull()
    return when(was_absent, ADDED).when(is_absent, REMOVED).otherwise(RESTATED)
