"""Event tables partitioned by date, then by shard.

Apps deliver data at different times and restate individual shards. With a partition per shard,
each delivery is written once, without rewriting rows from other apps or shards.

    <table>/.../shard=2025-03-01.final.people.harbor/...
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, substring, url_encode, when

from appgauge.sinks.store import Store, Table, Write

ShardKey = tuple[str, date, bool]

_PARTITION_NAME = "shard"
_FINAL, _INTRADAY = "final", "intraday"


class Partition(NamedTuple):
    """A partition holding one shard, or one ``subset`` of it. Empty partitions are not stored."""

    name: str
    app: str
    table_date: date
    is_intraday: bool
    subset: str

    @classmethod
    def called(cls, name: str) -> Partition:
        date_str, shard_type, subset, app = name.split(".", 3)
        return cls(
            name,
            unquote_plus(app),
            date.fromisoformat(date_str),
            shard_type == _INTRADAY,
            subset,
        )

    @property
    def key(self) -> ShardKey:
        return self.app, self.table_date, self.is_intraday


def define_shard_table(name: str, schema: str, clustered: bool = False) -> Table:
    """Define an event table. Set ``clustered`` to skip the shuffle for input grouped by shard."""
    # Purchase and forgery events are rare. Sorting by event name lets their jobs skip Parquet pages.
    layout = {"prunable": True, "clustered": clustered, "sorted_by": ("event_name",)}
    return Table(name, f"{schema}, {_PARTITION_NAME} string", _PARTITION_NAME, **layout)


def list_partitions(store: Store, table: Table) -> list[Partition]:
    """List the table's current partitions without opening any files."""
    return [Partition.called(name) for name in store.folders(table)]


def replace_shards(
    store: Store,
    table: Table,
    rows: DataFrame,
    shards: Collection[ShardKey],
    subset: Column | None = None,
) -> Write:
    """Return a write that replaces ``shards`` with ``rows``, dropping shards with no new rows.

    Args:
        subset: A label that splits each shard into partitions that can be read separately.
    """
    shard_type = when(col("is_intraday"), _INTRADAY).otherwise(_FINAL)
    subset = lit("all") if subset is None else subset
    partition_name = concat_ws(".", "table_date", shard_type, subset, url_encode("app"))
    stale_partitions = [
        partition.name
        for partition in list_partitions(store, table)
        if partition.key in shards
    ]
    return table.replace(
        rows.withColumn(_PARTITION_NAME, partition_name), stale_partitions
    )


def read_partitions(
    store: Store, table: Table, partitions: Iterable[Partition] | None = None
) -> DataFrame:
    """Read events from the given ``partitions``, or from the whole table if None.

    ``table_date`` and ``is_intraday`` are derived from the folder names, so filters on them prune
    partitions. A filter on ``app`` skips other apps' files using Parquet statistics.
    """
    events = store.read(
        table,
        None if partitions is None else {partition.name for partition in partitions},
    )
    date_str = substring(_PARTITION_NAME, 1, 10)
    type_prefix = substring(_PARTITION_NAME, 12, len(_INTRADAY))
    derived_cols = {
        "table_date": date_str.cast("date"),
        "is_intraday": type_prefix == _INTRADAY,
    }
    return events.withColumns(derived_cols).drop(_PARTITION_NAME)
