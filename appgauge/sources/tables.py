"""Access to the raw input tables of the app portfolio."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from appgauge.settings import Settings
from appgauge.sources import schemas
from appgauge.sources.events import normalize_events
from appgauge.sources.exports import Exports
from appgauge.sources.shard_sources import EventRows, EventTable, ShardSource


class Tables:
    """The raw inputs, each a Parquet file or folder named ``<table>.parquet`` under ``folder``.

    Args:
        overrides: DataFrames to use in place of specific tables, such as newly ingested feeds.
        events: A normalized event log to use in place of ``app_events``, such as the loaded shards.
        shards: The source of those events, used by incremental jobs to detect changes. Without it,
            change detection needs a full scan of the given events. An `Exports` source also
            replaces ``app_events``, and is only opened in full when a job requests that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
        events: DataFrame | None = None,
        shards: ShardSource | None = None,
    ):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._frames = dict(overrides or {})
        self._events = events
        self._logs: dict[str, DataFrame] = {}
        events_override = self._frames.get("app_events") if events is None else events
        default_source = (
            EventTable(spark, self._path("app_events"))
            if events_override is None
            else EventRows(events_override)
        )
        self.shards = shards or default_source

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        if name == "app_events" and isinstance(self.shards, Exports):
            return self.shards.events()
        return self.spark.read.schema(schemas.BY_TABLE[name]).parquet(self._path(name))

    def events(self, settings: Settings) -> DataFrame:
        """Return the flattened, typed event log for all shards, including robot traffic."""
        if self._events is not None:
            return self._events
        if settings.zone not in self._logs:
            self._logs[settings.zone] = normalize_events(
                self["app_events"], settings.zone
            )
        return self._logs[settings.zone]


def read_events(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    """Read the normalized event log from the tables under ``folder``."""
    return Tables(spark, folder).events(settings)
