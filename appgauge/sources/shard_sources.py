"""Sources of daily shards, with change detection for each source type.

A source consists of *parts*, such as folders or files. Each part has a fingerprint (``stamp``) that
changes with its content, so changes can be detected by comparing two listings without reading rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from appgauge.execution import collect_if_small, create_small_split_session
from appgauge.functions.columns import alias_columns
from appgauge.operators.merges import aggregate_fingerprint, row_hash
from appgauge.operators.shards import SHARD_KEY
from appgauge.sources import schemas
from appgauge.sources.shard_folders import Shard, list_shards, read_shards

Apps = Collection[str] | None

PARTS_SCHEMA = (
    "app string, table_date date, is_intraday boolean, part string, stamp string"
)

# Maximum number of files inlined in the query plan. Above it, a join filters a scan of all files.
MAX_NAMED_FILES = 100_000

_FILE_KEY = ["part", "stamp"]


class ShardSource(ABC):
    """Base class for sources that provide the events of all apps."""

    @abstractmethod
    def parts(self, previous_parts: DataFrame, apps: Apps) -> DataFrame:
        """Return the current listing as `PARTS_SCHEMA`, with one row per part and shard in it.

        ``previous_parts`` is the last listing. If ``apps`` is set, other apps' rows may be stale.
        """

    @abstractmethod
    def rows(self, parts: DataFrame, apps: Apps) -> DataFrame:
        """Read the events in the given parts. The result may also include other events."""


def is_in_apps(apps: Apps) -> Column:
    """Return a predicate matching the rows of ``apps``. None matches all apps."""
    return lit(True) if apps is None else col("app").isin(*apps)


def create_folder_parts_df(spark: SparkSession, stamps: dict[Shard, str]) -> DataFrame:
    """Create a `PARTS_SCHEMA` DataFrame from shard folders and their fingerprints."""
    columns = [
        *zip(*((*shard.key, shard.folder, stamp) for shard, stamp in stamps.items()))
    ]
    return spark.createDataFrame(
        pa.table(columns, [*SHARD_KEY, *_FILE_KEY]) if stamps else [], PARTS_SCHEMA
    )


@dataclass(frozen=True)
class ShardFolders(ShardSource):
    """A source with one folder per app and shard under ``root``. Listing does not open files."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def parts(self, previous_parts: DataFrame, apps: Apps) -> DataFrame:
        return create_folder_parts_df(self.spark, list_shards(self.spark, self.root))

    def rows(self, parts: DataFrame, apps: Apps) -> DataFrame:
        shards = [
            Shard.in_folder(folder) for (folder,) in parts.select("part").collect()
        ]
        return read_shards(self._reader, self.root, shards, self.file_format)

    @cached_property
    def _reader(self) -> SparkSession:
        """A session with small input splits, so larger inputs get more tasks, not larger ones."""
        return create_small_split_session(self.spark, self.file_format)


def with_file_metadata(rows: DataFrame, read_as: str = "") -> DataFrame:
    """Add ``part`` (file path) and ``stamp`` (hash of size, mtime and ``read_as``) to a scan."""
    hash_inputs = (
        "_metadata.file_size",
        "_metadata.file_modification_time",
        lit(read_as),
    )
    return rows.select(
        "*",
        *alias_columns(part="_metadata.file_path", stamp=F.hex(xxhash64(*hash_inputs))),
    )


class ShardFiles(ShardSource):
    """A source of files in any layout. Only new or changed files are scanned to find shards."""

    @abstractmethod
    def listed(self, apps: Apps) -> DataFrame:
        """Return one row per file, with ``part`` and ``stamp`` from `with_file_metadata`."""

    @abstractmethod
    def scanned(self, apps: Apps) -> DataFrame:
        """Read the events of ``apps``, with the columns added by `with_file_metadata`."""

    @abstractmethod
    def has_files_per_app(self) -> bool:
        """Return whether one app can be read without opening another app's files."""

    def parts(self, previous_parts: DataFrame, apps: Apps) -> DataFrame:
        apps = apps if apps is not None and self.has_files_per_app() else None
        files = self.listed(apps)
        changed = (
            self.rows(files.join(previous_parts, _FILE_KEY, "anti"), apps)
            .select(*previous_parts.columns)
            .distinct()
        )
        unchanged = previous_parts.filter(is_in_apps(apps)).join(
            files, _FILE_KEY, "semi"
        )
        return changed.unionByName(unchanged).unionByName(
            previous_parts.filter(~is_in_apps(apps))
        )

    def rows(self, parts: DataFrame, apps: Apps) -> DataFrame:
        rows = self.scanned(apps)
        path_hashes = collect_if_small(
            parts.select(xxhash64("part")).distinct(), MAX_NAMED_FILES
        )
        if path_hashes is None:
            return rows.join(parts, "part", "semi")
        # Spark uses file path predicates to prune files before opening them.
        hash_literals = ", ".join(f"{value}L" for (value,) in path_hashes)
        return rows.filter(
            f"xxhash64(part) IN ({hash_literals})" if path_hashes else "false"
        )


def list_files(spark: SparkSession, path: str, read_as: str = "") -> DataFrame:
    """Recursively list ``part`` and ``stamp`` for the files in ``path`` without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return with_file_metadata(files, read_as).select(*_FILE_KEY)


@dataclass(frozen=True)
class EventTable(ShardFiles):
    """A Parquet table of raw events for all apps, with any partitioning or none."""

    spark: SparkSession
    path: str

    def listed(self, apps: Apps) -> DataFrame:
        return list_files(self.spark, self.path)

    def scanned(self, apps: Apps) -> DataFrame:
        rows = self.spark.read.schema(schemas.APP_EVENTS).parquet(self.path)
        return with_file_metadata(rows).filter(is_in_apps(apps))

    def has_files_per_app(self) -> bool:
        return self.listed(None).filter(~col("part").contains("/app=")).isEmpty()


@dataclass(frozen=True)
class EventRows(ShardSource):
    """A source backed by any DataFrame of events, such as a view.

    Without a ``listing``, shards are fingerprinted by a row checksum, which requires a full scan.
    """

    events: DataFrame
    listing: DataFrame | None = None

    def parts(self, previous_parts: DataFrame, apps: Apps) -> DataFrame:
        if self.listing is not None:
            return self.listing
        checksum = aggregate_fingerprint(row_hash(*self.events.columns))
        shards = self.events.filter(is_in_apps(apps)).groupBy(*SHARD_KEY)
        current_parts = shards.agg(*alias_columns(part=lit(""), stamp=checksum))
        return current_parts.unionByName(previous_parts.filter(~is_in_apps(apps)))

    def rows(self, parts: DataFrame, apps: Apps) -> DataFrame:
        return self.events.filter(is_in_apps(apps))
