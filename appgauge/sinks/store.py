"""File-based storage that persists tables and progress markers (``marks``) between job runs.

A run writes changed partitions to new folders, then publishes a small manifest that lists each
table's current folders and the markers. Readers see the previous snapshot until then, so an
interrupted run exposes no partial state and is safe to retry. Files are never overwritten or
deleted in place.

    <root>/manifests/0000000007.json
    <root>/<table>/write=v7-<id>/part=<partition>/...

Only one process may write to a store at a time. Its threads may commit different tables
concurrently.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from appgauge.execution import run_concurrently, materialize, create_scratch_dir
from appgauge.files import HadoopFileSystem

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        schema: The schema as DDL. Only required if the table may be read before its first write.
        partition: A SQL expression for the partition key. Runs replace whole partitions.
            It must have low cardinality, such as days, months or apps.
        prunable: Whether the partition key is a plain date column. If so, folders are named after
            the column, and filters on it prune partitions.
        newest_first: A column that each partition's files are sorted by, in descending order.
        clustered: Whether each task holds rows for only a few partitions, so that writes can skip
            the shuffle.
        sorted_by: SQL sort keys for each file, so that filters on them can skip most of its data.
    """

    name: str
    schema: str | None = None
    partition: str | None = None
    prunable: bool = False
    newest_first: str | None = None
    clustered: bool = False
    sorted_by: Sequence[str] = ()
    file_format: str = "parquet"

    @property
    def folder_column(self) -> str:
        return self.partition if self.prunable else "part"

    def overwrite(self, df: DataFrame) -> Write:
        """Return a write that overwrites the whole table."""
        return Write(self, df, None)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> Write:
        """Return a write that overwrites the partitions present in ``df``.

        Existing data in ``partitions`` is dropped even if ``df`` has no rows for them.
        """
        return Write(self, df, partitions)


@dataclass(frozen=True)
class Write:
    """A pending write: the rows to commit and the partitions they replace (None for all)."""

    table: Table
    rows: DataFrame
    supersedes: Collection[str] | None


def by_month(date_expr: str) -> str:
    """Return a ``yyyy-MM`` partition expression for a date."""
    return f"substring(cast({date_expr} as string), 1, 7)"


def by_utc_month(timestamp_expr: str) -> str:
    """Return a UTC ``yyyy-MM`` partition expression for a timestamp, in any session time zone."""
    return by_month(
        f"date_from_unix_date(cast(unix_seconds({timestamp_expr}) div 86400 as int))"
    )


class Store:
    """Tables and progress markers stored under ``root``, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._lock = threading.Lock()
        self._manifest = self._latest_manifest()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in shared scratch space that lasts until the Spark application ends."""
        return cls(spark, create_scratch_dir(spark, "store"))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def tables(self) -> dict[str, Table]:
        """Return the definitions needed to read all committed tables, keyed by name."""
        entries = sorted(self._manifest["tables"].items())
        return {name: Table(**entry["declared"]) for name, entry in entries}

    def mark(self, name: str, default: Any = None) -> Any:
        return self._manifest["marks"].get(name, default)

    def folders(self, table: Table) -> dict[str, str]:
        """Map each of the table's partitions to its current folder."""
        folders = self._manifest["tables"].get(table.name, {}).get("folders", {})
        return {
            partition: f"{self.root}/{folder}" for partition, folder in folders.items()
        }

    def retired_paths(self) -> list[str]:
        """List old manifests, and write and partition folders that are no longer referenced.

        Only call this while no batch job is running. A running stream is safe, because its single
        in-flight write always targets the next version. The paths can be deleted once all readers
        that started before the latest commit have finished.
        """
        manifest_dir = f"{self.root}/manifests"
        stale_paths = [
            f"{manifest_dir}/{name}" for name in self._files.names(manifest_dir)[:-1]
        ]
        manifest = self._latest_manifest()
        for name, entry in manifest["tables"].items():
            active_paths = {
                f"{self.root}/{folder}" for folder in entry["folders"].values()
            }
            for write_folder in self._files.names(f"{self.root}/{name}"):
                path = f"{self.root}/{name}/{write_folder}"
                if (
                    path not in active_paths
                    and _parse_write_version(write_folder) <= manifest["version"]
                ):
                    child_paths = [
                        f"{path}/{child}" for child in self._files.names(path)
                    ]
                    unused_paths = [
                        child for child in child_paths if child not in active_paths
                    ]
                    stale_paths += (
                        [path] if unused_paths == child_paths else unused_paths
                    )
        return stale_paths

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given ``partitions``, or the whole table if None."""
        schema = self._schema(table)
        folders = [
            folder
            for partition, folder in self.folders(table).items()
            if partitions is None or partition in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        options = {"basePath": f"{self.root}/{table.name}"} if table.prunable else {}
        df = self.spark.read.load(folders, table.file_format, schema, **options)
        return df.select(*schema.names) if table.prunable else df

    def touched(self, table: Table, updates_df: DataFrame) -> list[str]:
        """Return the existing partitions affected by ``updates_df``."""
        existing_folders = self.folders(table)
        if not existing_folders:
            return []
        partitions = (
            updates_df.select(expr(table.partition).cast("string")).distinct().collect()
        )
        return [
            name
            for (partition,) in partitions
            if (name := partition or "") in existing_folders
        ]

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Write:
        """Return a write of ``merge_fn(existing, updates_df)``, limited to affected partitions."""
        if not self.folders(table):
            return table.replace(updates_df)
        updates_df = materialize(updates_df)
        affected_partitions = self.touched(table, updates_df)
        return table.replace(
            merge_fn(self.read(table, affected_partitions), updates_df),
            affected_partitions,
        )

    def replace_from(
        self, table: Table, start: date, predicate: Column, updates_df: DataFrame
    ) -> Write:
        """Return a write that deletes the rows matching ``predicate`` and inserts ``updates_df``.

        The table must be partitioned by month, and ``predicate`` must not match dates before
        ``start``.
        """
        months = [month for month in self.folders(table) if month >= f"{start:%Y-%m}"]
        return table.replace(
            self.read(table, months).filter(~predicate).unionByName(updates_df), months
        )

    def commit(self, *writes: Write, marks: Mapping[str, Any] | None = None) -> None:
        """Atomically commit all writes and progress markers."""
        entries = run_concurrently(
            self.spark, *(partial(self._write, write) for write in writes)
        )
        with self._lock:
            tables = dict(self._manifest["tables"])
            for write, entry in zip(writes, entries, strict=True):
                existing_folders = tables.get(write.table.name, {}).get("folders", {})
                superseded = set(
                    existing_folders if write.supersedes is None else write.supersedes
                )
                retained_folders = {
                    key: folder
                    for key, folder in existing_folders.items()
                    if key not in superseded
                }
                tables[write.table.name] = {
                    **entry,
                    "folders": retained_folders | entry["folders"],
                }
            manifest = {
                "version": self.version + 1,
                "tables": tables,
                "marks": {**self._manifest["marks"], **(marks or {})},
            }
            path = f"{self.root}/manifests/{manifest['version']:010d}.json"
            self._files.publish_text(path, json.dumps(manifest))
            self._manifest = manifest

    def _latest_manifest(self) -> dict[str, Any]:
        manifest_files = self._files.names(f"{self.root}/manifests")
        if not manifest_files:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(
            self._files.read_bytes(f"{self.root}/manifests/{manifest_files[-1]}")
        )

    def _schema(self, table: Table) -> StructType | str:
        if table.name in self._manifest["tables"]:
            return StructType.fromJson(self._manifest["tables"][table.name]["schema"])
        if table.schema is None:
            raise LookupError(f"No job has written {table.name} to {self.root} yet")
        return table.schema

    def _write(self, write: Write) -> dict[str, Any]:
        table, df = write.table, write.rows
        if table.schema:
            df = df.to(StructType.fromDDL(table.schema))
        folder = f"{table.name}/write=v{self.version + 1}-{uuid4().hex}"
        writer = df.write
        if table.partition:
            writer = _repartition_for_write(table, df).write.partitionBy(
                table.folder_column
            )
        writer.save(f"{self.root}/{folder}", table.file_format, ignoreNullFields=False)
        folders = {"": folder}
        if table.partition:
            folder_names = self._files.names(f"{self.root}/{folder}")
            folders = {
                _parse_partition_value(name): f"{folder}/{name}"
                for name in folder_names
            }
        return {
            "declared": asdict(table),
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition so that small partitions produce one file and large ones span multiple tasks."""
    partition_col = table.folder_column
    df = df.withColumn(partition_col, expr(table.partition))
    if table.newest_first:
        sort_keys = (col(partition_col), desc(table.newest_first))
        return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    if not table.clustered:
        df = df.hint("rebalance", partition_col)
    sort_keys = [expr(key) for key in table.sorted_by]
    return df.sortWithinPartitions(partition_col, *sort_keys) if sort_keys else df


def _parse_write_version(write_folder: str) -> int:
    """Parse a write's target store version from its folder name."""
    return int(write_folder.removeprefix("write=v").partition("-")[0])


def _parse_partition_value(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
