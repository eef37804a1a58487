"""Reader for per-app event exports, each with its own location, file format and schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from appgauge.execution import run_concurrently, create_small_split_session
from appgauge.files import HadoopFileSystem
from appgauge.functions.clock import parse_compact_day
from appgauge.operators.reconciliation import (
    FILLED,
    conform_to_schema,
    plan_field_actions,
)
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import SHARD_KEY
from appgauge.operators.validation import InvalidInputError, raise_row_error
from appgauge.sources import schemas
from appgauge.sources.file_sets import FileSet
from appgauge.sources.shard_sources import (
    Apps,
    ShardFiles,
    list_files,
    with_file_metadata,
)

# Action for a field that is missing from the files but derived from the export's app or folder names.
DERIVED = "derived"

_FIELD_ACTIONS_SCHEMA = "app string, field string, action string, found_as string"
_EVENTS_WITH_FILE_SCHEMA = f"{schemas.APP_EVENTS}, part string, stamp string"
_SHARD_FOLDER_PATTERN = "/events_(intraday_)?([0-9]{8})/"


@dataclass(frozen=True)
class Export:
    """Configuration of one app's event export. ``app`` overrides any app value in the data.

    Attributes:
        location: A file or an arbitrarily nested folder on any file system. Rows must either have
            ``table_date`` and ``is_intraday``, possibly as partition columns, or be in shard folders.
        file_format: Any Spark file format, such as ``parquet``, ``orc`` or ``json``.
        schema: The file schema as DDL. By default it is inferred from the files that a run already
            reads, which allows fields to be added, dropped or change type between files.
        shard_folders: Whether the location contains folders named ``events_[intraday_]YYYYMMDD``.
    """

    app: str
    location: str
    file_format: str = "parquet"
    schema: str | None = None
    shard_folders: bool = False


class _ExportScan(NamedTuple):
    """An app's ``files`` with source schema ``found``, and their ``rows`` in the common schema."""

    app: str
    files: Sequence[str]
    found: StructType
    rows: DataFrame


class Exports(ShardFiles):
    """A raw event source that combines several apps' exports. Every scan lists the files again.

    With ``small_tasks``, input splits are small enough for a task to sort in memory when copying.
    """

    def __init__(
        self, spark: SparkSession, exports: Iterable[Export], small_tasks: bool = False
    ):
        self.spark, self._small_tasks, exports = spark, small_tasks, list(exports)
        self.by_app = {export.app: export for export in exports}
        if len(self.by_app) < len(exports):
            raise ValueError("An app can have only one export")
        self._opened: dict[tuple[Export, frozenset[str]], list[_ExportScan]] = {}

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Exports:
        """Load exports from a JSON array of objects with the attributes of `Export`."""
        entries = json.loads(HadoopFileSystem(spark, path).read_bytes(path))
        return cls(spark, (Export(**entry) for entry in entries))

    def events(self, apps: Apps = None) -> DataFrame:
        """Read the raw events of ``apps`` (default: all) in place, conformed to the common schema."""
        return self.scanned(apps).drop("part", "stamp")

    def declared_actions(self, apps: Apps = None) -> DataFrame:
        """Return ``action`` and ``found_as`` per ``app`` and ``field``, using only declared schemas."""
        actions = [
            action
            for export in self._of(apps)
            for action in _iter_field_actions(
                export.app, StructType.fromDDL(export.schema or "struct<>")
            )
        ]
        return self._frame(actions, _FIELD_ACTIONS_SCHEMA)

    def shard_actions(self, listing: DataFrame) -> DataFrame:
        """Return field actions like `declared_actions`, but per shard for the files in ``listing``.

        A field has multiple rows if its schema differs between the files of a shard.
        """
        files, actions = [], []
        for scan_id, scan in enumerate(self._scans(listing, None)):
            files += [
                {"app": scan.app, "part": path, "scan": scan_id} for path in scan.files
            ]
            actions += [
                action | {"scan": scan_id}
                for action in _iter_field_actions(scan.app, scan.found)
            ]
        return (
            listing.join(
                self._frame(files, "app string, part string, scan long"),
                ["app", "part"],
            )
            .join(
                self._frame(actions, f"{_FIELD_ACTIONS_SCHEMA}, scan long"),
                ["app", "scan"],
            )
            .select(*SHARD_KEY, "field", "action", "found_as")
            .distinct()
        )

    def parts(self, known: DataFrame, apps: Apps) -> DataFrame:
        self._opened.clear()
        return super().parts(known, apps)

    def listed(self, apps: Apps) -> DataFrame:
        def list_export_files(export: Export) -> DataFrame:
            with _wrap_export_errors(export):
                listing = list_files(self.spark, export.location, repr(export))
                if not HadoopFileSystem(self.spark, export.location).names(
                    export.location
                ):
                    raise InvalidInputError(f"{export.location} is empty")
            return listing.withColumn("app", lit(export.app))

        empty_listing = self._nothing().select("part", "stamp", "app")
        return union_all([empty_listing, *map(list_export_files, self._of(apps))])

    def scanned(self, apps: Apps) -> DataFrame:
        return self.rows(self.listed(apps), apps)

    def rows(self, parts: DataFrame, apps: Apps) -> DataFrame:
        return union_all(
            [self._nothing(), *(scan.rows for scan in self._scans(parts, apps))]
        )

    def has_files_per_app(self) -> bool:
        return True

    def _nothing(self) -> DataFrame:
        return self._frame([], _EVENTS_WITH_FILE_SCHEMA)

    def _frame(self, rows: list[dict], schema: str) -> DataFrame:
        if not rows:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.createDataFrame(pa.Table.from_pylist(rows), schema)

    def _of(self, apps: Apps) -> list[Export]:
        return [
            export for app, export in self.by_app.items() if apps is None or app in apps
        ]

    def _scans(self, listing: DataFrame, apps: Apps) -> list[_ExportScan]:
        """Return scans of the listed files. Collects their paths, as Spark's own file index does."""
        files_by_app = dict(listing.groupBy("app").agg(collect_set("part")).collect())
        cache_keys = [
            (export, frozenset(files_by_app[export.app]))
            for export in self._of(apps)
            if export.app in files_by_app
        ]
        uncached_keys = [key for key in cache_keys if key not in self._opened]
        new_scans = run_concurrently(
            self.spark, *(partial(self._open, *key) for key in uncached_keys)
        )
        self._opened.update(zip(uncached_keys, new_scans, strict=True))
        return [scan for key in cache_keys for scan in self._opened[key]]

    def _open(self, export: Export, files: Iterable[str]) -> list[_ExportScan]:
        with _wrap_export_errors(export):
            is_folder = HadoopFileSystem(self.spark, export.location).is_folder(
                export.location
            )
            base_path = (
                export.location if is_folder and not export.shard_folders else None
            )
            spark = self.spark
            if self._small_tasks:
                spark = create_small_split_session(spark, export.file_format)
            scans = FileSet(spark, export.file_format, export.schema, base_path).scans(
                files
            )
            return [
                _ExportScan(export.app, paths, df.schema, _conform_export(df, export))
                for paths, df in scans
            ]


def _iter_field_actions(app: str, source_schema: StructType) -> Iterator[dict]:
    for planned in plan_field_actions(
        source_schema, StructType.fromDDL(schemas.APP_EVENTS)
    ):
        action = (
            DERIVED
            if planned.field in SHARD_KEY and planned.action == FILLED
            else planned.action
        )
        yield {"app": app} | planned._replace(action=action)._asdict()


def _conform_export(df: DataFrame, export: Export) -> DataFrame:
    target_schema = StructType.fromDDL(_EVENTS_WITH_FILE_SCHEMA)
    conformed = conform_to_schema(
        with_file_metadata(df.drop("part", "stamp"), repr(export)), target_schema
    )
    shard_columns = {name: col(name) for name in ("table_date", "is_intraday")}
    # Referencing the file path in a partition column's expression would prevent partition pruning.
    source_path = col("part") if export.shard_folders else lit(export.location)
    if export.shard_folders:
        intraday_prefix, day = (
            regexp_extract("part", f".*{_SHARD_FOLDER_PATTERN}", group)
            for group in (1, 2)
        )
        shard_columns = {
            "table_date": parse_compact_day(day),
            "is_intraday": intraday_prefix != "",
        }

    def require_non_null(name: str, value: Column) -> Column:
        return coalesce(
            value, raise_row_error(concat(lit(f"No {name} for a row of "), source_path))
        )

    validated_columns = {
        name: require_non_null(name, value) for name, value in shard_columns.items()
    }
    return conformed.withColumns({"app": lit(export.app), **validated_columns})


@contextmanager
def _wrap_export_errors(export: Export) -> Iterator[None]:
    """Re-raise Spark's read planning errors, such as a missing folder, as `InvalidInputError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise InvalidInputError(f"{export.location} cannot be read: {error}") from error
