"""Read selected files from a location whose schema may have evolved over time.

Spark's schema merging handles added and dropped fields, but fails when a field changes type. In
that case the files are sorted by name and bisected until each contiguous group merges. Names are
usually chronological, so a type change is found in a logarithmic number of steps, each of which
reads only file footers on the executors. Groups with the same schema are read in a single scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_TYPE_CONFLICT_ERROR_PREFIX = "CANNOT_MERGE_"


class Scan(NamedTuple):
    """A group of ``files`` that can be read with one schema, and their ``rows``."""

    files: Sequence[str]
    rows: DataFrame


@dataclass(frozen=True)
class FileSet:
    """Reader for a set of files in the same format.

    Attributes:
        schema: The schema of all files as DDL. By default it is inferred from the selected files only.
        base: The base path for discovering partition columns such as ``table_date=2025-03-01``.
    """

    spark: SparkSession
    file_format: str
    schema: str | None = None
    base: str | None = None

    def scans(self, files: Iterable[str]) -> list[Scan]:
        """Return one scan per schema in ``files``, which are URIs from Spark's file metadata."""
        scans_by_schema: dict[StructType, list[Scan]] = {}
        for scan in self._runs(sorted(files)):
            scans_by_schema.setdefault(scan.rows.schema, []).append(scan)
        return [
            self._joined(scans, schema) for schema, scans in scans_by_schema.items()
        ]

    def _runs(self, files: Sequence[str]) -> Iterator[Scan]:
        if not files:
            return
        try:
            yield self._scan(files, self.schema)
        except (PySparkException, Py4JJavaError) as error:
            if len(files) == 1 or _TYPE_CONFLICT_ERROR_PREFIX not in str(error):
                raise
            midpoint = len(files) // 2
            yield from self._runs(files[:midpoint])
            yield from self._runs(files[midpoint:])

    def _joined(self, scans: Sequence[Scan], schema: StructType) -> Scan:
        if len(scans) == 1:
            return scans[0]
        return self._scan([file for scan in scans for file in scan.files], schema)

    def _scan(self, files: Sequence[str], schema: StructType | str | None) -> Scan:
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file)) for file in files]
        # Drop JSON fields that are null or empty in every row, or Spark would infer them as strings.
        options = {"mergeSchema": True, "mode": "FAILFAST", "dropFieldIfAllNull": True}
        if self.base:
            options["basePath"] = self.base
        return Scan(
            files, self.spark.read.load(paths, self.file_format, schema, **options)
        )
