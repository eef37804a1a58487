"""Reader for event exports that land as one folder per app and daily shard.

    <root>/<app>/events_YYYYMMDD/...            the final daily shard
    <root>/<app>/events_intraday_YYYYMMDD/...   partial data, until the final shard lands

App names are percent-encoded where needed to form valid folder names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, substring_index, xxhash64

from appgauge.execution import broadcast_if_small
from appgauge.files import HadoopFileSystem
from appgauge.functions.columns import alias_without_pushdown
from appgauge.settings import DayRange
from appgauge.sources import schemas


class Shard(NamedTuple):
    """A shard's key and its folder path relative to the root."""

    folder: str
    app: str
    table_date: date
    is_intraday: bool

    @classmethod
    def in_folder(cls, path: str) -> Shard:
        app, name = path.split("/")[-2:]
        day = date.fromisoformat(name[-8:])
        is_intraday = name.startswith("events_intraday_")
        return cls(f"{app}/{name}", unquote(app), day, is_intraday)

    @property
    def key(self) -> tuple[str, date, bool]:
        return self.app, self.table_date, self.is_intraday


def read_shard_folders(
    spark: SparkSession,
    root: str,
    days: DayRange | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all apps' raw events, deriving ``app``, ``table_date`` and ``is_intraday`` from the path.

    If ``days`` is given, folders for other dates are not opened. ``file_format`` is ``parquet`` or
    ``json``.
    """
    return read_shards(spark, root, _find_shards(spark, root, days), file_format)


def list_shards(
    spark: SparkSession, root: str, days: DayRange | None = None
) -> dict[Shard, str]:
    """Map each shard that has files to a fingerprint of their names, sizes and modification times.

    Spark lists the folders in parallel without opening any files.
    """
    shards_by_folder = {
        shard.folder: shard for shard in _find_shards(spark, root, days)
    }
    if not shards_by_folder:
        return {}
    files = spark.read.load(
        [f"{root}/{folder}" for folder in shards_by_folder], "binaryFile"
    )
    metadata_hash = xxhash64(
        substring_index("path", "/", -1), "length", "modificationTime"
    )
    fingerprints = (
        _with_folder(files).groupBy("folder").agg(F.hex(bit_xor(metadata_hash)))
    )
    return {
        shards_by_folder[folder]: fingerprint
        for folder, fingerprint in fingerprints.collect()
    }


def read_shards(
    spark: SparkSession,
    root: str,
    shards: Sequence[Shard],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the raw events of ``shards``. Shard keys are parsed once per folder and joined to the rows."""
    if not shards:
        return spark.createDataFrame([], schemas.APP_EVENTS)
    shard_lookup = spark.createDataFrame(
        pa.Table.from_pylist([shard._asdict() for shard in shards])
    )
    folders = [f"{root}/{shard.folder}" for shard in shards]
    events = spark.read.load(folders, file_format, schemas.SHARD_FILE, mode="FAILFAST")
    return (
        _with_folder(events)
        .join(broadcast_if_small(shard_lookup), "folder")
        .select("app", "table_date", "is_intraday", *events.columns)
    )


def _with_folder(df: DataFrame) -> DataFrame:
    # Spark reports file paths as URIs, where a plus sign is literal and must not decode to a space.
    encoded_folder = substring_index(
        substring_index("_metadata.file_path", "/", -3), "/", 2
    )
    decoded_folder = expr(
        "IF(contains(in_uri, '%'), url_decode(replace(in_uri, '+', '%2B')), in_uri)"
    )
    return df.select("*", alias_without_pushdown(in_uri=encoded_folder)).withColumn(
        "folder", decoded_folder
    )


def _find_shards(spark: SparkSession, root: str, days: DayRange | None) -> list[Shard]:
    pattern = f"{root.rstrip('/')}/[^_.]*/events_{{,intraday_}}{_build_date_glob(days)}"
    return [
        Shard.in_folder(path)
        for path in HadoopFileSystem(spark, root).matching(pattern)
    ]


def _build_date_glob(days: DayRange | None) -> str:
    if days is None:
        return "[0-9]" * 8
    suffixes = (
        f"{days.start + timedelta(offset):%Y%m%d}" for offset in range(days.days)
    )
    return f"{{{','.join(suffixes)}}}"
