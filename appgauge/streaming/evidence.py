"""A stream's event history, partitioned by day and used to reconcile late-arriving rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from appgauge.files import HadoopFileSystem
from appgauge.functions.clock import to_local_date
from appgauge.functions.columns import ColumnOrName
from appgauge.sinks.store import Store


def utc_day(micros: ColumnOrName) -> Column:
    return to_local_date(micros, "UTC")


@dataclass(frozen=True)
class EvidenceLog:
    """An append-only Parquet folder alongside a store's tables, partitioned by ``day``.

    Appends are not part of the store's commit, so a replayed batch appends its rows again. Readers
    must tolerate duplicates.
    """

    store: Store
    name: str

    @property
    def folder(self) -> str:
        return f"{self.store.root}/{self.name}"

    def append(self, df: DataFrame) -> None:
        self.append_unshuffled(df.hint("rebalance", "day"))

    def append_unshuffled(self, df: DataFrame) -> None:
        """Append data too large to be worth shuffling. Each task writes a file per day it holds."""
        df.write.parquet(self.folder, "append", partitionBy="day")

    def read(self, days: Iterable[date | str], schema: StructType) -> DataFrame:
        """Read the partitions for ``days`` without listing the files of other partitions."""
        spark = self.store.spark
        partitions = {f"day={day}" for day in days} & {
            *HadoopFileSystem(spark, self.folder).names(self.folder)
        }
        if not partitions:
            return spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.folder}/{name}" for name in sorted(partitions)]
        return spark.read.load(paths, "parquet", schema, basePath=self.folder)
