"""Publish tables as one JSON document per app."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    first,
    lit,
    sort_array,
    struct,
)

from appgauge.execution import materialize_all
from appgauge.files import HadoopFileSystem
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.shaping import union_all
from appgauge.sinks.store import Store, Table, Write


def define_report_table(name: str) -> Table:
    """Define a table of JSON documents with one file per app."""
    return Table(name, partition="app", file_format="json")


@dataclass(frozen=True)
class Section:
    """An array field in each app's document, defined by a DataFrame builder and SQL sort keys.

    Each document is assembled in a single task, so sections must not grow with the user count.
    """

    build: Callable[[], DataFrame]
    order: str

    @property
    def key(self) -> str:
        return f"struct({self.order})"


class Attachment(Section):
    """A section whose size grows with the user count or the cardinality of user values.

    It is always written in parallel as JSON Lines to the table ``<report>.<section>``, sorted
    within and across each app's files. The document holds a ``{"table", "rows"}`` reference instead.
    """


class Report:
    """Per-app documents, each made of a header row (``head``) and any number of sections.

    The header and sections are materialized once, concurrently, into ``head`` and ``rows``.
    The last field of every document is ``attached``, which lists its attachment names.
    """

    def __init__(
        self,
        store: Store,
        table: Table,
        build_header: Callable[[], DataFrame],
        sections: dict[str, Section],
    ):
        self._table, self._sections = table, sections
        self._attachments = {
            name: Table(
                f"{table.name}.{name}",
                partition="app",
                clustered=True,
                sorted_by=(section.key,),
                file_format="json",
            )
            for name, section in sections.items()
            if isinstance(section, Attachment)
        }
        builders = (section.build for section in sections.values())
        self.head, *section_dfs = materialize_all(store.spark, build_header, *builders)
        self.rows: dict[str, DataFrame] = dict(zip(sections, section_dfs, strict=True))

    def writes(self, apps: Collection[str] | None = None) -> list[Write]:
        """Return the writes that replace the documents for ``apps``, or for all apps if None."""
        writes = [Write(self._table, self._documents(), apps)]
        for name, table in self._attachments.items():
            partitioned_df = self.rows[name].repartitionByRange(
                "app", expr(self._sections[name].key)
            )
            writes.append(Write(table, partitioned_df, apps))
        return writes

    def _documents(self) -> DataFrame:
        header_cols = self.head.drop("app").columns
        header_df = self.head.select("app", struct(*header_cols).alias("head"))
        attachment_names = lit(list(self._attachments)).cast("array<string>")
        # Give each section its own column so that a single shuffle aggregates all of them.
        return (
            union_all([header_df, *map(self._entries, self.rows)])
            .groupBy("app")
            .agg(
                first("head", ignorenulls=True).alias("head"),
                *map(self._gathered, self.rows),
            )
            .filter("head IS NOT NULL")
            .select("app", "head.*", *self.rows, attachment_names.alias("attached"))
        )

    def _entries(self, name: str) -> DataFrame:
        section_df = self.rows[name]
        if name in self._attachments:
            return section_df.groupBy("app").agg(count("*").alias(name))
        sort_key = expr(self._sections[name].key)
        row = struct(*section_df.drop("app").columns)
        return section_df.select(
            "app", struct(*alias_columns(key=sort_key, row=row)).alias(name)
        )

    def _gathered(self, name: str) -> Column:
        if name in self._attachments:
            table_name = lit(self._attachments[name].name)
            return struct(
                *alias_columns(table=table_name, rows=zero_if_null(F.sum(name)))
            ).alias(name)
        return sort_array(collect_list(name))["row"].alias(name)


def read_valid_documents(store: Store, table: Table, schema_ddl: str) -> DataFrame:
    """Read the fields in ``schema_ddl``, skipping missing, corrupt or truncated documents."""
    spark = store.spark
    fs = HadoopFileSystem(spark, store.root)
    folders = [folder for folder in store.folders(table).values() if fs.exists(folder)]
    if not folders:
        return spark.createDataFrame([], schema_ddl).limit(0)
    reader = spark.read.schema(f"{schema_ddl}, attached array<string>")
    documents = reader.option("ignoreCorruptFiles", True).json(
        folders, mode="DROPMALFORMED"
    )
    return documents.filter("attached IS NOT NULL").drop("attached")
