"""Reader for the store's monthly sales reports, which land as one folder per download.

    <root>/<download time, epoch microseconds>/salesreport_YYYYMM.csv
    <root>/<download time, epoch microseconds>/salesreport_YYYYMM.zip

A report is a UTF-8 CSV with a header and an optional byte-order mark, either uncompressed or the
first CSV member of a zip. Any line ending is accepted and blank lines are ignored. Columns are
matched by header name (``Item Price`` or ``item_price``), so they may appear in any order and extra
columns are allowed.

An uncompressed report is split across tasks. Zips and reports with line breaks inside quoted fields
are not splittable, so a single task writes each one to the shared folder as uncompressed,
row-aligned chunks, which are then read in parallel. Only headers and chunk names are collected.

Both paths use the same parser, so identical bytes produce identical fields: missing trailing fields
are null, fields beyond the header are ignored, and invalid UTF-8 is replaced with U+FFFD.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    from_csv,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
)

from appgauge.execution import run_concurrently, create_scratch_dir, ship_package
from appgauge.files import HadoopFileSystem, get_worker_file_system
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.sources.schemas import SALES_FIELDS, STORE_ORDERS

# If any of these is missing, no row is valid and the report would erase its month's data.
REQUIRED_FIELDS = (
    "order_charged_timestamp",
    "financial_status",
    "package_id",
    "currency_of_sale",
    "item_price",
)

_BLOCK_BYTES = 8 << 20
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_COMPLETE_ROWS_PATTERN = re.compile(
    rf'(?:(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_FIELD_PATTERN}"|(?<=[^,\r\n])")*+[\r\n]++)*+'.encode()
)
# An unclosed quote corrupts only its own line.
_ROW_PATTERN = re.compile(rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_FIELD_PATTERN}"|")++')
_WHITESPACE = " \t\v\f"


class _ReportText(NamedTuple):
    header: str
    has_body: bool
    rows: DataFrame


class _Download(NamedTuple):
    micros: int
    name: str
    path: str

    @property
    def month(self) -> str:
        return re.sub("[^0-9]", "", self.name)[-6:]


def read_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read each month's latest download as string columns, adding ``report_file`` and ``fetched_at``.

    Earlier downloads are not opened. A header-only report produces one row of nulls, so that its
    month still counts as reported. The read fails if a header is missing or lacks any of the
    `REQUIRED_FIELDS`, so that an invalid report cannot overwrite a stored month.
    """
    downloads = _find_latest_downloads(HadoopFileSystem(spark, root), root)
    reports = run_concurrently(
        spark, *(partial(_read_report, spark, download) for download in downloads)
    )
    return reduce(
        lambda a, b: a.union(b), reports or [spark.createDataFrame([], STORE_ORDERS)]
    )


def _find_latest_downloads(fs: HadoopFileSystem, root: str) -> list[_Download]:
    downloads = sorted(
        _Download(int(folder), name, fs.qualified(f"{root}/{folder}/{name}"))
        for folder in fs.names(root)
        for name in fs.names(f"{root}/{folder}")
        if name.lower().endswith((".csv", ".zip"))
    )
    latest_by_month = {download.month: download.micros for download in downloads}
    return [
        download
        for download in downloads
        if download.micros == latest_by_month[download.month]
    ]


def _read_report(spark: SparkSession, download: _Download) -> DataFrame:
    reader = (
        _read_report_in_chunks if _is_zip(download.path) else _read_splittable_report
    )
    return _parse_report(download.path, *reader(spark, download.path)).select(
        "*",
        *alias_columns(
            report_file=lit(download.name),
            fetched_at=timestamp_micros(lit(download.micros)),
        ),
    )


def _is_zip(path: str) -> bool:
    return path.lower().endswith(".zip")


def _parse_report(
    path: str, header: str, has_body: bool, raw_rows: DataFrame
) -> DataFrame:
    """Parse the CSV text in the ``value`` column of ``raw_rows`` into sales report columns."""
    columns = ["_".join(name.lower().split()) for name in next(csv.reader([header]))]
    if missing := [field for field in REQUIRED_FIELDS if field not in columns]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}")
    line = col("value")
    null_string = lit(None).cast("string")
    body = raw_rows.filter(
        line.rlike(r"\S") & (btrim(line, lit(_WHITESPACE)) != header.strip(_WHITESPACE))
    )
    if not has_body:
        body = raw_rows.sparkSession.range(1).select(null_string.alias("value"))
    schema = ", ".join(f"_c{index} string" for index in range(len(columns)))
    parsed = body.select(
        alias_without_pushdown(row=from_csv(line, schema, {"escape": '"'}))
    )
    source_columns = {name: f"row._c{index}" for index, name in enumerate(columns)}
    return parsed.select(
        *alias_columns(
            **{field: source_columns.get(field, null_string) for field in SALES_FIELDS}
        )
    )


def _read_splittable_report(spark: SparkSession, path: str) -> _ReportText:
    """Read an uncompressed report. One parallel pass finds the header and detects multiline rows."""
    line = col("value")
    lines = spark.read.text(path)
    line_position = struct("_metadata.file_block_start", monotonically_increasing_id())
    header, line_count, has_unclosed_quotes = (
        lines.filter(line.rlike(r"\S"))
        .withColumn("place", line_position)
        .agg(
            min_by(line, "place"),
            count("*"),
            F.max(line.rlike(_UNCLOSED_QUOTE_PATTERN)),
        )
        .first()
    )
    if has_unclosed_quotes:
        return _read_report_in_chunks(spark, path)
    return _ReportText(
        header or "", line_count > 1, lines.select(make_valid_utf8(line).alias("value"))
    )


def _read_report_in_chunks(spark: SparkSession, path: str) -> _ReportText:
    """Chunk a non-splittable report in a single task, then read it with one task per chunk."""
    ship_package(spark)
    scratch_dir = create_scratch_dir(spark, "report")
    write_chunks = partial(
        _write_chunks, path, HadoopFileSystem(spark, scratch_dir).qualified(scratch_dir)
    )
    single_row = spark.range(0, 1, numPartitions=1)
    header, prefix, chunk_count = single_row.mapInArrow(
        write_chunks, "header string, prefix string, count long"
    ).first()
    chunk_ids = spark.range(0, chunk_count, numPartitions=max(chunk_count, 1))
    rows = chunk_ids.mapInArrow(partial(_read_chunks, prefix), "value string")
    return _ReportText(header, chunk_count > 0, rows)


def _write_chunks(
    path: str, folder: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Use a unique prefix per attempt so that a retried task never overwrites a chunk in use.
    prefix = f"{folder}/{uuid4().hex}-"
    chunk_count = 0
    fs, location = get_worker_file_system(prefix)
    with _opened(path) as stream:
        header = _read_first_line(stream).decode("utf-8", "replace")
        for chunk in _iter_row_aligned_chunks(stream):
            if not chunk.isspace():
                with fs.open_output_stream(f"{location}{chunk_count}") as out:
                    out.write(chunk)
                chunk_count += 1
    yield pa.record_batch(
        {"header": [header], "prefix": [prefix], "count": [chunk_count]}
    )


def _iter_row_aligned_chunks(
    stream: io.BufferedReader, chunk_size: int = _BLOCK_BYTES
) -> Iterator[bytes]:
    """Yield the rest of a stream in chunks of about ``chunk_size`` bytes, split on row boundaries."""
    buffer = b""
    while block := stream.read(max(chunk_size, len(buffer))):
        buffer += block
        if end := _COMPLETE_ROWS_PATTERN.match(buffer).end():
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _read_chunks(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, location = get_worker_file_system(prefix)
    for chunk_id in (
        chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
    ):
        with fs.open_input_stream(f"{location}{chunk_id}") as stream:
            rows = _ROW_PATTERN.findall(stream.read().decode("utf-8", "replace"))
        yield pa.record_batch({"value": pa.array(rows, pa.string())})


@contextmanager
def _opened(path: str) -> Iterator[io.BufferedReader]:
    fs, location = get_worker_file_system(path)
    with fs.open_input_file(location) as source:
        if _is_zip(path):
            archive = zipfile.ZipFile(source)
            csv_members = [
                name for name in archive.namelist() if name.lower().endswith(".csv")
            ]
            if not csv_members:
                raise ValueError(f"{path} holds no CSV file")
            source = archive.open(csv_members[0])
        yield io.BufferedReader(source)


def _read_first_line(stream: io.BufferedReader) -> bytearray:
    if stream.peek().startswith(BOM_UTF8):
        stream.read(len(BOM_UTF8))
    _skip_whitespace(stream)
    line = bytearray()
    while (byte := stream.read(1)) not in (b"", b"\r", b"\n"):
        line += byte
    return line


def _skip_whitespace(stream: io.BufferedReader) -> None:
    """Advance the stream past all leading whitespace, even if it spans multiple buffers."""
    while lookahead := stream.peek():
        stream.read(len(lookahead) - len(lookahead.lstrip()))
        if not lookahead.isspace():
            return
