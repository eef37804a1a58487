"""Builders for small test inputs. All users, orders and tokens in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from appgauge import Store, Tables
from appgauge.files import HadoopFileSystem
from appgauge.settings import DEMO_SETTINGS
from appgauge.sinks.store import Table
from appgauge.sources.events import normalize_events
from appgauge.sources.schemas import BY_TABLE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BUSINESS_OFFSET = timedelta(hours=9)
_VALUE_FIELDS = {str: "string_value", int: "int_value", float: "double_value"}


def march_date(day: int) -> date:
    """Return a date in March 2025; days of 0 and below roll back into February."""
    return date(2025, 3, 1) + timedelta(day - 1)


def business_noon(day: date, **offset: float) -> datetime:
    """Return noon on ``day`` in the business time zone, offset by ``timedelta`` arguments."""
    noon = datetime(day.year, day.month, day.day, 12, tzinfo=UTC) - _BUSINESS_OFFSET
    return noon + timedelta(**offset)


def micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def order_number(serial: int) -> str:
    return f"GPA.0000-0000-0000-{serial:05d}"


def key_values(**values) -> list[dict]:
    """Build a parameter list, putting each value in the field for its type. Dicts are used as is."""
    return [
        {
            "key": key,
            "value": (
                value
                if isinstance(value, dict)
                else {_VALUE_FIELDS[type(value)]: value}
            ),
        }
        for key, value in values.items()
    ]


def event(
    name: str = "screen_view",
    user: str | None = "ann",
    at: datetime | date = march_date(10),
    *,
    app: str = "harbor",
    shard: date | None = None,
    intraday: bool = False,
    country: str | None = "Japan",
    version: str | None = None,
    model: str | None = None,
    touch: date | None = None,
    cert: str | None = None,
    **params,
) -> dict:
    """Build a raw event row; by default a non-bot event in the final shard of its business day."""
    event_time = at if isinstance(at, datetime) else business_noon(at)
    day = (event_time + _BUSINESS_OFFSET).date()
    return {
        "app": app,
        "table_date": shard or day,
        "is_intraday": intraday,
        "user_pseudo_id": user,
        "event_name": name,
        "event_timestamp": micros(event_time),
        "event_date": f"{day:%Y%m%d}",
        "user_first_touch_timestamp": touch and micros(business_noon(touch)),
        "geo": {"country": country},
        "app_info": {"version": version},
        "device": {"mobile_model_name": model},
        "event_params": key_values(**params),
        "user_properties": key_values(apk_cert=cert) if cert else None,
    }


def registered(app: str = "harbor", **fields) -> dict:
    return {"app": app, "package_id": f"example.{app}", "has_export": True, **fields}


def spend_line(line_id: int, day: date | str, cost: float | None, **fields) -> dict:
    return {
        "line_id": line_id,
        "payload_id": line_id,
        "account_id": 1,
        "received_at": DEMO_SETTINGS.now,
        "grain": "account",
        "spend_date": str(day),
        "cost_krw": cost,
        **fields,
    }


def ad_report_row(
    pull_id: int,
    day: date | str | None,
    label: str | None,
    earnings_micros: int | str | None,
    *,
    account_id: int = 1,
    country: str | None = None,
    impressions: str | None = None,
    app_id: str | None = None,
    kind: str = "daily",
) -> dict:
    return {
        "pull_id": pull_id,
        "account_id": account_id,
        "pulled_at": DEMO_SETTINGS.now,
        "report_kind": kind,
        "report_row": {
            "dimension_values": {
                "report_date": {
                    "value": f"{day:%Y%m%d}" if isinstance(day, date) else day
                },
                "app": {"value": app_id, "display_label": label},
                "country": {"value": country},
            },
            "metric_values": {
                "estimated_earnings": {
                    "micros_value": (
                        None if earnings_micros is None else str(earnings_micros)
                    )
                },
                "impressions": {"integer_value": impressions},
            },
        },
    }


def store_order(
    day: date, price: str | None = "1000", status: str | None = "Charged", **fields
) -> dict:
    return {
        "order_number": order_number(1),
        "order_charged_timestamp": str(int(business_noon(day).timestamp())),
        "financial_status": status,
        "package_id": "example.harbor",
        "currency_of_sale": "KRW",
        "item_price": price,
        "charged_amount": price,
        "report_file": f"salesreport_{day:%Y%m}.csv",
        "fetched_at": DEMO_SETTINGS.now,
        **fields,
    }


def voided_purchase(order_id: str | None, purchased_at: datetime, **fields) -> dict:
    return {
        "purchase_token": "made-up-token-for-the-tests-only",
        "order_id": order_id,
        "package_id": "example.harbor",
        "purchase_time_millis": micros(purchased_at) // 1000,
        "voided_time_millis": micros(purchased_at + timedelta(hours=1)) // 1000,
        "pulled_at": DEMO_SETTINGS.now,
        **fields,
    }


def feedback_doc(name: str, created_at: datetime, app: str = "harbor") -> dict:
    return {
        "doc_name": name,
        "app": app,
        "created_unix": {"integer_value": int(created_at.timestamp())},
    }


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(BY_TABLE[table]))


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, _arrow_schema(table))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def make_event_log(spark: SparkSession, events: list[dict]) -> DataFrame:
    return normalize_events(make_df(spark, "app_events", events), DEMO_SETTINGS.zone)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Build all raw tables in memory; unspecified tables are empty."""
    return Tables(
        spark, "", {name: make_df(spark, name, rows.get(name, [])) for name in BY_TABLE}
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all raw tables as Parquet files; unspecified tables are empty."""
    for name in BY_TABLE:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples, sorted with nulls first; a single column returns bare values."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_documents(store: Store, table: Table) -> dict[str, dict]:
    """Read each app's published JSON document without Spark."""
    documents_by_app = {}
    for app, folder in store.folders(table).items():
        (path,) = Path(folder).glob("*.json")
        documents_by_app[app] = json.loads(path.read_text(encoding="utf-8"))
    return documents_by_app


def read_section_rows(store: Store, document: dict, name: str) -> list[dict]:
    """Return a document section's rows, reading its files in order if it is an attachment."""
    if name not in document["attached"]:
        return document[name]
    folder = store.folders(store.tables()[document[name]["table"]]).get(document["app"])
    files = sorted(Path(folder).glob("*.json")) if folder else []
    rows = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(rows) == document[name]["rows"]
    return rows


def write_tables_by_app(
    folder: Path, app_events: list[dict], **rows: list[dict]
) -> str:
    """Write all raw tables like `write_tables`, with the events partitioned by app."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in BY_TABLE.keys() - {"app_events"}:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    pq.write_to_dataset(
        arrow_table("app_events", app_events), folder / "app_events.parquet", ["app"]
    )
    return str(folder)


def add_corrupt_file(folder: str, app: str) -> None:
    """Add a deliberately corrupt file, made up for the test, to an app's events."""
    Path(folder, "app_events.parquet", f"app={app}", "torn.parquet").write_bytes(
        b"not Parquet data"
    )


def corrupt_files_in_place(folder: Path) -> None:
    """Zero out a folder's Parquet files, preserving size and mtime, so that any read is detected."""
    for path in folder.rglob("*.parquet"):
        if path.is_file():
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def stopping_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, then simulate a crash with the files written but uncommitted."""
    original_publish = HadoopFileSystem.publish_text
    commit_counter = count()

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if next(commit_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(fs, path, text)

    with patch.object(HadoopFileSystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def write_export_shards(
    root: Path, events: list[dict], file_format: str = "parquet"
) -> str:
    """Write events in the export layout: one directory per app and shard."""
    shards = defaultdict(list)
    for row in events:
        prefix = "intraday_" if row["is_intraday"] else ""
        shards[
            root
            / quote(row["app"], safe="")
            / f"events_{prefix}{row['table_date']:%Y%m%d}"
        ].append(row)
    for folder, rows in shards.items():
        folder.mkdir(parents=True, exist_ok=True)
        shard_table = arrow_table("app_events", rows).drop_columns(
            ["app", "table_date", "is_intraday"]
        )
        if file_format == "parquet":
            pq.write_table(shard_table, folder / "part.parquet")
        else:
            (folder / "part.json").write_text(
                "\n".join(map(json.dumps, shard_table.to_pylist()))
            )
    return str(root)
