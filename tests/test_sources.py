"""Tests for reading source files from the landing zone."""

import csv
import io
import json
import zipfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    spark_partition_id,
    unix_micros,
)

from appgauge import DayRange, Tables
from appgauge.jobs.sales import MONTHLY_SALES, load_sales_reports
from appgauge.operators import ledger, sales
from appgauge.settings import DEMO_SETTINGS
from appgauge.sources import feeds
from appgauge.sources.sales_reports import read_sales_reports
from appgauge.sources.shard_folders import read_shard_folders
from tests.builders import event, make_df, write_export_shards, march_date, values
from tests.compare import assert_same_table


def report(*lines, newline="\r\n"):
    """Build a sales CSV from (extra, title, price, order number) rows with a fixed charge time."""
    header = ["Extra", "Product Title", "Item Price", "order_number"]
    header += [
        "Order Charged Timestamp",
        "Financial Status",
        "Package ID",
        "Currency of Sale",
    ]
    charged_rows = (
        [*line, "1741000000", "Charged", "example.harbor", "KRW"] for line in lines
    )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows([header, *charged_rows])
    return buffer.getvalue().encode("utf-8-sig")


def write_report_zip(root, fetched_at, filename, content):
    folder = root / str(fetched_at)
    folder.mkdir(exist_ok=True)
    if filename.endswith(".csv"):
        (folder / filename).write_bytes(content)
        return
    with zipfile.ZipFile(folder / filename, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("readme.txt", "not a report")
        archive.writestr("first.CSV", content)
        archive.writestr("second.csv", report(["", "ignored", "1", "z"]))


@pytest.mark.parametrize("extension", ["csv", "zip"])
@pytest.mark.parametrize("title", ['매듭, "big" \\ pack', 'two\nlines, "quoted"'])
def test_sales_columns_are_resolved_by_header_name(spark, tmp_path, extension, title):
    content = report(["x", title, "1,200", " a "], ["y", "plain", "5", "b"])
    write_report_zip(tmp_path, 123, f"salesreport_202503.{extension}", content)
    orders = read_sales_reports(spark, str(tmp_path)).withColumn(
        "at", unix_micros("fetched_at")
    )
    assert values(
        orders, "order_number", "product_title", "item_price", "sku_id", "at"
    ) == [
        (" a ", title, "1,200", None, 123),
        ("b", "plain", "5", None, 123),
    ]


@pytest.mark.parametrize("extension", ["csv", "zip"])
def test_empty_report_replaces_its_month_and_counts_toward_coverage(
    spark, tmp_path, extension
):
    # Deliberately corrupt synthetic file: a superseded download must not be opened.
    (tmp_path / "9").mkdir()
    (tmp_path / "9" / "salesreport_202503.zip").write_bytes(b"torn download")
    write_report_zip(tmp_path, 10, f"salesreport_202503.{extension}", report())
    monthly_df = sales.monthly_sales(
        sales.parse_sales_lines(
            read_sales_reports(spark, str(tmp_path)), DEMO_SETTINGS.zone
        )
    )
    assert sales.Coverage.of(monthly_df) == sales.Coverage(("202503",), None, None)


@pytest.mark.parametrize(
    "more", [b"", b'x,"never closed,4,y\n'], ids=["lines", "open quote"]
)
def test_malformed_rows_parse_identically_from_csv_and_zip(spark, tmp_path, more):
    # Deliberately malformed synthetic rows: too few fields, too many fields and invalid UTF-8.
    malformed_rows = (
        b"x,short,1,b\r\n" + b"x,long,2,c" + b"," * 9 + b"\r\nx,caf\xe9,3,d\r\n"
    )
    first_report = report(["x", "whole", "5", "a"])
    last_report = report(["x", "last", "6", "z"])
    content = first_report + malformed_rows + more + last_report[3:]
    parsed_dfs = []
    for extension in ("csv", "zip"):
        (tmp_path / extension).mkdir()
        write_report_zip(
            tmp_path / extension, 1, f"salesreport_202503.{extension}", content
        )
        parsed_dfs.append(
            read_sales_reports(spark, str(tmp_path / extension)).drop("report_file")
        )
    assert_same_table(*parsed_dfs)
    assert values(
        parsed_dfs[1].dropna(subset="order_number"), "order_number", "product_title"
    ) == [
        ("a", "whole"),
        ("b", "short"),
        ("c", "long"),
        ("d", "caf\ufffd"),
        ("z", "last"),
    ]


THREE_ORDERS = [["", "", "100", number] for number in "abc"]


@pytest.mark.parametrize("extension", ["csv", "zip"])
@pytest.mark.parametrize(
    "content",
    [
        report(*THREE_ORDERS, newline="\r"),
        report(*THREE_ORDERS, newline="\n" * 70_000),
        b" \n" * 70_000 + report(*THREE_ORDERS, newline="\n \n")[3:],
    ],
    ids=["carriage returns", "blank lines after the header", "blank lines before it"],
)
def test_line_endings_and_blank_lines_do_not_drop_orders(
    spark, tmp_path, extension, content
):
    write_report_zip(tmp_path, 1, f"sales report 100%_202503.{extension}", content)
    assert values(read_sales_reports(spark, str(tmp_path)), "order_number") == [
        "a",
        "b",
        "c",
    ]


@pytest.mark.parametrize("extension", ["csv", "zip"])
def test_invalid_header_fails_load_and_preserves_stored_month(
    spark, store, tmp_path, extension
):
    root = tmp_path / "reports"
    root.mkdir()

    def load(fetched_at, content):
        write_report_zip(root, fetched_at, f"salesreport_202503.{extension}", content)
        orders = read_sales_reports(spark, str(root))
        load_sales_reports(
            store, Tables(spark, "", {"store_orders": orders}), DEMO_SETTINGS
        )

    load(1, report(*THREE_ORDERS))
    # Synthetic payloads that simulate failed downloads.
    for fetched_at, content in enumerate(
        [b"", b"<html>Please sign in</html>", b"\xff\xfe\x01"], 2
    ):
        with pytest.raises(Exception, match="lacks order_charged_timestamp"):
            load(fetched_at, content)
    assert values(store.read(MONTHLY_SALES), "net") == [300]


def test_large_csv_report_is_read_in_parallel(spark, tmp_path):
    lines = (["", "t" * 200, "1", str(number)] for number in range(50_000))
    content_with_stray_quote = report(*lines).replace(b"ttt", b't"t', 1)
    write_report_zip(tmp_path, 1, "salesreport_202503.csv", content_with_stray_quote)
    orders = read_sales_reports(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    distinct_order_count, task_count = orders.agg(
        count_distinct("order_number"), count_distinct("task")
    ).first()
    assert distinct_order_count == 50_000
    assert task_count > 1


@pytest.mark.parametrize("extension", ["csv", "zip"])
def test_large_report_with_multiline_fields_is_parsed_in_parallel(
    spark, tmp_path, extension
):
    title = 'one,\n"two"\r\n' * 20
    content = report(*(["stray", title, "1", str(number)] for number in range(50_000)))
    write_report_zip(
        tmp_path,
        1,
        f"salesreport_202503.{extension}",
        content.replace(b"stray", b'5" x'),
    )
    orders = read_sales_reports(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    # Without a shuffle, a row's partition ID identifies the task that parsed it.
    assert "Exchange" not in orders._jdf.queryExecution().executedPlan().toString()
    row_count, distinct_order_count, titles, task_count = orders.agg(
        count("*"),
        count_distinct("order_number"),
        collect_set("product_title"),
        count_distinct("task"),
    ).first()
    assert (row_count, distinct_order_count, titles) == (50_000, 50_000, [title])
    assert task_count > 1


def test_readers_return_no_rows_for_empty_directory(spark, tmp_path):
    assert read_sales_reports(spark, str(tmp_path)).isEmpty()
    assert read_shard_folders(spark, str(tmp_path)).isEmpty()
    assert feeds.read_ad_spend(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_shard_folders_round_trip(spark, tmp_path, file_format):
    rows = [
        event(at=march_date(1), step="a", value=1.5, cert="c"),
        event(at=march_date(2), intraday=True, user=None),
        event(at=march_date(3), app="tile fall+100%/é"),
    ]
    write_export_shards(tmp_path, rows, file_format)
    assert_same_table(
        read_shard_folders(spark, str(tmp_path), None, file_format),
        make_df(spark, "app_events", rows),
    )
    filtered_df = read_shard_folders(
        spark, str(tmp_path), DayRange(march_date(2), march_date(9)), file_format
    )
    assert values(filtered_df, "table_date") == [march_date(2), march_date(3)]


def test_fx_quote_json_is_flattened_into_rows(spark, tmp_path):
    rates = {"2025-03-07": {"KRW": 1500, "USD": 1.1}, "2025-02-30": {"KRW": 1.0}}
    (tmp_path / "quotes.json").write_text(json.dumps({"base": "EUR", "rates": rates}))
    quotes = values(
        feeds.read_fx_quotes(spark, str(tmp_path)), "rate_date", "currency", "per_eur"
    )
    assert quotes == [(date(2025, 3, 7), "KRW", 1500.0), (date(2025, 3, 7), "USD", 1.1)]


def test_ledger_json_is_parsed_into_entries(spark, tmp_path):
    daily_records = [
        {
            "date": "2025-03-01",
            "cost": 1,
            "sales": {"KRW": 11000, "usd": 8.97},
            "other": {"x": 1},
        },
        {"date": "2025-03-01", "cost": 30000.5},
    ]
    (tmp_path / "daily.json").write_text(json.dumps({"daily": daily_records}, indent=2))
    entries = feeds.read_daily_ledger(
        spark, str(tmp_path), {"cost": "spend", "sales": "purchases"}
    )
    ledger_df = ledger.build_manual_ledger(ledger.parse_entries(entries, "KRW"))
    assert values(ledger_df, "series", "currency", "amount") == [
        ("purchases", "KRW", 11000),
        ("purchases", "USD", Decimal("8.97")),
        ("spend", "KRW", Decimal("30000.50")),
    ]


def test_feedback_text_is_never_read(spark, tmp_path):
    (tmp_path / "docs.json").write_text(
        json.dumps({"doc_name": "d", "body_text": "made up for the test"})
    )
    assert feeds.read_feedback(spark, str(tmp_path)).columns == [
        "doc_name",
        "app",
        "created_unix",
    ]


def test_truncated_payload_fails_load(spark, tmp_path):
    # Deliberately truncated synthetic payload.
    (tmp_path / "payload.json").write_text('{"line_id": 1}\n{"line_id": 2, "cost_k')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        feeds.read_ad_spend(spark, str(tmp_path)).collect()
