"""Tests for the command-line interface."""

import json

import pytest

from appgauge import Store
from appgauge.cli import main
from appgauge.streaming.activity import LIVE_FEEDBACK
from tests.builders import (
    add_corrupt_file,
    event,
    feedback_doc,
    business_noon,
    write_export_shards,
    march_date,
    registered,
    spend_line,
    values,
    voided_purchase,
    write_tables,
    write_tables_by_app,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


def write_json(output_dir, *rows):
    output_dir.mkdir()
    (output_dir / "part.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    return output_dir


def test_list_describes_every_catalog_entry(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "query cohort_retention",
        "run refresh",
        "stream dau",
    } <= descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_accepts_only_supported_options(spark, tmp_path):
    write_tables(
        tmp_path,
        app_events=[event("purchase_failed", at=march_date(day)) for day in (2, 3)],
    )
    options = ("--tables", tmp_path, "--country", "Japan")
    assert (
        run(
            "query",
            "purchase_trace",
            *options,
            "--day",
            march_date(2),
            "--out",
            tmp_path / "out",
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "trace") == ["day"]
    with pytest.raises(SystemExit, match="does not take --country"):
        run("query", "dau_series", *options)


def test_job_ingests_landed_files_into_store(spark, tmp_path, capsys):
    payloads_dir = write_json(
        tmp_path / "payloads", spend_line(1, march_date(1), 4321.0)
    )
    store_args = ("--store", tmp_path / "store")
    assert (
        run(
            "run",
            "account-spend",
            "--tables",
            tmp_path,
            *store_args,
            "--landed",
            "ad_spend",
            payloads_dir,
        )
        == 0
    )
    assert run("show", "account_spend", *store_args) == 0
    assert "4321" in capsys.readouterr().out


def test_job_skips_failed_app_from_json_registry_and_exits_nonzero(
    spark, tmp_path, capsys
):
    apps = ("broken", "good")
    registry_path = tmp_path / "apps.json"
    registry_path.write_text(json.dumps([registered(app) for app in apps], indent=2))
    tables_dir = write_tables_by_app(
        tmp_path / "tables",
        [event("purchase", app=app) for app in apps],
        voided_orders=[
            voided_purchase(
                app, business_noon(march_date(10)), package_id=f"example.{app}"
            )
            for app in apps
        ],
    )
    add_corrupt_file(tables_dir, "broken")
    options = ("--tables", tables_dir, "--landed", "app_registry", registry_path)
    assert run("run", "refunds", *options, "--store", tmp_path / "store") == 1
    assert "broken" in capsys.readouterr().out
    store = Store(spark, tmp_path / "store")
    assert values(store.read(store.tables()["refunds"]), "app") == ["good"]


def test_load_shards_filters_by_date_range(spark, tmp_path):
    exports_dir = write_export_shards(
        tmp_path / "exports", [event(at=march_date(day)) for day in (1, 2)]
    )
    assert (
        run(
            "load-shards",
            "--input",
            exports_dir,
            "--store",
            tmp_path / "store",
            "--dates",
            march_date(2),
            march_date(5),
        )
        == 0
    )
    store = Store(spark, tmp_path / "store")
    assert values(store.read(store.tables()["loaded_shards"]), "table_date") == [
        march_date(2)
    ]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    docs_dir = write_json(
        tmp_path / "docs", feedback_doc("d", business_noon(march_date(1)))
    )
    assert (
        run(
            "stream",
            "feedback",
            "--input",
            docs_dir,
            "--format",
            "json",
            "--store",
            tmp_path / "store",
        )
        == 0
    )
    assert values(
        Store(spark, tmp_path / "store").read(LIVE_FEEDBACK), "day", "docs"
    ) == [(march_date(1), 1)]


def test_import_ledger_initializes_stored_ledger(spark, tmp_path):
    daily_entries = [{"date": "2025-03-01", "cost": 300, "note": "first ads"}]
    (tmp_path / "daily.json").write_text(json.dumps({"daily": daily_entries}))
    options = ("--input", tmp_path / "daily.json", "--field", "cost", "spend")
    path_args = ("--tables", write_tables(tmp_path), "--store", tmp_path / "store")
    assert run("import-ledger", *options, *path_args) == 0
    store = Store(spark, tmp_path / "store")
    journal_df = store.read(store.tables()["ledger_journal"])
    assert values(journal_df, "day_note", "profit_krw") == [("first ads", -300)]
