"""Tests for silent data loss from oversized amounts, corrupt exports, reloads and expired shards."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from appgauge import DayRange, Settings, Store, Tables
from appgauge.jobs import (
    event_load,
    ingame,
    ledger,
    live,
    portfolio,
    purchases,
    revenue,
    rollup,
    snapshots,
)
from appgauge.jobs.ladders import get_game_funnel
from appgauge.jobs.per_app import run_for_apps
from appgauge.operators import registry
from appgauge.plans import runs, widgets
from appgauge.plans.definitions import definition
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS, Series
from tests.builders import (
    add_corrupt_file,
    read_documents,
    event,
    write_export_shards,
    make_event_log,
    march_date,
    registered,
    stopping_before_commit,
    tables,
    values,
    write_tables,
    write_tables_by_app,
)
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize("absurd", [[1e17], [1e300], [9e15, 9e15]])
def test_oversized_amounts_are_rejected_without_losing_daily_revenue(
    spark, store, absurd
):
    apps = ("harbor", "other")
    rows = [
        event("purchase", app=app, value=value, currency="KRW")
        for app in apps
        for value in [1000.0, *absurd]
    ]
    inputs = tables(spark, app_events=rows, app_registry=[*map(registered, apps)])
    ledger.sync_primary_purchases(store, inputs, DEMO_SETTINGS)
    purchases.sync_event_purchases(store, inputs, DEMO_SETTINGS)
    for job, revenue_table in (
        (ledger, ledger.LEDGER),
        (purchases, purchases.EVENT_REVENUE),
    ):
        assert values(store.read(revenue_table), "amount") == [1000]
        rejected_rows = values(
            store.read(job.OVERSIZED), "day", "purchases", "reject_reason"
        )
        assert rejected_rows == [(march_date(10), len(absurd), "amount_too_large")]


@pytest.mark.parametrize("absurd", [1, 2])
def test_large_valid_purchase_is_counted_despite_oversized_purchases(
    spark, store, tmp_path, absurd
):
    apps = ("harbor", "other")
    prices = [1000.0, 2e9, *[9e15] * absurd]
    rows = [
        event("purchase", app=app, value=price, currency="KRW")
        for app in apps
        for price in prices
    ]
    folder = write_tables(
        tmp_path, app_events=rows, app_registry=[*map(registered, apps)]
    )
    history = History(spark, folder, DEMO_SETTINGS)
    books = history.books()
    assert (
        values(books.ledger, "amount")
        == values(books.event_revenue, "amount")
        == [2e9 + 1000]
    )
    revenue.publish_revenue(store, history.tables, DEMO_SETTINGS, books)
    rejected_rows = values(store.read(revenue.OVERSIZED), "app", "purchases")
    assert rejected_rows == [(app, absurd) for app in apps]


def test_query_raises_when_its_job_skips_a_failed_app(spark, tmp_path):
    apps = ("broken", "good")
    rows = [event("purchase", app=app) for app in apps]
    folder = write_tables_by_app(tmp_path, rows, app_registry=[*map(registered, apps)])
    add_corrupt_file(folder, "broken")
    with pytest.raises(RuntimeError, match="would lack these apps.*broken"):
        runs.event_purchase_sync(spark, folder)


def test_out_of_memory_error_propagates_without_per_app_retry(store):
    refresh = Mock(
        side_effect=PySparkException("java.lang.OutOfMemoryError: Java heap space")
    )
    with pytest.raises(PySparkException):
        run_for_apps(store, "job", ["a", "b"], refresh)
    refresh.assert_called_once()


def test_loaded_events_match_raw_events(spark, store, tmp_path):
    rows = [
        event("purchase", value=7, currency="KRW", intraday=True),
        event("purchase", value=1000, currency="KRW"),
        event("purchase", value=500, currency="KRW", country=None),
    ]
    for batch in (rows[:1], rows[1:]):
        event_load.load_event_shards(
            store, write_export_shards(tmp_path / "exports", batch), DEMO_SETTINGS
        )
    assert event_load.read_event_table(store).count() == 1
    loaded_df = event_load.read_event_log(store)
    assert sorted(
        map(str, loaded_df.select(*make_event_log(spark, rows).columns).collect())
    ) == sorted(map(str, make_event_log(spark, rows).collect()))
    ledger.sync_primary_purchases(
        store, Tables(spark, "", events=loaded_df), DEMO_SETTINGS
    )
    assert values(store.read(ledger.LEDGER), "amount") == [1500]


def test_only_changed_shards_are_loaded_and_their_old_folders_retired(
    store, tmp_path, monkeypatch
):
    export_dir = write_export_shards(
        tmp_path / "exports", [event(at=march_date(day)) for day in (1, 2)]
    )
    event_load.load_event_shards(store, export_dir, DEMO_SETTINGS)
    version = store.version
    folders_before = store.folders(event_load.LOADED_SHARDS)
    read_shards_spy = Mock(wraps=event_load.read_shards)
    monkeypatch.setattr(event_load, "read_shards", read_shards_spy)
    assert event_load.load_event_shards(store, export_dir, DEMO_SETTINGS).isEmpty()
    assert (read_shards_spy.call_count, store.version) == (0, version)

    write_export_shards(Path(export_dir), [event(at=march_date(2))] * 2)
    assert values(
        event_load.load_event_shards(store, export_dir, DEMO_SETTINGS), "events"
    ) == [2]
    assert [shard.table_date for shard in read_shards_spy.call_args.args[2]] == [
        march_date(2)
    ]
    unchanged_folder, restated_folder = (
        folders_before[name] for name in sorted(folders_before)
    )
    assert unchanged_folder in store.folders(event_load.LOADED_SHARDS).values()
    assert [path for path in store.retired_paths() if "/loaded_shards/" in path] == [
        restated_folder
    ]


def test_all_time_user_count_updates_without_rereading_old_shards(spark, store):
    def refresh(day, *rows):
        inputs = tables(spark, app_events=list(rows), app_registry=[registered()])
        portfolio.refresh_portfolio(
            store, inputs, DEMO_SETTINGS.on(march_date(day)), days=2
        )
        return values(store.read(portfolio.STATUS), "total_users", "first_event_date")

    assert refresh(10, event(user="old", at=march_date(1)), event(user="both")) == [
        (2, "20250301")
    ]
    later_events = [
        event(user=user, at=march_date(day))
        for user, day in (("both", 20), ("in the gap", 12))
    ]
    assert refresh(20, *later_events) == [(3, "20250301")]


def test_rollup_reprocesses_changed_shards_and_retains_rows_from_expired_shards(
    spark, store
):
    def run_rollup(*rows):
        processed_df = rollup.roll_up_user_days(
            store, tables(spark, app_events=list(rows)), DEMO_SETTINGS
        )
        return values(processed_df, "table_date", "is_intraday")

    old_event = event(at=march_date(1))
    intraday_event = event(user="early", intraday=True)
    final_event = event(user="final")
    assert run_rollup(old_event, intraday_event) == [
        (march_date(1), False),
        (march_date(10), True),
    ]
    assert run_rollup(old_event, intraday_event, intraday_event) == [
        (march_date(10), True)
    ]
    with stopping_before_commit():
        run_rollup(intraday_event, final_event)
    assert run_rollup(intraday_event, final_event) == [(march_date(10), False)]
    assert run_rollup(intraday_event) == run_rollup(final_event) == []
    stored_rows = values(
        store.read(rollup.USER_DAYS), "table_date", "user_pseudo_id", "events"
    )
    assert stored_rows == [(march_date(1), "ann", 1), (march_date(10), "final", 1)]


def test_batched_and_replayed_manual_entries_match_full_load(spark, store, hostile_dir):
    full_load_store = Store.temporary(spark)
    inputs = Tables(spark, hostile_dir)
    ledger.load_ledger_entries(full_load_store, inputs, DEMO_SETTINGS)
    for batch_filter in ("entry_id % 2 = 0", "entry_id % 2 != 0", "entry_id % 3 = 0"):
        overrides = {"ledger_entries": inputs["ledger_entries"].filter(batch_filter)}
        ledger.load_ledger_entries(
            store, Tables(spark, hostile_dir, overrides), DEMO_SETTINGS
        )
    for table in (ledger.LEDGER, ledger.NOTES, ledger.JOURNAL, ledger.REJECTED):
        assert_same_table(store.read(table), full_load_store.read(table))


def test_jobs_use_game_specific_funnel(spark, store):
    steps = [
        {"label": "Watched", "event": "ad_impression"},
        {
            "label": "Lv. 1",
            "event": "clear",
            "filters": [{"param": "n", "accept": ["1"]}],
        },
        {
            "label": "Lv. 2",
            "event": "clear",
            "filters": [{"param": "n", "accept": ["2"]}],
        },
    ]
    rows = [
        event(
            name,
            f"u{user}",
            DEMO_SETTINGS.today,
            intraday=intraday,
            version="v1",
            n=2.0,
        )
        for name in ("first_open", "clear")
        for user in range(30)
        for intraday in (True, False)
    ]
    inputs = tables(
        spark, app_events=rows, app_registry=[registered(funnel_steps=steps)]
    )
    game_settings = replace(
        DEMO_SETTINGS, ladder=get_game_funnel(inputs["app_registry"], "harbor")
    )

    live.publish_live_reports(store, inputs, game_settings)
    funnel = read_documents(store, live.DOCUMENTS)["harbor"]["signup_funnel"]
    stages = [(row["stage"], row["recorded"], row["reached"]) for row in funnel]
    assert stages == [("Lv. 1", 0, 30), ("Lv. 2", 30, 30), ("Watched", 0, 0)]
    ingame.build_ingame_reports(store, inputs, game_settings)
    version_funnel = read_documents(store, ingame.DOCUMENTS)["harbor"][
        "version_funnel_rollup"
    ]
    assert [row["reached"] for row in version_funnel] == [0, 30, 0] * 2
    assert set(
        values(snapshots.snapshot_users(store, inputs, game_settings).profiles, "far")
    ) == {1}


def test_settings_load_funnel_ledger_series_and_credit_period_from_file(tmp_path):
    config = {
        "primary_app": "mine",
        "ladder": [{"label": "Began", "event": "begin"}],
        "ledger_series": [{"name": "servers", "kind": "cost"}],
        "credit_period": ["2025-03-01", None],
    }
    (tmp_path / "settings.json").write_text(json.dumps(config))
    settings = Settings.from_file(tmp_path / "settings.json", DEMO_SETTINGS.now)
    assert settings.ladder.names == ["Began"]
    assert settings.ledger_series == (Series("servers", "cost"),)
    assert settings.credit_period == DayRange(march_date(1), date.max)


def test_results_are_unchanged_above_literal_spec_limit(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(registry, "MAX_LITERAL_SPECS", 0)
    expected = run_sql(definition("level_stats"), hostile_dir)
    assert_same_table(widgets.level_stats(spark, hostile_dir), expected)
