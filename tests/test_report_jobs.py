"""Tests for the jobs that load events and publish reports."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from appgauge import DayRange, Store, Tables
from appgauge.jobs import (
    anomalies,
    event_load,
    ingame,
    live,
    markets,
    portfolio,
    snapshots,
    widgets,
)
from appgauge.operators import retention
from appgauge.operators.user_facts import compute_user_day_facts
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    add_corrupt_file,
    read_documents,
    event,
    business_noon,
    write_export_shards,
    march_date,
    registered,
    read_section_rows,
    corrupt_files_in_place,
    stopping_before_commit,
    tables,
    values,
    write_tables_by_app,
)

RAW_ID = "raw-install-id"


def test_final_shard_permanently_replaces_intraday_rows(store, tmp_path):
    def load(name, *rows, dates=None):
        report = event_load.load_event_shards(
            store,
            write_export_shards(tmp_path / name, list(rows)),
            DEMO_SETTINGS,
            dates,
        )
        return values(report, "app", "robots")

    def read_event_names():
        return values(event_load.read_event_table(store), "event_name")

    intraday_rows = [
        event(f"intraday {day}", at=march_date(day), intraday=True) for day in (1, 2)
    ]
    load(
        "first",
        *intraday_rows,
        event("other app", at=march_date(1), intraday=True, app="other"),
    )
    final_rows = [
        event("final 1", at=march_date(1)),
        event("robot", at=march_date(2), country=""),
        event(at=march_date(9)),
    ]
    with stopping_before_commit():
        load("second", *final_rows)
    assert read_event_names() == ["intraday 1", "intraday 2", "other app"]

    assert load(
        "second", *final_rows, dates=DayRange(march_date(1), march_date(2))
    ) == [("harbor", 1)]
    assert read_event_names() == ["final 1", "other app"]
    assert load("first") == []
    assert load("first", *intraday_rows) == [("harbor", 0)]
    assert read_event_names() == ["final 1", "other app"]


def test_reports_can_read_loaded_events(store, tmp_path):
    rows = [event("first_open", at=march_date(1)), event(at=march_date(2), step="kept")]
    event_load.load_event_shards(
        store, write_export_shards(tmp_path / "exports", rows), DEMO_SETTINGS
    )
    events = event_load.read_event_log(store)
    assert values(events, "step") == [None, "kept"]
    matrix = retention.build_install_matrix(
        compute_user_day_facts(events, *retention.INSTALL_FACTS)
    )
    assert values(retention.compute_headline_metrics(matrix), "d1_pct") == [100.0]


def test_loaded_files_are_sorted_by_event_name(store, tmp_path):
    rows = [event(name, app=app) for app in ("one", "two") for name in "cabac"]
    event_load.load_event_shards(
        store, write_export_shards(tmp_path / "exports", rows), DEMO_SETTINGS
    )
    files = Path(store.root, event_load.LOADED_SHARDS.name).rglob("*.parquet")
    names = [pq.ParquetFile(path).read()["event_name"].to_pylist() for path in files]
    assert names == [list("aabcc")] * 2


def test_load_does_not_scan_stored_rows_and_reads_prune_partitions(store, tmp_path):
    def load(*rows):
        event_load.load_event_shards(
            store, write_export_shards(tmp_path / "exports", list(rows)), DEMO_SETTINGS
        )

    special_char_app = "v1.2 +é%=*"
    load(
        event(at=march_date(1), app=special_char_app, intraday=True),
        event(at=march_date(2)),
    )
    load(
        event(at=march_date(1), country=None),
        event(at=march_date(1), app="other", intraday=True),
    )
    folders_before = store.folders(event_load.LOADED_SHARDS)
    corrupt_files_in_place(Path(store.root))

    load(event("final", at=march_date(1), app=special_char_app))
    assert store.folders(event_load.LOADED_SHARDS).items() > folders_before.items()
    first_day_df = event_load.read_event_table(store).filter(
        "table_date < '2025-03-02' AND NOT is_intraday"
    )
    assert values(first_day_df, "app", "event_name") == [(special_char_app, "final")]


def test_empty_final_shard_falls_back_to_intraday_shard(store, tmp_path):
    def load_and_read_event_names():
        event_load.load_event_shards(store, exports, DEMO_SETTINGS)
        return values(event_load.read_event_table(store), "event_name")

    exports = write_export_shards(
        tmp_path / "exports", [event("early", intraday=True), event("final")]
    )
    assert load_and_read_event_names() == ["final"]
    final_path = Path(exports, "harbor", "events_20250310", "part.parquet")
    pq.write_table(pq.read_table(final_path)[:0], final_path)
    assert load_and_read_event_names() == ["early"]


def test_portfolio_overwrites_refresh_window_and_isolates_app_failures(
    spark, store, tmp_path
):
    registry = [
        registered("good"),
        registered("broken"),
        registered("offline", has_export=False),
    ]
    first_batch = [
        event(at=march_date(day), app=app, touch=march_date(day))
        for day in (1, 9)
        for app in ("good", "broken")
    ]
    portfolio.refresh_portfolio(
        store,
        tables(spark, app_events=first_batch, app_registry=registry),
        DEMO_SETTINGS.on(march_date(9)),
    )

    second_batch = [event(at=march_date(20), app=app) for app in ("good", "broken")]
    folder = write_tables_by_app(
        tmp_path / "tables", second_batch, app_registry=registry
    )
    add_corrupt_file(folder, "broken")
    assert list(
        portfolio.refresh_portfolio(
            store, Tables(spark, folder), DEMO_SETTINGS, days=15
        )
    ) == ["broken"]

    expected_days = [
        ("broken", march_date(1)),
        ("broken", march_date(9)),
        ("good", march_date(1)),
        ("good", march_date(20)),
    ]
    assert values(store.read(portfolio.DAILY), "app", "day") == expected_days
    assert values(store.read(portfolio.STATUS), "app", "status") == [
        ("broken", "ok"),
        ("good", "ok"),
        ("offline", "no_export"),
    ]
    published = read_documents(store, portfolio.DOCUMENTS)
    assert published["broken"]["as_of"] == "2025-03-09"
    assert [row["day"] for row in published["good"]["daily"]] == [
        "2025-03-01",
        "2025-03-20",
    ]
    assert [cell["retained"] for cell in published["good"]["cohorts"]] == [
        0,
        0,
        0,
        None,
        None,
    ]

    portfolio.refresh_portfolio(
        store, Tables(spark, folder), DEMO_SETTINGS, days=15, apps=["good"]
    )
    assert read_documents(store, portfolio.DOCUMENTS) == published


def test_widgets_follow_spec_order_and_failed_app_keeps_previous_report(
    spark, store, tmp_path
):
    widget_specs = [
        {"kind": kind, "event": "win", "param": "n"}
        for kind in ("crosstab", "maxval", "breakdown")
    ]
    spec = {"widgets": widget_specs, "funnel_steps": [{"label": "Won", "event": "win"}]}
    registry = [
        registered("game", **spec),
        registered("unreleased", **spec),
        registered("tool"),
    ]
    folder = write_tables_by_app(
        tmp_path / "tables",
        [event("win", app="game", touch=march_date(10), n=3)],
        app_registry=registry,
    )
    widgets.publish_widgets(store, Tables(spark, folder), DEMO_SETTINGS)
    published = read_documents(store, widgets.DOCUMENTS)
    assert {app: doc["status"] for app, doc in published.items()} == {
        "game": "ok",
        "unreleased": "no_data",
    }
    assert [row["kind"] for row in published["game"]["widgets"]] == [
        "crosstab",
        "maxval",
        "breakdown",
    ]
    assert published["game"]["window_start"] == "2025-02-18"

    add_corrupt_file(folder, "game")
    assert list(
        widgets.publish_widgets(store, Tables(spark, folder), DEMO_SETTINGS, days=7)
    ) == ["game"]
    republished = read_documents(store, widgets.DOCUMENTS)
    assert (republished["game"], republished["unreleased"]["window_start"]) == (
        published["game"],
        "2025-03-13",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        widgets.publish_widgets(
            store, Tables(spark, folder), DEMO_SETTINGS, apps=["game"]
        )


def test_ingame_report_is_rebuilt_only_when_stale_corrupt_or_forced(spark, store):
    apps = ["advanced", "damaged", "idle"]
    rows = [event("first_open", at=march_date(1), app=app) for app in apps]

    def build_reports(**options):
        return ingame.build_ingame_reports(
            store, tables(spark, app_events=rows), DEMO_SETTINGS, **options
        )

    assert build_reports() == apps
    assert len(read_documents(store, ingame.DOCUMENTS)["idle"]["cohort_triangle"]) == 30
    assert build_reports() == []

    rows += [
        event(at=march_date(2), app="advanced"),
        event(at=march_date(2), app="idle", intraday=True),
    ]
    (corrupt_path,) = Path(store.folders(ingame.DOCUMENTS)["damaged"]).glob("*.json")
    corrupt_path.write_text(corrupt_path.read_text()[:-20])
    assert build_reports() == ["advanced", "damaged"]
    assert values(ingame.read_headline_metrics(store), "app", "d1_pct") == [
        ("advanced", 100.0),
        ("damaged", None),
        ("idle", None),
    ]
    assert build_reports(force=True) == apps


def test_live_report_replaces_previous_report_and_masks_user_ids(spark, store):
    def publish(app):
        event_names = ("first_open", "purchase_anomaly", "city_enter")
        rows = [
            event(
                name,
                RAW_ID,
                DEMO_SETTINGS.today,
                app=app,
                intraday=True,
                reason="bad_apk_cert",
            )
            for name in event_names
        ]
        live.publish_live_reports(store, tables(spark, app_events=rows), DEMO_SETTINGS)

    publish("yesterday's app")
    publish("harbor")
    (report,) = read_documents(store, live.DOCUMENTS).values()
    (signup,), (blocked_user,) = (
        read_section_rows(store, report, name) for name in report["attached"]
    )
    assert signup["tag"] == blocked_user["tag"]
    assert [step["users"] for step in report["late_game_steps"]] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert RAW_ID not in json.dumps([report, signup, blocked_user])


def test_anomaly_report_lists_latest_flagged_users_with_masked_ids(spark, store):
    rows = [
        event("purchase_anomaly", f"{RAW_ID}{n}", DEMO_SETTINGS.days_ago(n))
        for n in range(205)
    ]
    anomalies.watch_anomalies(store, tables(spark, app_events=rows), DEMO_SETTINGS)
    report = read_documents(store, anomalies.DOCUMENTS)["harbor"]
    assert (
        report["alert_level"],
        report["flagged"],
        report["thresholds"]["alert_users"],
    ) == ("alert", 205, 20)
    assert [user["first_day"] for user in report["flagged_users"]] == [
        str(DEMO_SETTINGS.days_ago(n)) for n in range(200)
    ]
    assert RAW_ID not in json.dumps(report)


def test_only_changed_snapshot_partitions_are_rewritten(spark, store):
    def run_snapshot(*rows):
        result = snapshots.snapshot_users(
            store, tables(spark, app_events=list(rows)), DEMO_SETTINGS
        )
        return result.rewritten, result.removed

    unchanged_events = [
        event(user=f"u{minute}", at=business_noon(march_date(1), minutes=minute))
        for minute in (5, 9, 7)
    ]
    active_user_event = event(user="active", at=march_date(2))
    run_snapshot(
        *unchanged_events, active_user_event, event(user="deleted", at=march_date(3))
    )
    unchanged_folder, *stale_folders = sorted(
        store.folders(snapshots.SNAPSHOTS).values()
    )
    snapshot_table = pq.read_table(sorted(Path(unchanged_folder).glob("*.parquet")))
    assert snapshot_table["joined_at"].to_pylist() == ["12:09", "12:07", "12:05"]
    assert "user_pseudo_id" not in snapshot_table.column_names

    assert run_snapshot(
        *unchanged_events, active_user_event, event("purchase", "active")
    ) == (["2025-03-02"], ["2025-03-03"])
    assert run_snapshot() == ([], [])
    reopened = Store(spark, store.root)
    assert reopened.folders(snapshots.SNAPSHOTS)["2025-03-01"] == unchanged_folder
    assert [
        path for path in reopened.retired_paths() if "/user_snapshots/" in path
    ] == stale_folders
    assert values(reopened.read(snapshots.SNAPSHOTS), "purchases") == [0, 0, 0, 1]
    assert values(
        reopened.read(snapshots.INDEX).filter("scope = 'total'"), "users"
    ) == [4]


def test_country_roi_is_published_without_ad_spend(spark, store):
    countries = [{"geo_id": "1", "iso_code": "JP", "country_name": "Japan"}]
    rows = [event("purchase"), event(user="bob", country="Atlantis")]
    markets.publish_country_roi(
        store, tables(spark, app_events=rows, countries=countries), DEMO_SETTINGS
    )
    roi = values(
        store.read(markets.COUNTRY_ROI),
        "country",
        "payers",
        "cost",
        "cpi",
        "spend_from",
    )
    assert roi == [("Atlantis", 0, 0, None, None), ("Japan", 1, 0, None, None)]
    assert values(store.read(markets.UNCODED_COUNTRIES), "country") == ["Atlantis"]


def test_country_without_ads_is_not_reported_as_unmapped(spark, store):
    rows = [event(user=country, country=country) for country in ("Atlantis", "Cuba")]
    markets.publish_country_roi(store, tables(spark, app_events=rows), DEMO_SETTINGS)
    assert values(store.read(markets.COUNTRY_ROI), "country") == ["Atlantis", "Cuba"]
    assert values(store.read(markets.UNCODED_COUNTRIES), "country") == ["Atlantis"]


def test_logs_retries_only_when_attempts_exceed_users_by_over_five_percent(
    spark, store
):
    attempts_by_app = {"first starts only": 21, "every attempt": 22}
    rows = [
        event("start", f"u{attempt % 20}", app=app, level=1)
        for app, count in attempts_by_app.items()
        for attempt in range(count)
    ]
    spec = {"start_event": "start", "param": "level"}
    registry = [registered(app, level_spec=spec) for app in attempts_by_app]
    widgets.publish_widgets(
        store, tables(spark, app_events=rows, app_registry=registry), DEMO_SETTINGS
    )
    published = read_documents(store, widgets.DOCUMENTS)
    assert [published[app]["logs_retries"] for app in attempts_by_app] == [False, True]
