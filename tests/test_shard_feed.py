"""Tests for the shard change feed and the incremental jobs that consume it."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from appgauge import Store, Tables, execution
from appgauge.jobs import event_load, portfolio, rollup, rollup_reports, totals
from appgauge.jobs.shard_feed import CHANGES, ShardChangeFeed
from appgauge.operators import activity
from appgauge.plans.definitions import definition
from appgauge.settings import DEMO_SETTINGS
from appgauge.sources import shard_sources
from appgauge.sources.shard_sources import ShardFolders
from tests.builders import (
    arrow_table,
    read_documents,
    event,
    make_df,
    business_noon,
    write_export_shards,
    make_event_log,
    march_date,
    registered,
    corrupt_files_in_place,
    stopping_before_commit,
    values,
    write_tables_by_app,
)
from tests.compare import assert_same_table, run_sql


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "exports"


@pytest.fixture
def feed(spark, store, exports):
    return ShardChangeFeed(store, ShardFolders(spark, str(exports)))


def read(feed, consumer, apps=None, store=None):
    changes = feed.unread(consumer, apps, store)
    (store or feed.store).commit(marks=changes.marks)
    report = values(changes.report, "table_date", "kind", "events")
    return [(day.day, *rest) for day, *rest in report]


def test_each_consumer_reads_net_changes_since_its_own_offset(
    spark, feed, exports, tmp_path
):
    other_store = Store(spark, tmp_path / "elsewhere")
    write_export_shards(exports, [event(at=march_date(day)) for day in (1, 2, 3)])
    expected_additions = [(day, "added", 1) for day in (1, 2, 3)]
    assert (
        read(feed.scan(), "eager")
        == read(feed, "slow", store=other_store)
        == expected_additions
    )

    corrupt_files_in_place(exports / "harbor" / "events_20250301")
    write_export_shards(
        exports, [event("purchase", "bob", march_date(2)), event(at=march_date(4))]
    )
    assert read(feed.scan(), "eager") == [(2, "restated", 1), (4, "added", 1)]

    for day in (3, 4):
        shutil.rmtree(exports / "harbor" / f"events_2025030{day}")
    assert read(feed.scan(), "eager") == [(3, "removed", None), (4, "removed", None)]
    assert read(feed, "slow", store=other_store) == [
        (2, "restated", 1),
        (3, "removed", None),
    ]
    version = feed.store.version
    assert not feed.scan().unread("eager")
    assert (feed.store.version, feed.store.read(CHANGES).count()) == (version, 7)


def test_reading_subset_of_apps_leaves_others_unread(feed, exports):
    write_export_shards(
        exports,
        [event(app="one", at=march_date(1)), event(app="two", at=march_date(2))],
    )
    assert read(feed.scan(), "job", ["one"]) == [(1, "added", 1)]
    assert read(feed, "job") == [(2, "added", 1)]


def test_rollup_applies_restatement_with_unchanged_timestamps(feed, store, exports):
    def run_rollup():
        processed_shards = rollup.roll_up_changes(
            store, feed.scan().unread(rollup.CONSUMER), DEMO_SETTINGS
        )
        users = values(store.read(rollup.USER_DAYS), "user_pseudo_id", "purchases")
        return values(processed_shards, "table_date"), users

    write_export_shards(
        exports,
        [event(user="ann", at=march_date(1)), event(user="early", intraday=True)],
    )
    assert run_rollup() == ([march_date(1), march_date(10)], [("ann", 0), ("early", 0)])
    corrupt_files_in_place(exports / "harbor" / "events_intraday_20250310")
    write_export_shards(exports, [event("purchase", "bob", march_date(1)), event()])
    # An empty final shard is treated as not yet delivered.
    pq.write_table(
        arrow_table("app_events", []), exports / "harbor/events_20250310/part.parquet"
    )
    with stopping_before_commit(after=1):
        run_rollup()
    assert run_rollup() == ([march_date(1)], [("bob", 1), ("early", 0)])


def test_incremental_user_totals_match_full_recompute_for_all_change_types(
    spark, feed, store, exports
):
    registry = make_df(spark, "app_registry", [registered(), registered("robots")])

    def update_and_verify_totals(current_events):
        totals.update_user_totals(
            store, feed.scan().unread(totals.CONSUMER), DEMO_SETTINGS
        )
        observation_dfs = (
            totals.read_user_shards(store),
            activity.collect_export_observations(make_event_log(spark, current_events)),
        )
        assert_same_table(
            *(
                activity.data_status(df, registry, DEMO_SETTINGS.since(46))
                for df in observation_dfs
            )
        )

    unchanged_events = [
        event(user="both", at=march_date(5)),
        event(app="robots", country=None),
    ]
    incorrect_events = [
        event(user=user, at=march_date(2)) for user in ("both", "mistaken")
    ]
    intraday_events = [
        event(user=user, intraday=True) for user in ("both", "only intraday", None)
    ]
    write_export_shards(exports, unchanged_events + incorrect_events + intraday_events)
    update_and_verify_totals(unchanged_events + incorrect_events + intraday_events)

    corrupt_files_in_place(exports / "harbor" / "events_20250305")
    new_user_days = ("corrected", 2), ("final", 10), ("backfilled", -90)
    new_events = [event(user=user, at=march_date(day)) for user, day in new_user_days]
    write_export_shards(exports, new_events)
    shutil.rmtree(exports / "harbor" / "events_intraday_20250310")
    with stopping_before_commit(after=1):
        update_and_verify_totals(unchanged_events + new_events)
    update_and_verify_totals(unchanged_events + new_events)


def test_portfolio_counts_backfilled_shard_without_reading_others(
    spark, store, tmp_path
):
    folder = write_tables_by_app(tmp_path / "tables", [], app_registry=[registered()])
    events_path = Path(folder, "app_events.parquet")

    def refresh(*rows):
        pq.write_to_dataset(
            arrow_table("app_events", list(rows)), events_path, ["table_date"]
        )
        portfolio.refresh_portfolio(store, Tables(spark, folder), DEMO_SETTINGS, days=2)
        return values(store.read(portfolio.STATUS), "total_users", "first_event_date")

    assert refresh(event(at=march_date(1))) == [(1, "20250301")]
    corrupt_files_in_place(events_path)
    assert refresh(event(user="bob", at=march_date(-89))) == [(2, "20241201")]


@pytest.mark.parametrize("most_named", [0, 100])
def test_multi_file_shard_is_read_in_full(
    spark, store, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr(shard_sources, "MAX_NAMED_FILES", most_named)

    def append_and_read_changes(*rows):
        source = Tables(
            spark, write_tables_by_app(tmp_path / "tables", list(rows))
        ).shards
        return read(ShardChangeFeed(store, source).scan(), "job")

    first_event = event(at=march_date(1))
    second_event = event(at=march_date(2))
    assert append_and_read_changes(first_event, second_event) == [
        (1, "added", 1),
        (2, "added", 1),
    ]
    assert append_and_read_changes(event(at=march_date(2))) == [(2, "restated", 2)]


def test_loaded_shards_can_be_used_as_change_feed_source(store, exports):
    def load_and_read_changes(*rows):
        event_load.load_event_shards(
            store, write_export_shards(exports, list(rows)), DEMO_SETTINGS
        )
        return read(
            ShardChangeFeed(store, event_load.loaded_shards(store)).scan(), "job"
        )

    assert load_and_read_changes(event(at=march_date(1), country=None)) == [
        (1, "added", 1)
    ]
    assert load_and_read_changes(event(at=march_date(2))) == [(2, "added", 1)]


def test_history_and_profiles_are_published_after_exports_are_deleted(
    spark, feed, store, exports
):
    rows = [
        event(
            "first_open",
            "ann",
            march_date(1),
            version="v1",
            engagement_time_msec=60_000,
        ),
        event(
            "onb_step",
            "ann",
            business_noon(march_date(2), hours=1),
            step="intro_done",
            version="v2",
        ),
        event("first_open", "ann", march_date(8), country="Peru"),
        event(
            "purchase", "ann", march_date(9), intraday=True, engagement_time_msec=30_000
        ),
        event("progress_pct", "bob", march_date(1), pct=40),
        event("first_open", "bob", march_date(8)),
        event(user="no install", at=march_date(2)),
    ]
    write_export_shards(exports, rows)
    rollup.roll_up_changes(store, feed.scan().unread(rollup.CONSUMER), DEMO_SETTINGS)
    shutil.rmtree(exports)
    rollup_reports.publish_history(store, DEMO_SETTINGS)

    history = store.read(rollup_reports.HISTORY).drop("app")
    by_day = {day.day: tuple(rest) for day, *rest in history.collect()}
    assert sorted(by_day) == list(range(1, 10))
    assert by_day[1] == (False, 2, 2, 1, 1, 1, None, 1, 1.5)
    assert by_day[3] == (False, 0, 3, 0, 0, None, None, 0, 0)
    assert by_day[8] == (False, 2, 3, 1, 0, None, None, 0, 0)
    assert by_day[9] == (True, 1, 3, 0, None, None, None, 0, 0)
    profiles = store.read(rollup_reports.PROFILES)
    assert "user_pseudo_id" not in profiles.columns
    assert values(profiles, "cohort_day", "progress", "far", "country", "version") == [
        (None, 0, -1, "Japan", None),
        (march_date(1), 0, 1, "Japan", "v2"),
        (march_date(8), 40, -1, "Japan", None),
    ]


def test_rollup_reports_match_reports_from_raw_events(
    spark, store, sample_dir, tmp_path
):
    rollup.roll_up_user_days(store, Tables(spark, sample_dir), DEMO_SETTINGS)
    report_store = Store(spark, Path(tmp_path, "published"))
    rollup_reports.publish_history(report_store, DEMO_SETTINGS, store)
    reports = read_documents(report_store, rollup_reports.DOCUMENTS)

    def get_actual_and_expected(name, *columns):
        expected = run_sql(definition(name), sample_dir).to_pylist()
        actual = [
            row | {"app": app}
            for app, report in reports.items()
            for row in report[name]
        ]
        keys = ("app", *columns)
        return (
            {tuple(str(row[key]) for key in keys) for row in rows}
            for rows in (actual, expected)
        )

    for name, key in (("cohort_triangle", "cohort_day"), ("retention_curve", "day_n")):
        actual, expected = get_actual_and_expected(
            name, key, "day_n", "base", "retained"
        )
        assert actual == expected
    actual, expected = get_actual_and_expected(
        "dau_series", "table_date", "is_intraday", "dau", "new_users"
    )
    stored_shards = {row[:3] for row in actual}
    assert actual >= {row for row in expected if row[:3] in stored_shards} > set()


def test_totals_do_not_rewrite_old_months_and_scan_history_only_for_removed_users(
    feed, store, exports
):
    def update_and_read_users(*rows):
        write_export_shards(exports, list(rows))
        totals.update_user_totals(
            store, feed.scan().unread(totals.CONSUMER), DEMO_SETTINGS
        )
        return values(store.read(totals.USERS), "user_pseudo_id", "table_date")

    january = march_date(-40)
    february = march_date(-10)
    user_days = ("ann", january), ("bob", january), ("cat", january), ("bob", february)
    update_and_read_users(*(event(user=user, at=day) for user, day in user_days))
    assert update_and_read_users(event(user="ann", at=january)) == [
        ("ann", january),
        ("bob", february),
    ]

    folders_before = store.folders(totals.USERS)
    corrupt_files_in_place(Path(store.root, totals.SHARD_USERS.name))
    for intraday in (True, False):
        shutil.rmtree(
            exports / "harbor" / "events_intraday_20250301", ignore_errors=True
        )
        rows = (
            event(user=user, at=march_date(1), intraday=intraday)
            for user in ("ann", "dan")
        )
        assert update_and_read_users(*rows) == [
            ("ann", january),
            ("bob", february),
            ("dan", march_date(1)),
        ]
    assert store.folders(totals.USERS).items() > folders_before.items()


def test_monthly_user_writes_are_distributed_across_tasks(
    feed, store, exports, small_partitions
):
    users = [f"user {number:03}" for number in range(200)]
    write_export_shards(exports, [event(user=user, at=march_date(1)) for user in users])
    totals.update_user_totals(store, feed.scan().unread(totals.CONSUMER), DEMO_SETTINGS)
    for table in (totals.USERS, totals.SHARD_USERS):
        stored_df = store.read(table)
        assert values(stored_df, "user_pseudo_id") == users
        assert (
            max(values(stored_df.groupBy(input_file_name()).count(), "count"))
            < len(users) / 2
        )


def test_large_batch_is_read_in_small_partitions(spark, store, exports, monkeypatch):
    write_export_shards(exports, [event(at=march_date(day)) for day in (1, 2, 3)])
    max_file_bytes = max(path.stat().st_size for path in exports.rglob("*.parquet"))
    monkeypatch.setattr(execution, "SMALL_TASK_BYTES", max_file_bytes)
    # Simulate a large batch, where Spark adds no extra partitions just to use idle cores.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    events = (
        ShardChangeFeed(store, ShardFolders(session, str(exports)))
        .scan()
        .unread("job")
        .events()
    )
    assert values(events.groupBy(spark_partition_id()).count(), "count") == [1, 1, 1]
