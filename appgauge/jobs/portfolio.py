"""Refresh each app's daily metrics, retention and dashboard document."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from appgauge.execution import shared
from appgauge.jobs import totals
from appgauge.jobs.per_app import Failures, filter_by_apps, run_for_apps
from appgauge.operators import activity, purchases, retention
from appgauge.operators.shards import (
    filter_by_event_days,
    get_shard_date_range,
    with_superseded,
    exclude_robots,
)
from appgauge.settings import DayRange, Settings
from appgauge.sinks.reports import Report, Section, define_report_table
from appgauge.sinks.store import Store, Table, by_month
from appgauge.sources.tables import Tables

WINDOW_DAYS = 45
CATALOG_DAYS = 14
VERSION_DAYS = 7

DAILY = Table(
    "daily_activity",
    """app string, day date, dau bigint, new_users bigint, sessions bigint, exceptions bigint,
    ad_impressions bigint, purchases bigint, uninstalls bigint,
    sessions_per_user double, ads_per_user double, provisional boolean""",
    by_month("day"),
)
COHORTS = Table(
    "cohort_retention",
    "app string, cohort_day date, day_n int, base bigint, retained bigint, rolling bigint",
    by_month("cohort_day"),
)
STATUS = Table(
    "app_status",
    "app string, status string, last_final date, total_users bigint, first_event_date string",
)
DOCUMENTS = define_report_table("portfolio_report")


def refresh_portfolio(
    store: Store,
    tables: Tables,
    settings: Settings,
    days: int = WINDOW_DAYS,
    apps: Collection[str] | None = None,
) -> Failures:
    """Recompute the last ``days`` days of all registered apps, or of ``apps``, keeping older days.

    Late-arriving events and final shards change recent days, so the whole window is replaced.
    All-time user counts are updated from every new or changed shard, regardless of its date.
    Returns the failed apps with their errors.
    """
    has_export = dict(tables["app_registry"].select("app", "has_export").collect())
    selected_apps = sorted(app for app in has_export if apps is None or app in apps)

    def refresh(batch: Sequence[str]) -> None:
        apps_with_export = [app for app in batch if has_export[app]]
        _refresh(store, tables, settings, settings.since(days), batch, apps_with_export)

    return run_for_apps(store, "portfolio", selected_apps, refresh)


def _refresh(
    store: Store,
    tables: Tables,
    settings: Settings,
    window: DayRange,
    apps: Sequence[str],
    apps_with_export: Sequence[str],
) -> None:
    registry = filter_by_apps(tables["app_registry"], apps)
    events = filter_by_apps(tables.events(settings), apps)
    catalog_days = DayRange.ending(settings.today, CATALOG_DAYS)
    version_days = DayRange.ending(settings.today, VERSION_DAYS)
    shards = with_superseded(
        filter_by_apps(events, apps_with_export).filter(
            get_shard_date_range(window, catalog_days).holds("table_date")
        )
    )

    def get_human_events(days: DayRange) -> DataFrame:
        return exclude_robots(filter_by_event_days(shards, days))

    def is_replaced(day_col: str) -> Column:
        return col("app").isin(*apps_with_export) & (col(day_col) >= window.start)

    def merge_history(table: Table) -> DataFrame:
        day_col, get_updates = recomputed[table]
        return (
            filter_by_apps(store.read(table), apps)
            .filter(~is_replaced(day_col))
            .unionByName(get_updates())
        )

    def build_header() -> DataFrame:
        subscribers = purchases.estimate_active_subscribers(
            events, tables["manual_orders"], registry, settings
        )
        totals.update_totals(store, tables, settings, apps)
        user_shards = filter_by_apps(totals.read_user_shards(store), apps)
        status = activity.data_status(
            user_shards, registry, get_shard_date_range(window)
        )
        return status.join(subscribers, "app", "left").withColumn(
            "as_of", lit(settings.today)
        )

    daily = shared(
        lambda: activity.with_provisional(
            activity.daily_activity(get_human_events(window)), shards
        )
    )
    cohorts = shared(
        lambda: retention.compute_cohort_retention(get_human_events(window), window)
    )
    recomputed = {DAILY: ("day", daily), COHORTS: ("cohort_day", cohorts)}
    sections = {
        "daily": Section(partial(merge_history, DAILY), "day"),
        "cohorts": Section(partial(merge_history, COHORTS), "cohort_day, day_n"),
        "event_catalog": Section(
            lambda: activity.event_catalog(get_human_events(catalog_days)), "place"
        ),
        "version_share": Section(
            lambda: activity.version_share(get_human_events(version_days)), "-users"
        ),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    other_apps = store.read(STATUS).filter(~col("app").isin(*apps))
    store.commit(
        *report.writes(apps),
        *(
            store.replace_from(table, window.start, is_replaced(day_col), get_updates())
            for table, (day_col, get_updates) in recomputed.items()
        ),
        STATUS.overwrite(
            other_apps.unionByName(report.head.select(*other_apps.columns))
        ),
    )
