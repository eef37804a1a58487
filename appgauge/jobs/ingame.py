"""Build each game's detailed report from its final shards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgauge.execution import materialize, shared
from appgauge.jobs.per_app import app_names, filter_by_apps
from appgauge.operators import activity, ads, funnels, progression, retention
from appgauge.operators.retention import INSTALL_FACTS
from appgauge.operators.shards import filter_final_shards, settled
from appgauge.operators.user_facts import (
    USER_KEY,
    UserDayAggregates,
    is_event,
    is_late_game,
)
from appgauge.settings import DayRange, Settings
from appgauge.sinks.reports import (
    Report,
    Section,
    read_valid_documents,
    define_report_table,
)
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

DOCUMENTS = define_report_table("ingame_report")

_HEADLINE_SCHEMA = """
    app string, last_day date, dau bigint, wau bigint, new_7d bigint, total_users bigint,
    d1_base bigint, d1_pct double, d7_base bigint, d7_pct double, d30_base bigint, d30_pct double"""
_PROGRESS_FIELDS = ("step", "pct", "deci", "secs_since_install", "days_since_enter")
_USER_FACTS = (
    *funnels.VERSION_FUNNEL_FACTS,
    *progression.REACH_FACTS,
    *progression.GATE_FACTS,
)


def recent_dates(settings: Settings) -> DayRange:
    """Return the shard date range for the report's charts: yesterday and the 45 days before it."""
    return DayRange.ending(settings.yesterday, 46)


def build_ingame_reports(
    store: Store, tables: Tables, settings: Settings, force: bool = False
) -> list[str]:
    """Rebuild stale reports and return their apps.

    This job scans the full history, so it skips apps whose report already covers their latest
    final shard, unless that report is corrupt or ``force`` is set.
    """
    events = tables.events(settings)
    last_final_dates = materialize(
        filter_final_shards(events)
        .groupBy("app")
        .agg(F.max("table_date").alias("last_final"))
    )
    stored_reports = read_valid_documents(
        store, DOCUMENTS, "app string, last_final date"
    )
    stale_apps = app_names(
        last_final_dates
        if force
        else last_final_dates.join(stored_reports, ["app", "last_final"], "anti")
    )
    if stale_apps:
        final_events = settled(filter_by_apps(events, stale_apps))
        facts = (*_USER_FACTS, *INSTALL_FACTS, *ads.DAILY_FACTS)
        aggregates = UserDayAggregates(final_events, *facts, ladder=settings.ladder)
        install_matrix = shared(
            lambda: retention.build_install_matrix(aggregates.user_days(*INSTALL_FACTS))
        )
        report = Report(
            store,
            DOCUMENTS,
            lambda: retention.compute_headline_metrics(install_matrix()).join(
                last_final_dates, "app"
            ),
            _sections(final_events, aggregates, install_matrix, settings),
        )
        store.commit(*report.writes(stale_apps))
    return stale_apps


def read_headline_metrics(store: Store) -> DataFrame:
    """Read the headline metrics from each stored report."""
    return read_valid_documents(store, DOCUMENTS, _HEADLINE_SCHEMA)


def _sections(
    events: DataFrame,
    aggregates: UserDayAggregates,
    install_matrix: Callable[[], DataFrame],
    settings: Settings,
) -> dict[str, Section]:
    """Define the report sections, which share two scans: ``aggregates`` and the progress events."""
    dates = recent_dates(settings)
    users = shared(lambda: aggregates.users(*_USER_FACTS))
    progress_events = shared(
        lambda: events.filter(
            is_event("onb_step")
            | is_late_game()
            | (is_event("progress_pct") & dates.holds("table_date"))
        ).select(*USER_KEY, "table_date", "event_name", *_PROGRESS_FIELDS)
    )

    def build_cohort_triangle() -> DataFrame:
        return retention.cohort_triangle(install_matrix())

    def build_version_funnel() -> DataFrame:
        recent_users = aggregates.users(*funnels.VERSION_FUNNEL_FACTS, dates=dates)
        return funnels.version_funnel(recent_users, settings)

    def build_ads_daily() -> DataFrame:
        return ads.ads_daily(aggregates.user_days(*ads.DAILY_FACTS, dates=dates))

    def build_dau_series() -> DataFrame:
        return activity.final_dau_series(
            aggregates.user_days(*INSTALL_FACTS, dates=dates)
        )

    return {
        "retention_curve": Section(
            lambda: retention.retention_curve(build_cohort_triangle()), "day_n"
        ),
        "cohort_triangle": Section(build_cohort_triangle, "cohort_day, day_n"),
        "milestone_funnel": Section(
            lambda: funnels.milestone_funnel(progress_events()), "step_no"
        ),
        "version_funnel": Section(build_version_funnel, "version, stage_no"),
        "version_funnel_rollup": Section(
            lambda: funnels.version_funnel_rollup(users(), ladder=settings.ladder),
            "version, stage_no",
        ),
        "reach_by_version": Section(
            lambda: progression.reach_by_version(users()), "version, bucket"
        ),
        "pacing_curve": Section(
            lambda: progression.pacing_curve(progress_events(), dates), "track, pct"
        ),
        "progress_heatmap": Section(
            lambda: progression.progress_heatmap(progress_events(), dates),
            "day, bucket",
        ),
        "ads_daily": Section(build_ads_daily, "table_date"),
        "dau_series": Section(build_dau_series, "table_date"),
        "late_game_funnel": Section(
            lambda: funnels.late_game_funnel(progress_events()), "step_no"
        ),
        "gate_eligibility": Section(
            lambda: progression.gate_eligibility(users(), settings), "all_users"
        ),
        "dropoff_curve": Section(
            lambda: progression.dropoff_curve(progress_events()), "mark"
        ),
    }
