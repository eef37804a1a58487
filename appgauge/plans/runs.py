"""Named queries that run a job against an empty, temporary store and return its main table.

Incremental jobs first replay the earlier runs listed in the settings. To persist the results, call
the job directly with your own store. Jobs skip a failed app and continue; these queries raise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs import (
    anomalies,
    board,
    disputes,
    feedback,
    ingame,
    ladders,
    ledger,
    live,
    markets,
    portfolio,
    purchases,
    revenue,
    rollup,
    rollup_reports,
    snapshots,
    widgets,
)
from appgauge.operators.feedback import with_trailing_totals
from appgauge.operators.ledger import PURCHASES, filter_series
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS, Series, Settings
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

# Voluntary payments, which only come from manual ledger entries.
TIPS = Series("tips", pays_fee=True)


def portfolio_metrics_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Refresh the portfolio metrics and documents, and return the stored daily rows."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    for run_settings in settings.runs(settings.earlier_metrics_runs):
        portfolio.refresh_portfolio(store, tables, run_settings).raise_if_any()
    return store.read(portfolio.DAILY)


def game_widgets_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Publish each game's configured widgets and return the new-user funnels."""
    store = Store.temporary(spark)
    widgets.publish_widgets(store, Tables(spark, data_dir), settings).raise_if_any()
    return store.read(widgets.FUNNELS)


def ingame_report_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Build each game's detailed report and return the headline metrics."""
    store = Store.temporary(spark)
    ingame.build_ingame_reports(store, Tables(spark, data_dir), settings)
    return ingame.read_headline_metrics(store)


def live_report_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Publish each app's intraday report and return the summaries."""
    return live.publish_live_reports(
        Store.temporary(spark), Tables(spark, data_dir), settings
    )


def user_snapshot_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Snapshot lifetime user profiles by sign-up date and return the profiles."""
    store = Store.temporary(spark)
    return snapshots.snapshot_users(store, Tables(spark, data_dir), settings).profiles


def rollup_report_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Roll up all shards, publish all-time reports from the rollup only, and return the history."""
    store = Store.temporary(spark)
    rollup.roll_up_user_days(store, Tables(spark, data_dir), settings)
    rollup_reports.publish_history(store, settings)
    return store.read(rollup_reports.HISTORY)


def anomaly_watch_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Publish each app's anomaly report and return the alert levels."""
    return anomalies.watch_anomalies(
        Store.temporary(spark), Tables(spark, data_dir), settings
    )


def country_roi_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Publish and return cost per install and cost per payer by country."""
    store = Store.temporary(spark)
    history = History(spark, data_dir, settings)
    markets.publish_country_roi(
        store, history.tables, settings, spend=history.country_spend()
    )
    return store.read(markets.COUNTRY_ROI).drop("spend_from", "spend_to")


def feedback_count_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Sync feedback until no new records remain, and return the daily and trailing counts."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    for run_date in sorted(settings.earlier_sync_runs):
        feedback.sync_feedback(
            store, tables, settings, before=datetime.combine(run_date, time(), UTC)
        )
    is_caught_up = False
    while not is_caught_up:
        is_caught_up = feedback.sync_feedback(store, tables, settings).isEmpty()
    return with_trailing_totals(store.read(feedback.COUNTS))


def ledger_entry_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Load the manual entries and return the ledger."""
    store = Store.temporary(spark)
    ledger.load_ledger_entries(store, Tables(spark, data_dir), settings)
    return store.read(ledger.LEDGER).drop("source")


def ledger_journal_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    more_series: Sequence[Series] = (TIPS,),
) -> DataFrame:
    """Load the manual entries, including those for ``more_series``, and return the change log."""
    store = Store.temporary(spark)
    series_by_name = {
        series.name: series for series in (*more_series, *settings.ledger_series)
    }
    extended_settings = replace(settings, ledger_series=tuple(series_by_name.values()))
    ledger.load_ledger_entries(store, Tables(spark, data_dir), extended_settings)
    return store.read(ledger.JOURNAL)


def declared_ladder_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Publish and return each game's live and all-time funnels, using its configured steps."""
    return ladders.publish_ladders(
        Store.temporary(spark), Tables(spark, data_dir), settings
    )


def payment_dispute_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    day: date | None = None,
    country: str | None = None,
) -> DataFrame:
    """Collect evidence for charged orders that no app logged, and return it by case and payer."""
    store = Store.temporary(spark)
    disputes.publish_disputes(store, Tables(spark, data_dir), settings, day, country)
    return store.read(disputes.EVIDENCE)


def primary_purchase_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Sync the primary app's purchases into the manual ledger and return the purchases series."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    ledger.load_ledger_entries(store, tables, settings)
    for run_settings in settings.runs(settings.earlier_sync_runs):
        ledger.sync_primary_purchases(store, tables, run_settings)
    return filter_series(store.read(ledger.LEDGER), PURCHASES).drop(
        "series", "entry_id"
    )


def event_purchase_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Sync purchase events for non-primary apps and return their revenue by day and currency."""
    store = Store.temporary(spark)
    tables = Tables(spark, data_dir)
    for run_settings in settings.runs(settings.earlier_sync_runs):
        purchases.sync_event_purchases(store, tables, run_settings).raise_if_any()
    return store.read(purchases.EVENT_REVENUE)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Reconcile all financial sources and return the published net revenue by app and day."""
    store = Store.temporary(spark)
    history = History(spark, data_dir, settings)
    revenue.publish_revenue(store, history.tables, settings, history.books())
    return store.read(revenue.REVENUE)


def board_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Run the whole dashboard refresh pipeline once and return the published scorecard."""
    store = Store.temporary(spark)
    board.refresh_board(store, Tables(spark, data_dir), settings).raise_if_any()
    return store.read(board.SCORECARD)
