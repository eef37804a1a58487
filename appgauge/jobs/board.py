"""Refresh the dashboard and all of its upstream tables from a single entry point."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from appgauge.execution import run_concurrently, scratch_scope
from appgauge.jobs import (
    feedback,
    feeds,
    ledger,
    portfolio,
    purchases,
    refunds,
    revenue,
    sales,
    widgets,
)
from appgauge.jobs.per_app import Failures
from appgauge.operators import board, marketing
from appgauge.operators.feedback import feedback_summary
from appgauge.operators.registry import get_listed_apps
from appgauge.operators.spend import allocate_spend
from appgauge.operators.widgets import assess_funnel_health
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

log = logging.getLogger(__name__)

SCORECARD = Table("app_scorecard")

_REFRESH_IN_PROGRESS_KEY = "refresh.open"


def needs_credit_notice(settings: Settings) -> bool:
    """Return whether promotional credit, which ROI counts as cash, overlaps the payback period."""
    credit_period = settings.credit_period
    overlaps = credit_period is not None and credit_period.overlaps(
        settings.payback_period
    )
    log.info(
        "Promotional credit %s the payback period",
        "overlaps" if overlaps else "is not in",
    )
    return overlaps


def publish_board(store: Store, tables: Tables, settings: Settings) -> None:
    """Rebuild the dashboard reports from the stored daily tables without scanning events."""
    registry = tables["app_registry"]
    today = settings.today
    period = settings.payback_period
    apps = get_listed_apps(registry)
    app_revenue = store.read(revenue.REVENUE)
    daily_metrics = store.read(portfolio.DAILY)
    cohorts = store.read(portfolio.COHORTS)
    status = store.read(portfolio.STATUS)
    account_spend = store.read(feeds.ACCOUNT_SPEND)
    coverage = sales.read_coverage(store)
    campaigns = store.read(feeds.CAMPAIGN_SPEND)
    rates = revenue.load_exchange_rates(tables, settings)
    allocation = allocate_spend(account_spend, campaigns, registry, period)
    health = assess_funnel_health(store.read(widgets.FUNNELS))
    reports = {
        SCORECARD.name: board.app_scorecard(
            app_revenue, daily_metrics, cohorts, status, apps, settings
        ),
        "app_roi": board.app_roi(
            app_revenue, allocation, account_spend, daily_metrics, apps, period
        ),
        "payback_curve": board.payback_curve(
            app_revenue, account_spend, daily_metrics, apps, period
        ),
        "revenue_run_rate": board.revenue_run_rate(app_revenue, apps, today),
        "latest_revenue": board.latest_revenue(app_revenue, apps, today),
        "monthly_purchase_basis": board.monthly_purchase_basis(
            app_revenue, coverage, today
        ),
        "monthly_summary": board.monthly_summary(
            app_revenue, daily_metrics, apps, today
        ),
        "monthly_cash_profit": marketing.monthly_cash_profit(
            app_revenue,
            account_spend,
            store.read(ledger.LEDGER),
            rates,
            today,
            settings.credit_period,
        ),
        "conversion_audit": marketing.conversion_audit(
            campaigns, daily_metrics, registry
        ),
        "app_month_revenue": board.app_month_revenue(app_revenue, apps, today),
        "app_day_signups": board.app_day_signups(daily_metrics, apps, today),
        "portfolio_dau": board.portfolio_dau(daily_metrics, apps, today),
        "funnel_triage": board.funnel_triage(
            health, daily_metrics, apps, settings.yesterday
        ),
        "feedback_summary": feedback_summary(
            store.read(feedback.COUNTS), registry, today
        ),
    }
    store.commit(
        *(Table(name).overwrite(df) for name, df in reports.items()),
        marks={"app_roi.on_credit": needs_credit_notice(settings)},
    )


# Stages of the routine refresh. Jobs within a stage are independent and run concurrently.
ROUTINE = (
    (
        feeds.sync_account_spend,
        feeds.sync_campaign_spend,
        feeds.sync_country_spend,
        feeds.sync_ad_revenue,
        sales.load_sales_reports,
        ledger.load_ledger_entries,
    ),
    (
        portfolio.refresh_portfolio,
        widgets.publish_widgets,
        feedback.sync_feedback,
        ledger.sync_primary_purchases,
        purchases.sync_event_purchases,
        refunds.sync_refunds,
    ),
    (revenue.publish_revenue,),
    (publish_board,),
)


def refresh_board(store: Store, tables: Tables, settings: Settings) -> Failures:
    """Run the routine refresh: sync all sources, reconcile revenue, then publish the dashboard.

    If today's last refresh was interrupted, only its unfinished jobs run. Every job is idempotent,
    so resuming is only an optimization. Returns the apps that failed in any job.
    """
    today = settings.today.isoformat()
    refresh_id = store.mark(_REFRESH_IN_PROGRESS_KEY)
    if not refresh_id or not refresh_id.startswith(today):
        refresh_id = f"{today}#{store.version}"
        store.commit(marks={_REFRESH_IN_PROGRESS_KEY: refresh_id})

    def run_once(job: Callable[[Store, Tables, Settings], object]) -> dict[str, str]:
        completed_key = f"refresh.{job.__name__}"
        failures_key = f"refresh.{job.__name__}.left_out"
        if store.mark(completed_key) != refresh_id:
            log.info("Running %s", job.__name__)
            with scratch_scope():
                result = job(store, tables, settings)
            failed_apps = result if isinstance(result, Failures) else {}
            store.commit(marks={completed_key: refresh_id, failures_key: failed_apps})
        return store.mark(failures_key, {})

    failures = Failures()
    for stage in ROUTINE:
        for failed_apps in run_concurrently(
            store.spark, *(partial(run_once, job) for job in stage)
        ):
            failures.update(failed_apps)
    store.commit(marks={_REFRESH_IN_PROGRESS_KEY: None})
    return failures
