"""Named queries for dashboard reports. `refresh_board` publishes the same reports from a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.board import needs_credit_notice
from appgauge.operators import board, marketing, retention, widgets
from appgauge.operators.registry import get_apps_with_export, only_apps
from appgauge.operators.shards import settled
from appgauge.operators.user_facts import compute_user_day_facts
from appgauge.plans.history import History
from appgauge.plans.widgets import load_widget_inputs
from appgauge.settings import DEMO_SETTINGS, Settings

SIGNUP_DAYS = 7
AUDIENCE_DAYS = 30


def app_roi(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare each app's marketing spend with its reconciled revenue over the payback period."""
    history = History(spark, data_dir, settings)
    inputs = history.revenue_and(
        history.spend_allocation, history.account_spend, history.daily_activity
    )
    return board.app_roi(*inputs, history.apps, settings.payback_period)


def payback_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute cumulative spend, revenue and profit by day to show when marketing breaks even."""
    history = History(spark, data_dir, settings)
    period = settings.payback_period
    load_daily_activity = partial(history.daily_activity, since=period.start)
    inputs = history.revenue_and(history.account_spend, load_daily_activity)
    return board.payback_curve(*inputs, history.apps, period)


def cohort_payback(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare each install cohort's 30-day share of ad and purchase revenue with its cost."""
    history = History(spark, data_dir, settings)

    def load_install_matrix() -> DataFrame:
        events = settled(only_apps(history.tables.events(settings), history.apps))
        return retention.build_install_matrix(
            compute_user_day_facts(events, *retention.INSTALL_FACTS)
        )

    revenue, installs, spend = history.revenue_and(
        load_install_matrix, history.spend_allocation
    )
    return marketing.cohort_payback(installs, revenue, spend)


def revenue_run_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute the revenue run rate per app and in total.

    Includes today, yesterday, month to date and the full-month projection.
    """
    history = History(spark, data_dir, settings)
    return board.revenue_run_rate(history.revenue(), history.apps, settings.today)


def latest_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return today's and yesterday's ad and purchase revenue, per app and in total."""
    history = History(spark, data_dir, settings)
    return board.latest_revenue(history.revenue(), history.apps, settings.today)


def monthly_purchase_basis(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Identify the source of each month's purchase revenue: sales reports, events or unknown."""
    history = History(spark, data_dir, settings)
    return board.monthly_purchase_basis(
        history.revenue(), history.books().coverage, settings.today
    )


def monthly_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Summarize portfolio revenue, average daily active users and sign-ups by month."""
    history = History(spark, data_dir, settings)
    inputs = history.revenue_and(history.daily_activity)
    return board.monthly_summary(*inputs, history.apps, settings.today)


def monthly_cash_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare monthly revenue with marketing spend paid in cash and with promotional credit."""
    history = History(spark, data_dir, settings)
    needs_credit_notice(settings)
    revenue, spend = history.revenue_and(history.account_spend)
    return marketing.monthly_cash_profit(
        revenue,
        spend,
        history.books().ledger,
        history.rates,
        settings.today,
        settings.credit_period,
    )


def conversion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Find days when the ad platform reports more installs than the app had from all sources."""
    history = History(spark, data_dir, settings)
    campaigns = history.campaign_spend()
    daily_activity = history.daily_activity()
    return marketing.conversion_audit(campaigns, daily_activity, history.registry)


def app_month_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Pivot revenue by app and month for the last six months."""
    history = History(spark, data_dir, settings)
    return board.app_month_revenue(history.revenue(), history.apps, settings.today)


def app_day_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Pivot new user counts by app and day for the last seven days."""
    history = History(spark, data_dir, settings)
    daily_activity = history.daily_activity(since=settings.days_ago(SIGNUP_DAYS - 1))
    return board.app_day_signups(
        daily_activity, history.apps, settings.today, SIGNUP_DAYS
    )


def app_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Rank apps in a scorecard of users, retention and 30-day revenue."""
    history = History(spark, data_dir, settings)

    def load_cohorts() -> DataFrame:
        return only_apps(history.cohorts(), get_apps_with_export(history.registry))

    inputs = history.revenue_and(
        history.daily_activity, load_cohorts, history.total_users
    )
    return board.app_scorecard(*inputs, history.apps, settings)


def portfolio_dau(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return 30 days of DAU and sign-ups by app, grouping small apps into one series."""
    history = History(spark, data_dir, settings)
    daily_activity = history.daily_activity(since=settings.days_ago(AUDIENCE_DAYS - 1))
    return board.portfolio_dau(
        daily_activity, history.apps, settings.today, AUDIENCE_DAYS
    )


def funnel_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Classify the health of each app's onboarding funnel, most urgent first."""
    history = History(spark, data_dir, settings)
    funnel = widgets.compute_declared_funnel(
        *load_widget_inputs(history.tables, settings, new_users_only=True)
    )
    health = widgets.assess_funnel_health(funnel)
    day = settings.yesterday
    return board.funnel_triage(
        health, history.daily_activity(since=day), history.apps, day
    )
