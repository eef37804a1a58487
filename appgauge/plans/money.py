"""Named queries for individual financial sources: purchases, refunds, orders, FX and spend."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from appgauge.execution import run_concurrently, materialize, materialize_all, shared
from appgauge.jobs.markets import WINDOW_DAYS
from appgauge.jobs.revenue import load_exchange_rates
from appgauge.operators import (
    acquisition,
    ad_network,
    ledger,
    purchases,
    refunds,
    revenue,
    sales,
)
from appgauge.operators.shards import select_preferred_shards
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS, DayRange, Settings
from appgauge.sources.tables import Tables

RATE_DAYS = 90


def _load_custom_purchases(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    history = History(spark, data_dir, settings)
    events = select_preferred_shards(history.tables.events(settings))
    return purchases.classify_custom_purchases(history.purchase_events(events))


def custom_purchase_pricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return custom purchase events with forgeries flagged and the rest priced where possible."""
    return _load_custom_purchases(spark, data_dir, settings).drop("event_day")


def forged_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count custom purchases with an invalid store order ID, per app and day."""
    return purchases.count_forged_orders(
        _load_custom_purchases(spark, data_dir, settings)
    )


def unpriced_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Find purchased products that add no revenue because the registry has no price for them."""
    return purchases.find_unpriced_products(
        _load_custom_purchases(spark, data_dir, settings)
    )


def refund_matching(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Match each voided order to its purchase event to determine the refund amount."""
    history = History(spark, data_dir, settings)
    load_purchases = partial(history.purchase_events, history.tables.events(settings))
    matches = refunds.match_refunds(
        *materialize_all(spark, history.voids, load_purchases)
    )
    event_columns = ("event_timestamp", "event_day", "is_test", "currency", "amount")
    return matches.select("void_id", "app", "match_kind", *event_columns)


def refund_adjustments(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute deductions from event-based revenue for refunds not reflected in a sales report."""
    history = History(spark, data_dir, settings)
    coverage, voids = run_concurrently(spark, history.coverage, shared(history.voids))
    events = sales.filter_unreported_events(
        history.tables.events(settings), coverage, settings
    )
    purchase_events = materialize(history.purchase_events(events))
    resolved_voids = refunds.resolve_voids(
        voids, history.tables["manual_orders"], coverage, purchase_events
    )
    return refunds.compute_refund_adjustments(
        resolved_voids, coverage, history.rates, settings
    )


def build_rate_calendar(
    tables: Tables, settings: Settings, days: int = RATE_DAYS
) -> DataFrame:
    """Build daily FX rates for all quoted, configured and sale currencies for the last ``days``."""
    sale_currencies = tables["store_orders"].select(
        trim("currency_of_sale").alias("currency")
    )
    window = DayRange.ending(settings.today, days)
    return load_exchange_rates(tables, settings).daily(
        window, sale_currencies.filter("currency != ''")
    )


def daily_fx_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return daily FX rates per currency for the last 90 days, showing fallbacks and gaps."""
    return build_rate_calendar(Tables(spark, data_dir), settings)


def unconverted_currencies(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """List currencies whose revenue counts as 0 due to a missing rate, with the affected amount."""
    return revenue.unconverted_currencies(
        History(spark, data_dir, settings).revenue_by_currency()
    )


def sales_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the date coverage of each monthly sales report. Sales in other months are unknown."""
    return sales.compute_month_coverage(
        History(spark, data_dir, settings).monthly_sales()
    )


def pending_manual_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return manual orders not yet in a sales report, with earnings in the base currency."""
    history = History(spark, data_dir, settings)
    pending_orders = history.pending_orders(history.coverage())
    converted_earnings = (col("earn") * col("rate")).alias("earn_krw")
    return history.rates.attach(pending_orders).select(
        *pending_orders.columns, converted_earnings
    )


def paid_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count each paid app's buyers from sales reports and pending manual orders."""
    history = History(spark, data_dir, settings)
    monthly_sales = materialize(history.monthly_sales())
    pending_orders = history.pending_orders(sales.Coverage.of(monthly_sales))
    return sales.count_paid_app_buyers(monthly_sales, pending_orders, history.registry)


def active_subscribers(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Estimate active subscribers for each subscription app."""
    tables = Tables(spark, data_dir)
    return purchases.estimate_active_subscribers(
        tables.events(settings),
        tables["manual_orders"],
        tables["app_registry"],
        settings,
    )


def unlogged_store_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count charged store orders with no matching purchase event, per app and day."""
    tables = Tables(spark, data_dir)
    lines = sales.parse_sales_lines(
        sales.get_latest_report_snapshots(tables["store_orders"]), settings.zone
    )
    logged_orders = purchases.get_logged_orders(tables.events(settings))
    return sales.count_unlogged_orders(lines, logged_orders, tables["app_registry"])


def tax_rate_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare actual and configured tax rates by currency and buyer country."""
    tables = Tables(spark, data_dir)
    lines = sales.parse_sales_lines(
        sales.get_latest_report_snapshots(tables["store_orders"]), settings.zone
    )
    return sales.audit_tax_rates(lines, tables["currency_rules"])


def spend_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Allocate daily marketing spend to apps by campaign over the payback period."""
    return History(spark, data_dir, settings).spend_allocation()


def market_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Aggregate marketing cost, conversions and clicks by country over the last 60 days."""
    spend = History(spark, data_dir, settings).country_spend()
    return acquisition.aggregate_country_costs(
        spend.filter(col("day") >= settings.days_ago(WINDOW_DAYS))
    )


def ledger_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Estimate daily profit from the ledger using fixed exchange rates."""
    history = History(spark, data_dir, settings)
    return ledger.ledger_profit(
        history.ledger(),
        history.ad_accounts(),
        history.account_spend(),
        history.tables["currency_rules"],
        settings,
    )


def ecpm_by_country(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    name_contains: str | None = None,
) -> DataFrame:
    """Return one app's cumulative ad earnings by country. Defaults to the primary app."""
    report = Tables(spark, data_dir)["ad_network_report"]
    return ad_network.ecpm_by_country(report, name_contains or settings.primary_app)


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Report each financial source's last update time and flag stale automated feeds."""
    tables = Tables(spark, data_dir)
    automated_sources = {
        "ad_revenue": tables["ad_network_report"].select("account_id", "pulled_at"),
        "spend": tables["ad_spend"].select("account_id", "received_at"),
    }
    on_demand_sources = {
        "store_report": tables["store_orders"].select("fetched_at"),
        "voids": tables["voided_orders"].select("pulled_at"),
        "ledger": tables["ledger_entries"].select("entered_at"),
    }
    return revenue.compute_source_freshness(
        automated_sources, on_demand_sources, settings
    )
