"""Publish the reconciled revenue used by the dashboard reports."""

from __future__ import annotations

from appgauge.execution import materialize
from appgauge.jobs import ledger, purchases
from appgauge.jobs.feeds import AD_REVENUE
from appgauge.jobs.refunds import REFUNDS
from appgauge.jobs.sales import MONTHLY_SALES, read_coverage
from appgauge.operators import revenue
from appgauge.operators.fx import ExchangeRates
from appgauge.operators.sales import get_pending_manual_orders
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

REVENUE = Table(
    "revenue",
    "app string, day date, ad_krw double, purchase_krw double, provisional boolean",
)
UNCONVERTED = Table("unconverted_currencies")
OVERSIZED = Table("oversized_purchases")


def load_exchange_rates(tables: Tables, settings: Settings) -> ExchangeRates:
    return ExchangeRates(
        tables["fx_quotes"], tables["currency_rules"], settings.base_currency
    )


def stored_books(store: Store, tables: Tables, settings: Settings) -> revenue.Books:
    """Load the revenue sources written by the sync jobs."""
    coverage = read_coverage(store)
    refunds = store.read(REFUNDS)
    return revenue.Books(
        ad_accounts=store.read(AD_REVENUE),
        monthly_sales=store.read(MONTHLY_SALES),
        coverage=coverage,
        pending_orders=get_pending_manual_orders(
            tables["manual_orders"],
            coverage,
            refunds,
            tables["app_registry"],
            settings.base_currency,
        ),
        ledger=store.read(ledger.LEDGER),
        event_revenue=store.read(purchases.EVENT_REVENUE),
        refunds=refunds,
        oversized=store.read(ledger.OVERSIZED).unionByName(
            store.read(purchases.OVERSIZED)
        ),
    )


def publish_revenue(
    store: Store, tables: Tables, settings: Settings, books: revenue.Books | None = None
) -> None:
    """Overwrite the revenue table, recording report coverage and currencies with no exchange rate.

    ``books`` defaults to the stored revenue sources. Purchases rejected by those sources are
    published to a separate table.
    """
    books = books or stored_books(store, tables, settings)
    rates = load_exchange_rates(tables, settings)
    by_currency = materialize(
        revenue.revenue_by_currency(books, tables["app_registry"], rates, settings)
    )
    coverage = {
        "months": list(books.coverage.months),
        "last_order_minute": books.coverage.last_minute,
    }
    store.commit(
        REVENUE.overwrite(revenue.compute_daily_revenue(by_currency)),
        UNCONVERTED.overwrite(revenue.unconverted_currencies(by_currency)),
        OVERSIZED.overwrite(books.oversized),
        marks={"revenue.coverage": coverage},
    )
