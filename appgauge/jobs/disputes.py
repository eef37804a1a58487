"""Collect dispute evidence for charged orders that no app logged."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql.functions import col

from appgauge.execution import materialize
from appgauge.operators import disputes, purchases, sales
from appgauge.settings import DayRange, Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

EVIDENCE = Table("dispute_evidence")
ORDERS = Table("disputed_orders")


def publish_disputes(
    store: Store,
    tables: Tables,
    settings: Settings,
    day: date | None = None,
    country: str | None = None,
) -> None:
    """Overwrite disputed orders and evidence, optionally filtered by ``day`` or ``country`` code."""
    events = tables.events(settings)
    sales_lines = sales.parse_sales_lines(
        sales.get_latest_report_snapshots(tables["store_orders"]), settings.zone
    )
    logged_orders = purchases.get_logged_orders(events)
    orders = disputes.find_disputed_orders(
        sales_lines, logged_orders, tables["app_registry"]
    )
    if country is not None:
        orders = orders.filter(col("buyer_country") == country)
    if day is not None:
        orders = orders.filter(col("day") == day)
        events = events.filter(
            DayRange(day - timedelta(1), day + timedelta(1)).holds("table_date")
        )
    orders = materialize(orders)
    activity = materialize(
        disputes.aggregate_case_activity(orders, events, tables["countries"])
    )
    evidence = disputes.dispute_evidence(orders, activity)
    store.commit(EVIDENCE.overwrite(evidence), ORDERS.overwrite(orders))
