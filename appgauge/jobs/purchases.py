"""Refresh revenue from the purchase events of non-primary apps."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.execution import materialize
from appgauge.functions.columns import any_of
from appgauge.jobs.per_app import Failures, app_names, filter_by_apps, run_for_apps
from appgauge.operators import purchases
from appgauge.operators.registry import get_apps_with_export, get_listed_apps
from appgauge.operators.shards import (
    is_in_scan_range,
    select_preferred_shards,
    get_shard_date_range,
)
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, by_month
from appgauge.sources.tables import Tables

EVENT_REVENUE = Table(
    "event_revenue",
    "app string, day date, currency string, amount decimal(18,2), source string",
    by_month("day"),
)
FORGED_ORDERS = Table(
    "forged_orders",
    "app string, day date, orders bigint, users bigint",
    by_month("day"),
)
OVERSIZED = Table(
    "oversized_event_purchases",
    "app string, day date, currency string, purchases bigint, reject_reason string",
    by_month("day"),
)
UNPRICED_PRODUCTS = Table(
    "unpriced_products", "app string, sku string, orders bigint, last_day date"
)

_SCANNED_KEY = "event_purchases.scanned"


def get_apps_to_sync(registry: DataFrame, settings: Settings) -> DataFrame:
    """Return the apps to sync, excluding the primary app, whose purchases go into the ledger."""
    return get_apps_with_export(get_listed_apps(registry)).filter(
        col("app") != settings.primary_app
    )


def sync_event_purchases(
    store: Store,
    tables: Tables,
    settings: Settings,
    apps: Collection[str] | None = None,
) -> Failures:
    """Replace each app's revenue from its last scan date, minus a short lookback, through today.

    Returns the failed apps with their errors. Their data and checkpoints are left unchanged.
    """
    selected_apps = app_names(get_apps_to_sync(tables["app_registry"], settings), apps)
    return run_for_apps(
        store, "event_purchases", selected_apps, partial(_sync, store, tables, settings)
    )


def _sync(
    store: Store, tables: Tables, settings: Settings, apps: Sequence[str]
) -> None:
    checkpoints = store.mark(_SCANNED_KEY, {})
    apps_by_range = defaultdict(list)
    for app in apps:
        last_run = date.fromisoformat(checkpoints[app]) if app in checkpoints else None
        apps_by_range[
            purchases.OTHER_APPS_LOOK_BACK.scan(last_run, settings.today)
        ].append(app)
    filters_by_range = {
        days: col("app").isin(names) for days, names in apps_by_range.items()
    }

    events = select_preferred_shards(
        filter_by_apps(tables.events(settings), apps),
        get_shard_date_range(*filters_by_range),
    ).filter(
        any_of(
            is_app & is_in_scan_range(days) for days, is_app in filters_by_range.items()
        )
    )
    purchase_events = materialize(
        purchases.purchase_events(events, tables["app_registry"], settings)
    )
    custom_purchases = purchases.classify_custom_purchases(purchase_events)

    start = min(days.start for days in filters_by_range)
    is_replaced = any_of(
        is_app & (col("day") >= days.start) for days, is_app in filters_by_range.items()
    )
    other_apps = store.read(UNPRICED_PRODUCTS).filter(~col("app").isin(*apps))
    oversized = purchases.count_oversized_purchases(
        purchases.sum_purchase_events(purchase_events)
    )
    store.commit(
        store.replace_from(OVERSIZED, start, is_replaced, oversized),
        store.replace_from(
            EVENT_REVENUE, start, is_replaced, purchases.event_revenue(purchase_events)
        ),
        store.replace_from(
            FORGED_ORDERS,
            start,
            is_replaced,
            purchases.count_forged_orders(custom_purchases),
        ),
        UNPRICED_PRODUCTS.overwrite(
            other_apps.unionByName(purchases.find_unpriced_products(custom_purchases))
        ),
        marks={
            _SCANNED_KEY: checkpoints | dict.fromkeys(apps, settings.today.isoformat())
        },
    )
