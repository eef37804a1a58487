"""Persist voided orders incrementally, since the app store only lists the last 30 days."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from appgauge.execution import materialize
from appgauge.jobs.per_app import Failures, app_names, filter_by_apps, run_for_apps
from appgauge.jobs.sales import read_coverage
from appgauge.operators import refunds
from appgauge.operators.purchases import purchase_events
from appgauge.operators.registry import get_listed_apps
from appgauge.operators.sales import Coverage
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, by_month
from appgauge.sources.tables import Tables

log = logging.getLogger(__name__)

REFUNDS = Table(
    "refunds",
    """void_id string, app string, purchased date, voided date, reason string, source string,
    kind string, status string, event_day date, currency string, amount decimal(18,2),
    is_test boolean, order_id string, purchase_ts bigint, added_in_run bigint""",
    by_month("purchased"),
)

# Maximum export delay for a purchase event. After this, assume the event was never logged.
RETRY_DAYS = 3

_RUN_COUNTER_KEY = "refunds.runs"


def sync_refunds(
    store: Store, tables: Tables, settings: Settings, coverage: Coverage | None = None
) -> Failures:
    """Insert new voided orders and retry pricing for recent unpriced ones.

    Orders that are already priced, manually entered or covered by a report are never reprocessed.
    ``coverage`` defaults to that of the stored sales reports. Returns the apps whose events could
    not be read, with their errors; their voided orders are deferred to a later run.
    """
    coverage = coverage or read_coverage(store)
    run_id = store.mark(_RUN_COUNTER_KEY, 0) + 1
    registry = tables["app_registry"]
    existing = store.read(REFUNDS)
    new_voids = (
        refunds.decode_voids(tables["voided_orders"], registry, settings.zone)
        .join(existing, "void_id", "anti")
        .withColumn("added_in_run", lit(run_id))
    )
    is_recent = col("purchased") >= settings.days_ago(RETRY_DAYS)
    to_retry = existing.filter((col("status") == "unpriced") & is_recent).select(
        *new_voids.columns
    )
    pending = materialize(new_voids.unionByName(to_retry))

    def upsert_refunds(apps: Sequence[str]) -> None:
        voids = filter_by_apps(pending, apps)
        events = refunds.filter_events_near_voids(
            filter_by_apps(tables.events(settings), apps), voids, coverage
        )
        purchases = materialize(purchase_events(events, registry, settings))
        resolved = refunds.resolve_voids(
            voids, tables["manual_orders"], coverage, purchases
        )
        unchanged = store.read(REFUNDS, store.touched(REFUNDS, voids)).join(
            voids, "void_id", "anti"
        )
        store.commit(
            REFUNDS.replace(unchanged.unionByName(resolved)),
            marks={_RUN_COUNTER_KEY: run_id},
        )

    failures = run_for_apps(
        store, "refunds", app_names(get_listed_apps(registry)), upsert_refunds
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Refund run %d added %d voids", run_id, read_last_run_refunds(store).count()
        )
    return failures


def read_last_run_refunds(store: Store) -> DataFrame:
    """Return the voided orders added by the latest run. ``added_in_run`` never changes once set."""
    is_latest = col("added_in_run") == store.mark(_RUN_COUNTER_KEY, 0)
    return refunds.select_refund_records(store.read(REFUNDS).filter(is_latest))
